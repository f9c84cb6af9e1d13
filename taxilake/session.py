"""Session settings and the shared storage root used by stored tables.

The analytics never depend on the session time zone (they bucket on UTC epoch
arithmetic), but a UTC session keeps displayed timestamps equal to the stored
instants, and microsecond Parquet timestamps keep written tables readable by
other engines.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of this library expects.  They are applied when the
# library builds the session; an existing session is left as its owner set it.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "taxilake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables, views, snapshots, stream checkpoints and
    ``DataFrame.checkpoint()`` data.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint directory set on the
    context), and made the context's checkpoint directory if it is not yet.
    Only a local-mode session may fall back to a fresh temporary folder; on
    a cluster the setting must name storage every executor sees.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="taxilake-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
