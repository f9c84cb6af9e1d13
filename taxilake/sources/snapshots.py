"""Snapshots of tables and restore of the newest complete one.

A snapshot is a folder ``<root>/<id>/`` named by the UTC time of the
snapshot written 'YYYYMMDDTHHMMSSZ'.  Each table is copied as compressed
Parquet to ``<root>/<id>/<table>/``; the manifest (table names and row
counts, read back from the copies) is written last, to
``<root>/<id>/manifest/``.  Only a snapshot with a manifest is complete.

Restore picks the greatest complete id, checks every copy's row count
against the manifest, and only then replaces the contents of all tables
asked for, as one step.  Stored views are put back as they were, not computed
again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilake.sources.store import VersionedTable, replace_together

MANIFEST = T.StructType([T.StructField("snapshot_id", T.StringType()),
                         T.StructField("table_name", T.StringType()),
                         T.StructField("row_count", T.LongType())])


class SnapshotError(RuntimeError):
    pass


def snapshot_id(at: dt.datetime) -> str:
    """'YYYYMMDDTHHMMSSZ' of an instant in UTC (naive times are UTC)."""
    if at.tzinfo is not None:
        at = at.astimezone(dt.timezone.utc)
    return at.strftime("%Y%m%dT%H%M%SZ")


def take_snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                  at: dt.datetime, compression: str = "zstd",
                  write_manifest: bool = True) -> DataFrame:
    """Copy ``tables`` under ``root/<id>`` and write the manifest last.

    Returns (snapshot_id, table_name, row_count).  ``write_manifest=False``
    leaves an incomplete snapshot, as a job stopped before its end would.
    """
    sid = snapshot_id(at)
    base = f"{root.rstrip('/')}/{sid}"
    rows = []
    for name, df in tables.items():
        path = f"{base}/{name}"
        df.write.mode("errorifexists").option("compression", compression).parquet(path)
        rows.append((sid, name, spark.read.parquet(path).count()))
    manifest = spark.createDataFrame(rows, MANIFEST)
    if write_manifest:
        manifest.coalesce(1).write.mode("errorifexists").json(f"{base}/manifest")
    return manifest


def complete_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Manifest rows of every complete snapshot under ``root``."""
    try:
        return spark.read.schema(MANIFEST).json(f"{root.rstrip('/')}/*/manifest")
    except AnalysisException:
        return spark.createDataFrame([], MANIFEST)


def latest_snapshot_id(spark: SparkSession, root: str) -> str | None:
    row = complete_snapshots(spark, root).agg(F.max("snapshot_id")).collect()[0]
    return row[0]


def read_snapshot_table(spark: SparkSession, root: str, sid: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{sid}/{table}")


def _checked_copy(spark: SparkSession, root: str, sid: str, table_name: str, expected: int | None) -> DataFrame:
    """A table of a snapshot, refused unless it holds the rows that the manifest states."""
    if expected is None:
        raise SnapshotError(f"snapshot {sid} has no table {table_name}")
    copy = read_snapshot_table(spark, root, sid, table_name)
    found = copy.count()
    if found != expected:
        raise SnapshotError(f"snapshot {sid} table {table_name} holds {found} rows, "
                            f"manifest says {expected}; nothing replaced")
    return copy


def restore_tables(spark: SparkSession, root: str, targets: dict[str, tuple[VersionedTable, list[str]]],
                   sid: str | None = None) -> str:
    """Replace tables by their copies in the newest complete snapshot (or ``sid``).

    ``targets`` maps names in the snapshot to a table and the columns that its
    rows are sorted by.  All copies are checked before anything is replaced,
    and all tables change as one step.
    """
    sid = sid or latest_snapshot_id(spark, root)
    if sid is None:
        raise SnapshotError(f"no complete snapshot under {root}")
    counts = {r.table_name: r.row_count for r in
              complete_snapshots(spark, root).where(F.col("snapshot_id") == sid).collect()}
    contents = []
    for name, (table, keys) in targets.items():
        copy = _checked_copy(spark, root, sid, name, counts.get(name))
        if table.schema is not None:
            copy = copy.select(*[F.col(f.name).cast(f.dataType) for f in table.schema.fields])
        contents.append((table, copy, keys))
    replace_together(contents, f"restored from snapshot {sid}")
    return sid


def restore_latest(spark: SparkSession, root: str, table_name: str,
                   target: VersionedTable, sid: str | None = None) -> str:
    """:func:`restore_tables` for a single table."""
    return restore_tables(spark, root, {table_name: (target, [])}, sid)
