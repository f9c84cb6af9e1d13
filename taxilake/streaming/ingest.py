"""Continuous ingest of delivered trip files.

``feed_files`` rows arrive as a stream; each micro-batch takes its files that
a landing-folder load takes (loose, directly in their folder, '*.csv'
case-sensitive) and loads them with the skip policy through
:func:`taxilake.sources.loader.load_files` with ``resume=True``.  The
trip table's ledger of loaded file ids makes a replayed batch load nothing
twice, so with the stream checkpoint the table ends up with each good file
exactly once per delivery, however often the job stops and restarts.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from taxilake.plans.loading import directory_files
from taxilake.schema import FEED_FILES_SCHEMA
from taxilake.sources.loader import load_files
from taxilake.sources.store import VersionedTable

log = logging.getLogger("taxilake.ingest")


def file_arrivals(spark: SparkSession, folder: str, glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_FILES_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def ingest_files(spark: SparkSession, arrivals: DataFrame, feed_lines: DataFrame,
                 table: VersionedTable, checkpoint: str):
    """Start loading arriving files into ``table`` (available-now trigger)."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        taken = directory_files(batch)
        outcome = load_files(spark, table, taken, feed_lines, policy="skip", resume=True)
        for message in outcome.errors:
            log.error("batch %s: %s", batch_id, message)

    return (arrivals.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(load_batch).trigger(availableNow=True).start())
