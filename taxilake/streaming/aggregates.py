"""Continuously maintained aggregates over a stream of trip rows.

Each aggregate is a streaming ``groupBy`` in update mode without a
watermark: late rows update their group whenever they arrive and nothing is
dropped.  The state holds one row per group (days, hours or grid cells), so
it stays bounded however many trips flow through.

Every micro-batch's updated groups are merged into a stored
:class:`~taxilake.sources.store.VersionedTable` by a replacing commit tagged
with the batch id.  The stream's checkpoint and that tag together make the
result exactly-once: a batch replayed after a restart finds its commit and
is read, so that the engine's state moves on, but not stored again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxilake.functions.numeric import cents, split_sum, split_sum_total
from taxilake.functions.time import utc_date
from taxilake.operators.cells import cells_in_box, count_cells
from taxilake.schema import PICKUP, TRIP_SCHEMA
from taxilake.sources.store import VersionedTable


def trip_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip rows of the Parquet files landing in ``folder`` as a stream."""
    reader = spark.readStream.schema(TRIP_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def daily_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy(utc_date(PICKUP).alias("trip_date")).agg(F.count("*").alias("trip_count"))


def hourly_tip_sums(trips: DataFrame) -> DataFrame:
    """Trip count and exact tip sum per whole UTC hour of pickup."""
    return (trips.groupBy(F.window(PICKUP, "1 hour").start.alias("window_start"))
                 .agg(F.count("*").alias("trip_count"), *split_sum(cents(F.col("tip_amount")), "tip"))
                 .select("window_start", "trip_count", split_sum_total("tip", 2).alias("tip_sum")))


def density_counts(trips: DataFrame) -> DataFrame:
    return count_cells(cells_in_box(trips))


def merge_batches(table: VersionedTable, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function replacing updated groups in ``table``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        tag = f"stream batch {batch_id}"
        # After a restart the engine replays at most its last batch, whose
        # commit (if it got that far) is the newest one.
        latest = table.current()
        if latest is not None and latest.note == tag:
            batch.write.format("noop").mode("overwrite").save()
            return
        batch = batch.persist()
        if table.exists():
            kept = table.read().join(batch.select(*keys), keys, "left_anti")
            merged = kept.unionByName(batch)
        else:
            merged = batch
        table.replace(merged, note=tag, sort_by=keys)
        batch.unpersist()

    return merge


def keep_current(aggregate: DataFrame, table: VersionedTable, keys: list[str],
                 checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start maintaining ``aggregate`` in ``table``."""
    writer = (aggregate.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(merge_batches(table, keys)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
