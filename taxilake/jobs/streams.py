"""Streaming jobs over the input tables.

The trip table (or the delivered-file table) is read as a file stream from
the data folder; each job runs with an available-now trigger until the
input is consumed, is then started again from its checkpoint (which must
find nothing left to do), and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilake.session import fresh_dir
from taxilake.sources.store import VersionedTable
from taxilake.sources.tables import read_feed_lines, stream_location
from taxilake.streaming import aggregates as A
from taxilake.streaming.ingest import file_arrivals, ingest_files
from taxilake.schema import TRIP_SCHEMA


def _maintain(spark: SparkSession, data_dir: str, build, keys: list[str], purpose: str) -> DataFrame:
    base = fresh_dir(spark, purpose)
    folder, glob = stream_location(data_dir, "taxi_trips")
    table = None
    for _ in range(2):  # the second start resumes from the checkpoint
        aggregate = build(A.trip_stream(spark, folder, glob=glob))
        table = table or VersionedTable(spark, f"{base}/table", aggregate.schema)
        A.run_to_end(A.keep_current(aggregate, table, keys, f"{base}/checkpoint"))
    return table.read()


def stream_trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return _maintain(spark, data_dir, A.daily_counts, ["trip_date"], "stream-days")


def stream_hourly_tip_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return _maintain(spark, data_dir, A.hourly_tip_sums, ["window_start"], "stream-tips")


def stream_density_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _maintain(spark, data_dir, A.density_counts, ["lon_grid", "lat_grid"], "stream-density")


def stream_ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_dir(spark, "stream-ingest")
    table = VersionedTable(spark, f"{base}/table", TRIP_SCHEMA)
    lines = read_feed_lines(spark, data_dir)
    folder, glob = stream_location(data_dir, "feed_files")
    for _ in range(2):
        arrivals = file_arrivals(spark, folder, glob=glob)
        query = ingest_files(spark, arrivals, lines, table, f"{base}/checkpoint")
        A.run_to_end(query)
    return table.read()
