"""Reading the input tables of a data folder.

A data folder holds one Parquet table per name, ``<folder>/<name>.parquet``.
Schemas are given explicitly so nothing is inferred and column pruning and
filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilake.schema import FEED_FILES_SCHEMA, FEED_LINES_SCHEMA, TRIP_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole trip table with its declared types (a bag: repeats kept)."""
    return spark.read.schema(TRIP_SCHEMA).parquet(table_path(data_dir, "taxi_trips"))


def read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FEED_FILES_SCHEMA).parquet(table_path(data_dir, "feed_files"))


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FEED_LINES_SCHEMA).parquet(table_path(data_dir, "feed_lines"))


def read_taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones by ``zone_id``, with ``borough`` and ``zone_name``."""
    return spark.read.schema("zone_id long, borough string, zone_name string").parquet(
        table_path(data_dir, "taxi_zones"))


def read_zone_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone of each grid cell (``lon_grid``, ``lat_grid``)."""
    return spark.read.schema("zone_id long, lon_grid decimal(7,3), lat_grid decimal(7,3)").parquet(
        table_path(data_dir, "zone_cells"))


def read_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected trip records: ``original`` and ``corrected`` hold the trip
    columns, ``received_at`` and ``correction_id`` the order of arrival."""
    return spark.read.parquet(table_path(data_dir, "trip_corrections"))


def stream_location(data_dir: str, name: str) -> tuple[str, str]:
    """(folder, file-name filter) to read table ``name`` as a file stream:
    the table's own folder when it is stored as one, else the data folder
    filtered to its single file."""
    from taxilake.sources import meta

    path = table_path(data_dir, name)
    if meta.is_dir(path):
        return path, "*.parquet"
    return data_dir.rstrip("/"), f"{name}.parquet"
