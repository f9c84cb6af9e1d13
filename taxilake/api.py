"""One-stop functions for the trip table, loads, views and snapshots.

A thin layer of plain names over the modules that do the work, for users who
want the whole workflow from one import::

    from taxilake import api
    table = api.create_trips(spark, "s3://bucket/taxi/trips")
    api.load(spark, "s3://bucket/landing/2016-01", table, on_error="skip")
    views = api.view_catalog(spark, "s3://bucket/taxi/views")
    api.refresh_all(views, api.trips(table))
    api.read_view(views, "mv_trips_by_day").show()
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession

from taxilake.plans import trip_views
from taxilake.plans.loading import directory_files
from taxilake.schema import TRIP_SCHEMA
from taxilake.session import fresh_dir
from taxilake.sources import layouts, snapshots
from taxilake.sources.archives import land_members
from taxilake.sources.csv_files import list_files, read_lines
from taxilake.sources.csv_lines import parse_trip_lines
from taxilake.sources.loader import load_files
from taxilake.sources.store import VersionedTable
from taxilake.views import ViewCatalog

# The five dashboard queries, as DataFrame -> DataFrame functions.
trips_by_day = trip_views.trips_by_day
avg_trip_duration_by_hour = trip_views.avg_trip_duration_by_hour
tips_mom_change = trip_views.tips_mom_change
tips_qoq_change = trip_views.tips_qoq_change
taxi_density = trip_views.taxi_density


def create_trips(spark: SparkSession, path: str) -> VersionedTable:
    """The trip table at ``path``, created empty if it does not exist yet."""
    table = VersionedTable(spark, path, TRIP_SCHEMA)
    if not table.exists():
        table.replace(spark.createDataFrame([], TRIP_SCHEMA), note="created")
    return table


def trips(table: VersionedTable) -> DataFrame:
    """Every row of the trip table, for any query."""
    return table.read()


def append_trips(rows: DataFrame, table: VersionedTable) -> None:
    """Append typed trip rows as one atomic commit (repeats are kept)."""
    table.append(rows.select(*[f.name for f in TRIP_SCHEMA.fields]), note="append")


def read_trips_csv(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """Judged, typed data lines of every file in ``folder``."""
    files = list_files(spark, folder, recursive)
    lines = read_lines(spark, files, fresh_dir(spark, "csv-lines"))
    return parse_trip_lines(lines.where("line_no > 1"))


def read_trips_dir(spark: SparkSession, folder: str) -> DataFrame:
    """The files a landing-folder load takes, with their rank by name."""
    return directory_files(list_files(spark, folder))


def read_trips_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Judged, typed data lines of the CSV members of the archives in ``folder``."""
    landed = land_members(spark, folder, fresh_dir(spark, "unpacked"), "csv_any")
    return parse_trip_lines(landed.where("line_no > 1"))


def load(spark: SparkSession, folder: str, table: VersionedTable, on_error: str = "stop",
         resume: bool = False) -> DataFrame:
    """Load a landing folder's CSV files into ``table``; returns the report
    (file, status, row_count, bad_row_count, error).

    With ``on_error="stop"`` a rejected file raises ``LoadError``, after the
    files before it are loaded."""
    files = directory_files(list_files(spark, folder))
    if on_error == "stop" and files.limit(1).count() == 0:
        raise RuntimeError(f"no CSV file to load in {folder}")
    lines = read_lines(spark, files, fresh_dir(spark, "landing-lines"))
    return load_files(spark, table, files, lines, policy=on_error, resume=resume,
                      raise_on_error=on_error == "stop").report


def write_distributed(spark: SparkSession, rows: DataFrame, folder: str, buckets: int) -> DataFrame:
    """Store rows in hash buckets of the pickup timestamp."""
    return layouts.write_bucketed(spark, rows, folder, buckets)


def snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str,
             at: dt.datetime | None = None) -> str:
    """Snapshot ``tables`` under ``root``; returns the snapshot id."""
    when = at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    snapshots.take_snapshot(spark, tables, root, when)
    return snapshots.snapshot_id(when)


def restore(spark: SparkSession, root: str, table: VersionedTable,
            snapshot_id: str | None = None, name: str = "taxi_trips") -> str:
    """Replace ``table`` with its copy in the newest complete snapshot."""
    return snapshots.restore_latest(spark, root, name, table, snapshot_id)


def view_catalog(spark: SparkSession, root: str) -> ViewCatalog:
    """The stored dashboard views kept under ``root``."""
    return ViewCatalog(spark, root)


def define_view(catalog: ViewCatalog, name: str) -> None:
    catalog.define(name)


def refresh(catalog: ViewCatalog, name: str, trips_df: DataFrame) -> int:
    return catalog.refresh(name, trips_df)


def refresh_all(catalog: ViewCatalog, trips_df: DataFrame) -> DataFrame:
    return catalog.refresh_all(trips_df)


def lookup(catalog: ViewCatalog, name: str, predicate: Column) -> DataFrame:
    return catalog.lookup(name, predicate)


def read_view(catalog: ViewCatalog, name: str, limit: int | None = None) -> DataFrame:
    return catalog.read(name, limit)
