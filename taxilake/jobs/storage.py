"""Jobs for table layouts, retention, snapshots and restore."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.plans.cleaning import clean_records
from taxilake.schema import PICKUP, TRIP_FIELDS, TRIP_SCHEMA
from taxilake.session import fresh_dir
from taxilake.sources import layouts
from taxilake.sources.replicas import sync_copy
from taxilake.sources.snapshots import restore_latest, restore_tables, take_snapshot
from taxilake.sources.store import VersionedTable
from taxilake.sources.tables import read_trip_corrections, read_trips
from taxilake.view_sums import SummedViews
from taxilake.views import REFRESH_ORDER, ViewCatalog, changed_figures

UTC = dt.timezone.utc


def _trip_table(spark: SparkSession, purpose: str = "trips") -> VersionedTable:
    return VersionedTable(spark, fresh_dir(spark, purpose), TRIP_SCHEMA)


def write_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips stored with one folder per UTC pickup month, read back."""
    table = VersionedTable(spark, fresh_dir(spark, "trips-by-month"))
    return layouts.write_by_month(table, read_trips(spark, data_dir))


def time_range_trip_scan(spark: SparkSession, data_dir: str,
                         start: dt.datetime = dt.datetime(2016, 3, 15, tzinfo=UTC),
                         end: dt.datetime = dt.datetime(2016, 6, 1, tzinfo=UTC)) -> DataFrame:
    """Trips with pickup in [start, end) from the month-partitioned table,
    reading only the month folders that overlap the range."""
    table = VersionedTable(spark, fresh_dir(spark, "trips-by-month"))
    layouts.write_by_month(table, read_trips(spark, data_dir))
    return layouts.time_range(table, start, end)


def write_distributed_trips(spark: SparkSession, data_dir: str, buckets: int = 32) -> DataFrame:
    """Trips stored in hash buckets of the pickup timestamp, read back."""
    return layouts.write_bucketed(spark, read_trips(spark, data_dir),
                                  fresh_dir(spark, "trips-bucketed"), buckets)


def archive_old_months(spark: SparkSession, data_dir: str,
                       cutoff: dt.datetime = dt.datetime(2016, 1, 1, tzinfo=UTC)) -> DataFrame:
    """Move trips before the cutoff to an archive table and drop them from
    the live one; every row ends up in exactly one of the two."""
    live = _trip_table(spark, "live")
    layouts.exchange_by_month(live, [], read_trips(spark, data_dir), "initial copy")
    archive = _trip_table(spark, "archive")
    layouts.archive_before(live, archive, cutoff)
    layouts.archive_before(live, archive, cutoff)  # a rerun changes nothing
    return (live.read().withColumn("location", F.lit("live"))
                .unionByName(archive.read().withColumn("location", F.lit("archive"))))


def snapshot_tables(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Snapshot the trip table and the refreshed dashboard views."""
    trips = read_trips(spark, data_dir)
    catalog = ViewCatalog(spark, fresh_dir(spark, "views"))
    catalog.refresh_all(trips)
    tables = {"taxi_trips": trips}
    tables.update({name: catalog.read(name) for name in REFRESH_ORDER
                   if catalog.version_of(name) is not None})
    when = at or dt.datetime.now(UTC).replace(microsecond=0)
    return take_snapshot(spark, tables, fresh_dir(spark, "snapshots"), when)


def restore_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot, load more, snapshot, load more, leave an incomplete
    snapshot, then restore: the table holds the second snapshot's rows."""
    root = fresh_dir(spark, "snapshots")
    trips = read_trips(spark, data_dir)
    table = _trip_table(spark)
    table.append(trips, note="initial copy")
    t1 = dt.datetime(2017, 1, 1, 0, 0, 1, tzinfo=UTC)
    take_snapshot(spark, {"taxi_trips": table.read()}, root, t1)
    table.append(trips, note="second copy")
    take_snapshot(spark, {"taxi_trips": table.read()}, root, t1 + dt.timedelta(seconds=1))
    table.append(trips, note="third copy")
    take_snapshot(spark, {"taxi_trips": table.read()}, root, t1 + dt.timedelta(seconds=2),
                  write_manifest=False)
    restore_latest(spark, root, "taxi_trips", table)
    return table.read().select(*TRIP_FIELDS)


#: The figure of each view that its control total sums up.
VIEW_FIGURES = {"mv_trips_by_day": "trip_count", "mv_avg_trip_duration_by_hour": "avg_trip_duration_minutes",
                "mv_tips_mom_change": "total_tips", "mv_tips_qoq_change": "total_tips", "mv_taxi_density": "taxi_count"}


def restore_tables_and_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the trip table with views that are behind it, change both, and
    put all six back as one step; returns rows and control totals."""
    trips, table = read_trips(spark, data_dir), _trip_table(spark)
    catalog, root = ViewCatalog(spark, fresh_dir(spark, "views")), fresh_dir(spark, "snapshots")
    table.append(trips, note="initial copy")
    catalog.refresh_all(table.read())
    table.append(trips, note="second copy")
    tables = {"taxi_trips": table.read()} | {name: catalog.read(name) for name in REFRESH_ORDER}
    take_snapshot(spark, tables, root, dt.datetime.now(UTC))
    table.append(trips, note="third copy")
    catalog.refresh_all(table.read())
    restore_tables(spark, root, {"taxi_trips": (table, [])} | {name: catalog.stored(name) for name in REFRESH_ORDER})
    totals = [table.read().agg(F.count("*").alias("row_count"), F.count("*").cast("decimal(38,0)").alias("control_total"))
              .select(F.lit("taxi_trips").alias("table_name"), "*")]
    totals += [catalog.read(name).agg(F.count("*").alias("row_count"), F.sum(figure).cast("decimal(38,0)").alias(
        "control_total")).select(F.lit(name).alias("table_name"), "*") for name, figure in VIEW_FIGURES.items()]
    return functools.reduce(DataFrame.unionByName, totals)


def _latest_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correction that holds for each original record.

    Corrections without a pickup time are passed over, since the table doesn't
    take such trips.
    """
    feed = read_trip_corrections(spark, data_dir).where(F.col(f"corrected.{PICKUP}").isNotNull())
    old = {c: F.col(f"original.{c}").alias(f"old_{c}") for c in TRIP_FIELDS}
    latest = feed.groupBy(*old.values()).agg(
        F.max_by("corrected", F.struct("received_at", "correction_id")).alias("fixed"))
    return latest.select(*[f"old_{c}" for c in TRIP_FIELDS], "fixed.*")


def _trips_by_month(spark: SparkSession, data_dir: str, purpose: str) -> VersionedTable:
    """A new trip table in month folders that holds the given trips."""
    table = _trip_table(spark, purpose)
    layouts.exchange_by_month(table, [], read_trips(spark, data_dir), "initial copy")
    return table


def apply_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trip table, replace its records by their latest corrections
    and return the corrected table.  Every stored copy of a record is corrected."""
    table = _trips_by_month(spark, data_dir, "trips")
    layouts.apply_corrections(table, _latest_corrections(spark, data_dir))
    return table.read()


def restate_views_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the stored trips, bring the dashboard views up to date from the
    months that changed, and list every figure that is different now."""
    table, root = _trips_by_month(spark, data_dir, "trips"), fresh_dir(spark, "views")
    catalog = ViewCatalog(spark, root)
    views = SummedViews(spark, root, catalog)
    views.refresh(table)
    before = {name: catalog.version_of(name) for name in REFRESH_ORDER}
    layouts.apply_corrections(table, _latest_corrections(spark, data_dir))
    views.refresh(table)
    return changed_figures(catalog, before)


def sync_reporting_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the live trip table, then carry what differs over to a reporting
    copy made before; returns the records that the two held in different numbers."""
    live, copy = _trips_by_month(spark, data_dir, "live"), _trip_table(spark, "reporting")
    layouts.exchange_by_month(copy, [], live.read().limit(0), "initial copy", kept=live.read())
    layouts.apply_corrections(live, _latest_corrections(spark, data_dir))
    return sync_copy(copy, live.read(), fresh_dir(spark, "differences"))


def trips_near_place(spark: SparkSession, data_dir: str, lon: float = -73.98, lat: float = 40.75,
                     radius_m: float = 250.0) -> DataFrame:
    """Trips that began within a radius of a place, from a table clustered by
    pickup position, with their distance in metres."""
    table = _trip_table(spark, "trips-by-place")
    return layouts.trips_near(layouts.write_by_place(table, read_trips(spark, data_dir)), lon, lat, radius_m)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean copy of the trip table, stored apart from it and read back."""
    table = VersionedTable(spark, fresh_dir(spark, "clean-trips"))
    table.replace(clean_records(read_trips(spark, data_dir)), note="clean copy")
    return table.read()
