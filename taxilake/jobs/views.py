"""Jobs around the stored views: rebuilds, definitions, atomic refresh,
keyed lookups, dashboard reads and the shared-scan refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.plans import trip_views as V
from taxilake.schema import PICKUP, TRIP_SCHEMA
from taxilake.session import fresh_dir
from taxilake.sources.store import VersionedTable
from taxilake.sources.tables import read_trips
from taxilake.views import ViewCatalog


def _catalog(spark: SparkSession) -> ViewCatalog:
    return ViewCatalog(spark, fresh_dir(spark, "views"))


def _stored_trips(spark: SparkSession, data_dir: str) -> VersionedTable:
    """A stored trip table holding the input trips once."""
    table = VersionedTable(spark, fresh_dir(spark, "trips"), TRIP_SCHEMA)
    table.append(read_trips(spark, data_dir), note="initial copy")
    return table


def refresh_all_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five dashboard views in turn; (view, status, row_count)."""
    return _catalog(spark).refresh_all(read_trips(spark, data_dir))


def define_view_unpopulated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define, read, define again, refresh and read each view on a fresh
    catalog; reading before the refresh and the second definition fail."""
    catalog = _catalog(spark)
    trips = read_trips(spark, data_dir)
    rows = []
    for name in ["mv_trips_by_day", "mv_avg_trip_duration_by_hour", "mv_tips_mom_change",
                 "mv_tips_qoq_change", "mv_taxi_density"]:
        catalog.define(name)
        outcome = []
        for step in (lambda: catalog.read(name).count(), lambda: catalog.define(name)):
            try:
                step()
                outcome.append("ok")
            except Exception:  # the error is the expected result here
                outcome.append("error")
        catalog.refresh(name, trips)
        rows.append((name, outcome[0], outcome[1], catalog.read(name).count()))
    return spark.createDataFrame(
        rows, "view string, read_before_refresh string, define_again string, rows_after_refresh bigint")


def refresh_view_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, double the trips, fail a refresh part-way, read; refresh,
    read.  The failed refresh leaves the first result in place."""
    catalog = _catalog(spark)
    trips = _stored_trips(spark, data_dir)
    name = "mv_trips_by_day"
    catalog.define(name)
    catalog.refresh(name, trips.read())
    trips.append(read_trips(spark, data_dir), note="second copy")
    # A refresh whose job fails part-way: the task holding the latest pickup
    # hits an error while the others run.
    latest = trips.read().agg(F.max(PICKUP)).collect()[0][0]
    failing = trips.read().withColumn(
        PICKUP, F.when(F.col(PICKUP) == F.lit(latest), F.raise_error(F.lit("simulated failure")))
                 .otherwise(F.col(PICKUP)))
    try:
        catalog.refresh(name, failing)
    except Exception:  # the failure is the point of this step
        pass
    # Each read names the version it saw, so the answer does not change when
    # the next refresh swaps in a new version.
    stale = catalog.version_of(name)
    catalog.refresh(name, trips.read())
    fresh = catalog.version_of(name)
    return (catalog.read(name, version=stale)
                   .select(F.lit("after_failed_refresh").alias("stage"), "trip_date", "trip_count")
                   .unionByName(catalog.read(name, version=fresh)
                                .select(F.lit("after_refresh").alias("stage"),
                                        "trip_date", "trip_count")))


def view_keyed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months 2016-01..2016-03, hours 7..9 of the stored month tip view."""
    catalog = _catalog(spark)
    name = "mv_tips_mom_change"
    catalog.define(name)
    catalog.refresh(name, read_trips(spark, data_dir))
    return catalog.lookup(name, F.col("month").between("2016-01", "2016-03")
                          & F.col("pickup_hour").between(7, 9))


def read_trips_by_day_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard read of the day view after more trips arrived but before a
    refresh: the view still shows the trips as of its refresh."""
    catalog = _catalog(spark)
    trips = _stored_trips(spark, data_dir)
    catalog.define("mv_trips_by_day")
    catalog.refresh("mv_trips_by_day", trips.read())
    trips.append(read_trips(spark, data_dir), note="second copy")
    return catalog.read("mv_trips_by_day")


def preview_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 rows of the day view in display order."""
    catalog = _catalog(spark)
    catalog.define("mv_trips_by_day")
    catalog.refresh("mv_trips_by_day", read_trips(spark, data_dir))
    return catalog.read("mv_trips_by_day", limit=100)


def trip_hour_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unrounded (date, hour) rollup, stored as a table."""
    table = VersionedTable(spark, fresh_dir(spark, "rollup"))
    table.replace(V.trip_hour_rollup(read_trips(spark, data_dir)),
                  sort_by=["trip_date", "pickup_hour"], note="hourly rollup")
    return table.read()


SHARED = {
    "mv_trips_by_day": V.trips_by_day_from_rollup,
    "mv_avg_trip_duration_by_hour": V.avg_duration_from_rollup,
    "mv_tips_mom_change": lambda r: V.tips_change_from_rollup(r, "month"),
    "mv_tips_qoq_change": lambda r: V.tips_change_from_rollup(r, "quarter"),
}


def refresh_views_shared_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the day, hour, month and quarter views from one pass over the
    trips: the pass writes the unrounded hourly rollup, and each view is
    finished from it (rounding only at the end)."""
    catalog = _catalog(spark)
    rollup_table = VersionedTable(spark, fresh_dir(spark, "rollup"))
    rollup_table.replace(V.trip_hour_rollup(read_trips(spark, data_dir)), note="shared scan")
    rollup = rollup_table.read()
    rows = []
    for name, finish in SHARED.items():
        catalog.define(name)
        rows.append((name, catalog.store(name, finish(rollup))))
    return spark.createDataFrame(rows, "view string, row_count bigint")

