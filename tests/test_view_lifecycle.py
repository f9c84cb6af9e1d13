"""Stored views: definitions, staleness, atomic refresh and rebuild reports."""

import pytest
from pyspark.sql import functions as F

from taxilake.jobs import views as JV
from taxilake.plans import trip_views as V
from taxilake.session import fresh_dir
from taxilake.sources.store import NotPopulated
from taxilake.views import ViewCatalog, ViewError
from tests.trip_rows import edge_trips


def test_define_read_refresh(spark):
    catalog = ViewCatalog(spark, fresh_dir(spark, "v"))
    catalog.define("mv_trips_by_day")
    with pytest.raises(NotPopulated):
        catalog.read("mv_trips_by_day")
    with pytest.raises(ViewError):
        catalog.define("mv_trips_by_day")
    trips = edge_trips(spark)
    assert catalog.refresh("mv_trips_by_day", trips) == 7
    assert catalog.read("mv_trips_by_day").agg(F.sum("trip_count")).collect()[0][0] == 11
    # A later session sees the definition and the stored result.
    again = ViewCatalog(spark, catalog.root)
    assert again.read("mv_trips_by_day").count() == 7


def test_failed_refresh_keeps_previous_result(spark):
    catalog = ViewCatalog(spark, fresh_dir(spark, "v"))
    catalog.define("mv_taxi_density")
    trips = edge_trips(spark)
    catalog.refresh("mv_taxi_density", trips)
    broken = trips.withColumn("pickup_longitude",
                              F.raise_error(F.lit("simulated failure")).cast("double"))
    with pytest.raises(Exception):
        catalog.refresh("mv_taxi_density", broken)
    rows = catalog.read("mv_taxi_density").collect()
    assert [r.taxi_count for r in rows] == [3, 1, 1, 1]


def test_refresh_all_reports_each_view(spark, sf_small):
    report = {r.view: (r.status, r.row_count) for r in JV.refresh_all_views(spark, sf_small).collect()}
    assert set(report) == {"mv_avg_trip_duration_by_hour", "mv_tips_mom_change",
                           "mv_tips_qoq_change", "mv_taxi_density", "mv_trips_by_day"}
    assert all(status == "ok" for status, _ in report.values())
    from taxilake.sources.tables import read_trips
    assert report["mv_taxi_density"][1] == V.taxi_density(read_trips(spark, sf_small)).count()


def test_define_view_unpopulated(spark, sf_small):
    rows = JV.define_view_unpopulated(spark, sf_small).collect()
    assert len(rows) == 5
    assert all(r.read_before_refresh == "error" and r.define_again == "error" for r in rows)


def test_refresh_view_atomic(spark, sf_small):
    rows = JV.refresh_view_atomic(spark, sf_small).collect()
    before = {r.trip_date: r.trip_count for r in rows if r.stage == "after_failed_refresh"}
    after = {r.trip_date: r.trip_count for r in rows if r.stage == "after_refresh"}
    assert before and set(before) == set(after)
    assert all(after[d] == 2 * before[d] for d in before)


def test_shared_scan_equals_separate_refreshes(spark, sf_small):
    from taxilake.sources.tables import read_trips
    trips = read_trips(spark, sf_small)
    got = {r.view: r.row_count for r in JV.refresh_views_shared_scan(spark, sf_small).collect()}
    assert got["mv_trips_by_day"] == V.trips_by_day(trips).count()
    assert got["mv_tips_qoq_change"] == V.tips_qoq_change(trips).count()
