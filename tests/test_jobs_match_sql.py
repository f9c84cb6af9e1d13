"""Stored-table jobs agree with plain-SQL statements of their results."""

import pytest

from taxilake.jobs import loading, storage, streams, views
from taxilake.jobs import statement as job_statement
from taxilake.plans import statement
from tests.helpers import assert_same_bag, duckdb_rows

JOBS = {
    "scan_trip_directory": (loading.scan_trip_directory, job_statement),
    "repeat_delivery_report": (loading.repeat_delivery_report, job_statement),
    "feed_delivery_lag": (loading.feed_delivery_lag, job_statement),
    "write_trips_by_month": (storage.write_trips_by_month, job_statement),
    "time_range_trip_scan": (storage.time_range_trip_scan, job_statement),
    "write_distributed_trips": (storage.write_distributed_trips, job_statement),
    "archive_old_months": (storage.archive_old_months, job_statement),
    "restore_latest_snapshot": (storage.restore_latest_snapshot, job_statement),
    "restore_tables_and_views": (storage.restore_tables_and_views, job_statement),
    "trips_near_place": (storage.trips_near_place, job_statement),
    "clean_trips": (storage.clean_trips, job_statement),
    "preview_view_rows": (views.preview_view_rows, job_statement),
    "read_trips_by_day_view": (views.read_trips_by_day_view, job_statement),
    "view_keyed_lookup": (views.view_keyed_lookup, job_statement),
    "trip_hour_rollup": (views.trip_hour_rollup, statement),
    "stream_trips_by_day": (streams.stream_trips_by_day, job_statement),
    "stream_hourly_tip_sums": (streams.stream_hourly_tip_sums, job_statement),
    "stream_density_updates": (streams.stream_density_updates, job_statement),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf_mid, name):
    job, sql = JOBS[name]
    assert_same_bag(job(spark, sf_mid).collect(), duckdb_rows(sql(name), sf_mid))
