"""Physical plans of the views: pruned columns, pushed filters, no Python."""

import contextlib
import io
import re

import pytest

from taxilake.jobs import reports


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


READS = {
    "trips_by_day": {"tpep_pickup_datetime"},
    "avg_trip_duration_by_hour": {"tpep_pickup_datetime", "tpep_dropoff_datetime"},
    "tips_mom_change": {"tpep_pickup_datetime", "tip_amount"},
    "tips_qoq_change": {"tpep_pickup_datetime", "tip_amount"},
    "taxi_density": {"pickup_longitude", "pickup_latitude"},
}


@pytest.mark.parametrize("name", sorted(READS))
def test_view_reads_only_its_columns_without_python(spark, sf_small, name):
    text = plan_text(getattr(reports, name)(spark, sf_small))
    schema_line = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    read = set(re.findall(r"[<,](\w+):", schema_line))
    assert read == READS[name]
    assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_density_box_reaches_parquet(spark, sf_small):
    text = plan_text(reports.taxi_density(spark, sf_small))
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    for bound in ("GreaterThanOrEqual(pickup_longitude,-74.05)", "LessThanOrEqual(pickup_longitude,-73.75)",
                  "GreaterThanOrEqual(pickup_latitude,40.63)", "LessThanOrEqual(pickup_latitude,40.85)"):
        assert bound in pushed


def test_aggregations_combine_before_the_shuffle(spark, sf_small):
    text = plan_text(reports.taxi_density(spark, sf_small))
    assert "partial_count" in text


def test_duplicates_need_no_shuffle_on_the_bucketed_table(spark, sf_small):
    from taxilake.plans import trip_reports as R
    from taxilake.session import fresh_dir
    from taxilake.sources import layouts
    from taxilake.sources.tables import read_trips

    trips = read_trips(spark, sf_small)
    folder = fresh_dir(spark, "bucketed")
    layouts.write_bucketed(spark, trips, folder, 8)
    reopened = layouts.open_bucketed(spark, folder, 8)
    text = plan_text(R.duplicate_trip_rows(reopened))
    assert "Exchange" not in text
    got = R.duplicate_trip_rows(reopened)
    want = R.duplicate_trip_rows(trips)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
