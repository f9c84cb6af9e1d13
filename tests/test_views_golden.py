"""The five views on eleven hand-made edge-case trips."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from taxilake.functions.numeric import percent_change_text
from taxilake.plans import trip_views as V
from tests.trip_rows import edge_trips


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_trips_by_day(spark):
    got = rows(V.trips_by_day(edge_trips(spark)).orderBy("trip_date"))
    assert got == [(dt.date(2015, 1, 15), 2), (dt.date(2016, 1, 10), 1), (dt.date(2016, 1, 31), 1),
                   (dt.date(2016, 2, 29), 2), (dt.date(2016, 3, 1), 2), (dt.date(2016, 3, 31), 1),
                   (dt.date(2016, 4, 1), 2)]


def test_avg_duration_drops_bad_and_rounds_half_up(spark):
    got = rows(V.avg_trip_duration_by_hour(edge_trips(spark)).orderBy("pickup_hour"))
    assert got == [(0, 0), (8, 3), (23, 15)]


def test_tips_mom_change(spark):
    got = rows(V.tips_mom_change(edge_trips(spark)).orderBy("month", "pickup_hour"))
    assert got == [
        ("2015-01", 8, 3, "No change"), ("2016-01", 8, 4, "33.33"),
        ("2016-01", 23, 0, "No change"), ("2016-02", 8, 4, "0.00"),
        ("2016-02", 23, 5, "No change"), ("2016-03", 0, -3, "No change"),
        ("2016-03", 8, 1, "-75.00"), ("2016-03", 23, None, None),
        ("2016-04", 0, 3, "-200.00"), ("2016-04", 23, 7, "No change")]


def test_tips_qoq_change_sums_raw_tips(spark):
    got = rows(V.tips_qoq_change(edge_trips(spark)).orderBy("quarter", "pickup_hour"))
    assert got == [
        ("2015-Q1", 8, 3, "No change"), ("2016-Q1", 0, -3, "No change"),
        ("2016-Q1", 8, 10, "233.33"), ("2016-Q1", 23, 5, "No change"),
        ("2016-Q2", 0, 3, "-200.00"), ("2016-Q2", 23, 7, "40.00")]


def test_taxi_density_rounds_half_away_and_keeps_corners(spark):
    got = sorted(rows(V.taxi_density(edge_trips(spark))), key=lambda r: (-r[2], r[0], r[1]))
    assert got == [(D("-73.986"), D("40.759"), 3), (D("-74.050"), D("40.630"), 1),
                   (D("-73.900"), D("40.700"), 1), (D("-73.750"), D("40.850"), 1)]


def test_percent_change_is_exact(spark):
    df = spark.createDataFrame([(20002, 20001), (1, 3), (3, -3), (4, 3), (None, 5), (5, 0),
                                (5, None), (-1, 3)], "c bigint, p bigint")
    got = [r[0] for r in df.select(percent_change_text(F.col("c"), F.col("p"))).collect()]
    assert got == ["0.00", "-66.67", "-200.00", "33.33", None, "No change", "No change", "-133.33"]


def test_rollup_feeds_views_exactly(spark, sf_mid):
    from taxilake.sources.tables import read_trips
    trips = read_trips(spark, sf_mid)
    rollup = V.trip_hour_rollup(trips).cache()
    pairs = [
        (V.trips_by_day(trips), V.trips_by_day_from_rollup(rollup)),
        (V.avg_trip_duration_by_hour(trips), V.avg_duration_from_rollup(rollup)),
        (V.tips_mom_change(trips), V.tips_change_from_rollup(rollup, "month")),
        (V.tips_qoq_change(trips), V.tips_change_from_rollup(rollup, "quarter")),
    ]
    for direct, derived in pairs:
        assert direct.exceptAll(derived).count() == 0
        assert derived.exceptAll(direct).count() == 0


def test_grid_cell_of_odd_values_is_null_not_an_error(spark):
    from taxilake.functions.geo import grid_cell
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (5000.0,), (-73.9855,), (None,)], "x double")
    got = [r[0] for r in df.select(grid_cell("x")).collect()]
    assert got[:3] == [None, None, None] and got[3] == D("-73.986") and got[4] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_grid_index_agrees_with_the_decimal_rule(spark, folder):
    import os

    from taxilake.functions.geo import grid_cell, grid_index
    from tests.conftest import data_root
    trips = spark.read.parquet(os.path.join(data_root(), folder, "taxi_trips.parquet"))
    cols = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
    values = trips.select(F.explode(F.array(*cols)).alias("x"))
    edge = spark.createDataFrame([(-73.98549999999999,), (-73.9855,), (40.7585,), (40.75849999999999,),
                                  (-73.98963848053018,), (-74.0505,), (0.0005,), (-0.0005,)], "x double")
    both = values.unionByName(edge).where(F.abs("x") < 1000)
    mismatched = both.where(~(grid_index("x")).eqNullSafe((grid_cell("x") * 1000).cast("long")))
    assert mismatched.count() == 0


def test_split_sum_is_exact_past_the_long_range(spark):
    from decimal import Decimal as Dec

    from taxilake.functions.numeric import cents, split_sum, split_sum_total
    big = 4_611_686_018_427_387_000  # about 2**62: two of them overflow a long
    df = spark.createDataFrame([(big,), (big,), (-5,), (None,)], "v bigint")
    total = df.agg(*split_sum(F.col("v"), "s")).select(split_sum_total("s")).collect()[0][0]
    assert total == Dec(2 * big - 5)
    money = spark.createDataFrame([(Dec("99999999.99"),), (Dec("-0.01"),), (None,)], "m decimal(10,2)")
    total = money.agg(*split_sum(cents(F.col("m")), "s")).select(split_sum_total("s", 2)).collect()[0][0]
    assert total == Dec("99999999.98")
    empty = spark.createDataFrame([(None,)], "m decimal(10,2)")
    assert empty.agg(*split_sum(cents(F.col("m")), "s")).select(split_sum_total("s", 2)).collect()[0][0] is None
