"""Jobs for the dashboard views and trip reports over ``taxi_trips``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.operators.ordering import sorted_in_place, sorted_small

from taxilake.plans import trip_reports as R
from taxilake.plans import trip_views as V
from taxilake.plans import zone_reports as Z
from taxilake.sources.tables import read_taxi_zones, read_trips, read_zone_cells


def trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sorted_small(V.trips_by_day(read_trips(spark, data_dir)), "trip_date")


def avg_trip_duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return sorted_small(V.avg_trip_duration_by_hour(read_trips(spark, data_dir)), "pickup_hour")


def tips_mom_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return sorted_in_place(V.tips_mom_change(read_trips(spark, data_dir)), "month", "pickup_hour")


def tips_qoq_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return sorted_in_place(V.tips_qoq_change(read_trips(spark, data_dir)), "quarter", "pickup_hour")


def tips_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return sorted_in_place(V.tips_yoy_change(read_trips(spark, data_dir)), "year", "pickup_hour")


def taxi_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest cell first (ties by lat_grid, lon_grid); the grid inside the
    box is bounded, so the result is small."""
    return sorted_small(V.taxi_density(read_trips(spark, data_dir)),
                        F.desc("taxi_count"), "lat_grid", "lon_grid")


def trips_mom_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.trips_mom_change(read_trips(spark, data_dir))


def density_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.density_by_hour(read_trips(spark, data_dir))


def dropoff_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.dropoff_density(read_trips(spark, data_dir))


def pickup_dropoff_cell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.pickup_dropoff_cell_pairs(read_trips(spark, data_dir))


def top_density_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_density_cells(read_trips(spark, data_dir))


def trips_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.trips_by_weekday_hour(read_trips(spark, data_dir))


def avg_trip_duration_by_month_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.avg_trip_duration_by_month_hour(read_trips(spark, data_dir))


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revenue_by_day(read_trips(spark, data_dir))


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.payment_mix_by_month(read_trips(spark, data_dir))


def vendor_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.vendor_trips_by_month(read_trips(spark, data_dir))


def trip_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.trip_distance_histogram(read_trips(spark, data_dir))


def rolling_7day_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rolling_7day_trip_count(read_trips(spark, data_dir))


def peak_hour_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.peak_hour_by_day(read_trips(spark, data_dir))


def card_tip_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.card_tip_rate_by_hour(read_trips(spark, data_dir))


def days_without_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.days_without_trips(read_trips(spark, data_dir))


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_trip_rows(read_trips(spark, data_dir))


def trip_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.trip_quality_profile(read_trips(spark, data_dir))


def trip_duration_quantiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.trip_duration_quantiles_by_hour(read_trips(spark, data_dir))


def distinct_cells_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distinct_cells_by_day(read_trips(spark, data_dir))


def heavy_hitter_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.heavy_hitter_cells(read_trips(spark, data_dir))


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole trip table, 19 columns in table order, nothing converted."""
    return read_trips(spark, data_dir)


def dense_cell_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.dense_cell_regions(read_trips(spark, data_dir))


def pickup_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from taxilake.plans.models import pickup_hotspot_clusters as run
    return run(read_trips(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from taxilake.plans.models import trip_duration_model as run
    return run(read_trips(spark, data_dir))


def tip_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from taxilake.plans.models import tip_amount_model as run
    return run(read_trips(spark, data_dir))


def daily_trip_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from taxilake.plans.models import daily_trip_forecast as run
    return run(read_trips(spark, data_dir))


def fare_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    from taxilake.plans.models import fare_anomaly_detection as run
    return run(read_trips(spark, data_dir))


def trip_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.trip_speed_by_hour(read_trips(spark, data_dir))


def trip_speed_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.trip_speed_by_cell(read_trips(spark, data_dir))


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zone_flows(read_trips(spark, data_dir), read_zone_cells(spark, data_dir),
                        read_taxi_zones(spark, data_dir))


def zone_taxi_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zone_taxi_balance(read_trips(spark, data_dir), read_zone_cells(spark, data_dir),
                               read_taxi_zones(spark, data_dir))


def shareable_trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.shareable_trips_by_hour(read_trips(spark, data_dir), read_zone_cells(spark, data_dir))


def occupied_taxis_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.occupied_taxis_by_hour(read_trips(spark, data_dir))


def unusual_zone_demand(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2015, 1, 1),
                        last: dt.date = dt.date(2016, 12, 31)) -> DataFrame:
    return Z.unusual_zone_demand(read_trips(spark, data_dir), read_zone_cells(spark, data_dir),
                                 read_taxi_zones(spark, data_dir), first, last)


def fewest_taxis_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.fewest_taxis_by_day(read_trips(spark, data_dir), read_zone_cells(spark, data_dir))
