"""The five dashboard views and the hourly rollup that can feed four of them.

Each view reads only the columns it needs, so column pruning reaches the
Parquet scan; every grouping is a partial (map-side) then final hash
aggregate, so a hot key (one busy cell, one busy day) is combined before the
shuffle.  Rounding happens once, at the end, on exact decimal sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.functions.geo import CITY_BOX, BoundingBox
from taxilake.functions.numeric import (
    cents,
    round_half_up_div,
    split_sum,
    split_sum_total,
    whole_number,
)
from taxilake.functions.time import (
    duration_micros,
    period_key,
    period_label,
    utc_date,
    utc_hour,
)
from taxilake.operators.cells import cells_in_box, count_cells
from taxilake.operators.period_change import with_percent_change
from taxilake.schema import DROPOFF, PICKUP

MICROS_PER_MINUTE = 60_000_000


def _kept_duration(trips: DataFrame) -> DataFrame:
    """Rows with a dropoff strictly after pickup, with their elapsed micros."""
    return (trips.where(F.col(DROPOFF) > F.col(PICKUP))
                 .select(utc_hour(PICKUP).alias("pickup_hour"),
                         utc_date(PICKUP).alias("trip_date"),
                         duration_micros(PICKUP, DROPOFF).alias("micros")))


def rounded_mean_minutes(micros_sum: F.Column, rows: F.Column) -> F.Column:
    """Exact mean of positive durations in whole minutes, halves up."""
    return round_half_up_div(micros_sum, rows.cast("decimal(38,0)") * MICROS_PER_MINUTE)


# ---------------------------------------------------------------- the views

def trips_by_day(trips: DataFrame) -> DataFrame:
    """Trips per UTC pickup date; every row counts (no filter)."""
    return (trips.groupBy(utc_date(PICKUP).alias("trip_date"))
                 .agg(F.count("*").alias("trip_count")))


def avg_trip_duration_by_hour(trips: DataFrame) -> DataFrame:
    """Mean duration in whole minutes per UTC pickup hour, pooling all dates.

    Zero, negative and missing durations are dropped; there is no upper cap.
    """
    kept = _kept_duration(trips)
    return (kept.groupBy("pickup_hour")
                .agg(*split_sum(F.col("micros"), "s"), F.count("*").alias("n"))
                .select("pickup_hour",
                        rounded_mean_minutes(split_sum_total("s"), F.col("n"))
                        .alias("avg_trip_duration_minutes")))


_CHANGE_COLUMN = {"month": "mom_percent_change", "quarter": "qoq_percent_change",
                  "year": "yoy_percent_change"}


def tips_change(trips: DataFrame, period: str) -> DataFrame:
    """Rounded tip totals per (period, hour) with the change on the same
    hour's previous present period.

    The total is the exact decimal sum rounded half away from zero before the
    change is computed; a group whose tips are all NULL has a NULL total.
    """
    date = utc_date(PICKUP)
    sums = (trips.groupBy(period_key(period, date).alias("period_key"),
                          utc_hour(PICKUP).alias("pickup_hour"))
                 .agg(*split_sum(cents(F.col("tip_amount")), "tip"))
                 .select("period_key", "pickup_hour", split_sum_total("tip", 2).alias("tip_sum")))
    return finish_tips_change(sums, period)


def finish_tips_change(sums: DataFrame, period: str) -> DataFrame:
    """From exact (period_key, pickup_hour, tip_sum) rows to the view."""
    totals = sums.select("period_key", "pickup_hour",
                         whole_number(F.col("tip_sum")).alias("total_tips"))
    out = _CHANGE_COLUMN[period]
    changed = with_percent_change(totals, "total_tips", "period_key", ["pickup_hour"], out)
    return changed.select(period_label(period, F.col("period_key")).alias(period),
                          "pickup_hour", "total_tips", out)


def tips_mom_change(trips: DataFrame) -> DataFrame:
    return tips_change(trips, "month")


def tips_qoq_change(trips: DataFrame) -> DataFrame:
    return tips_change(trips, "quarter")


def tips_yoy_change(trips: DataFrame) -> DataFrame:
    return tips_change(trips, "year")


def taxi_density(trips: DataFrame, box: BoundingBox = CITY_BOX, digits: int = 3) -> DataFrame:
    """Pickups per grid cell inside the box (nothing divided by area)."""
    return count_cells(cells_in_box(trips, box=box, digits=digits))


# ------------------------------------------------------ the shared rollup

def trip_hour_rollup(trips: DataFrame) -> DataFrame:
    """One unrounded row per (UTC pickup date, hour).

    Holds exact sums only, so the day, hour, month and quarter views follow
    from it exactly, with rounding at the very end.
    """
    kept = F.col(DROPOFF) > F.col(PICKUP)
    micros = F.when(kept, duration_micros(PICKUP, DROPOFF))
    return (trips.groupBy(utc_date(PICKUP).alias("trip_date"),
                          utc_hour(PICKUP).alias("pickup_hour"))
                 .agg(F.count("*").alias("trip_count"),
                      *split_sum(cents(F.col("tip_amount")), "tip"),
                      F.count("tip_amount").alias("tip_rows"),
                      F.count_if(F.coalesce(kept, F.lit(False))).alias("duration_rows"),
                      *split_sum(micros, "micros"))
                 .select("trip_date", "pickup_hour", "trip_count",
                         split_sum_total("tip", 2).alias("tip_sum"), "tip_rows", "duration_rows",
                         split_sum_total("micros").alias("duration_micros")))


def trips_by_day_from_rollup(rollup: DataFrame) -> DataFrame:
    return (rollup.groupBy("trip_date")
                  .agg(F.sum("trip_count").cast("bigint").alias("trip_count")))


def avg_duration_from_rollup(rollup: DataFrame) -> DataFrame:
    hours = (rollup.groupBy("pickup_hour")
                   .agg(F.sum("duration_micros").alias("s"),
                        F.sum("duration_rows").alias("n"))
                   .where(F.col("n") > 0))
    return hours.select("pickup_hour",
                        rounded_mean_minutes(F.col("s"), F.col("n"))
                        .alias("avg_trip_duration_minutes"))


def tips_change_from_rollup(rollup: DataFrame, period: str) -> DataFrame:
    sums = (rollup.groupBy(period_key(period, F.col("trip_date")).alias("period_key"),
                           "pickup_hour")
                  .agg(F.sum("tip_sum").alias("tip_sum")))
    return finish_tips_change(sums, period)


def tips_change_from_hourly_sums(hourly: DataFrame, period: str) -> DataFrame:
    """Finish a tip-change view from per-hour-window sums (window_start,
    trip_count, tip_sum), as kept by the streaming job: exact sums per
    (period, hour of day), rounded only at the end."""
    start = F.col("window_start")
    sums = (hourly.groupBy(period_key(period, utc_date(start)).alias("period_key"),
                           utc_hour(start).alias("pickup_hour"))
                  .agg(F.sum("tip_sum").alias("tip_sum")))
    return finish_tips_change(sums, period)
