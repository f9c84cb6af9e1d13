"""Further reports over the trip table, in the same style as the views:
aggregate first (partial, map-side), then finish on the small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilake.functions.geo import CITY_BOX, BoundingBox, box_filter, grid_index, in_box
from taxilake.functions.time import (
    duration_micros,
    month_key,
    month_label,
    utc_date,
    utc_hour,
)
from taxilake.operators.cells import cells_in_box, count_cells, with_grid_labels
from taxilake.operators.medians import exact_medians
from taxilake.operators.period_change import with_percent_change
from taxilake.functions.numeric import cents, split_sum, split_sum_total
from taxilake.plans.trip_views import rounded_mean_minutes
from taxilake.schema import DROPOFF, PICKUP, TRIP_FIELDS



def _month(col: str = PICKUP) -> F.Column:
    return month_key(utc_date(col))


def trips_mom_change(trips: DataFrame) -> DataFrame:
    """Trips per UTC pickup month with the change on the previous present month."""
    counts = trips.groupBy(_month().alias("month_key")).agg(F.count("*").alias("trip_count"))
    changed = with_percent_change(counts, "trip_count", "month_key", [], "mom_percent_change")
    return changed.select(month_label(F.col("month_key")).alias("month"),
                          "trip_count", "mom_percent_change")


def density_by_hour(trips: DataFrame, box: BoundingBox = CITY_BOX) -> DataFrame:
    """Pickup cells per UTC hour of day; summed over hours it is taxi_density."""
    cells = cells_in_box(trips, box=box, keep=(utc_hour(PICKUP).alias("pickup_hour"),))
    return count_cells(cells, by=["pickup_hour"])


def dropoff_density(trips: DataFrame, box: BoundingBox = CITY_BOX) -> DataFrame:
    """Dropoff positions per grid cell inside the box, by the pickup cell rule."""
    return count_cells(cells_in_box(trips, "dropoff_longitude", "dropoff_latitude", box))


def pickup_dropoff_cell_pairs(trips: DataFrame, box: BoundingBox = CITY_BOX) -> DataFrame:
    """Trips per (pickup cell, dropoff cell), both ends inside the box."""
    kept = trips.where(box_filter("pickup_longitude", "pickup_latitude", box)
                       & box_filter("dropoff_longitude", "dropoff_latitude", box))
    pairs = (kept.groupBy(grid_index("pickup_longitude").alias("pickup_lon_cell"),
                          grid_index("pickup_latitude").alias("pickup_lat_cell"),
                          grid_index("dropoff_longitude").alias("dropoff_lon_cell"),
                          grid_index("dropoff_latitude").alias("dropoff_lat_cell"))
                 .agg(F.count("*").alias("trips")))
    return with_grid_labels(with_grid_labels(pairs, prefix="pickup_"), prefix="dropoff_")


def top_density_cells(trips: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` busiest pickup cells, ties by lat_grid then lon_grid."""
    order = [F.desc("taxi_count"), F.asc("lat_grid"), F.asc("lon_grid")]
    top = count_cells(cells_in_box(trips)).orderBy(*order).limit(n)
    # The window sees at most n rows: a top-k was taken first.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "lon_grid", "lat_grid", "taxi_count")


def trips_by_weekday_hour(trips: DataFrame) -> DataFrame:
    """Trips per (ISO weekday 1=Monday..7=Sunday, UTC hour), and the number of
    distinct dates of that weekday with a trip in that hour.

    Counting per (date, hour) first replaces a distinct count with two
    partial aggregations.
    """
    per_day = (trips.groupBy(utc_date(PICKUP).alias("d"), utc_hour(PICKUP).alias("pickup_hour"))
                    .agg(F.count("*").alias("c")))
    return (per_day.groupBy((F.weekday("d") + 1).alias("weekday"), "pickup_hour")
                   .agg(F.sum("c").cast("bigint").alias("trip_count"),
                        F.count("*").alias("days")))


def avg_trip_duration_by_month_hour(trips: DataFrame) -> DataFrame:
    """Mean duration in whole minutes per (UTC month, hour), halves up."""
    kept = trips.where(F.col(DROPOFF) > F.col(PICKUP))
    grouped = (kept.groupBy(_month().alias("month_key"), utc_hour(PICKUP).alias("pickup_hour"))
                   .agg(F.count("*").alias("trips"),
                        *split_sum(duration_micros(PICKUP, DROPOFF), "s")))
    return grouped.select(month_label(F.col("month_key")).alias("month"), "pickup_hour", "trips",
                          rounded_mean_minutes(split_sum_total("s"), F.col("trips"))
                          .alias("avg_trip_duration_minutes"))


def revenue_by_day(trips: DataFrame) -> DataFrame:
    """Exact money sums per UTC pickup day (NULL when a day has no values)."""
    money = {"fare_sum": "fare_amount", "tip_sum": "tip_amount",
             "tolls_sum": "tolls_amount", "total_sum": "total_amount"}
    sums = [agg for out, src in money.items() for agg in split_sum(cents(F.col(src)), out)]
    return (trips.groupBy(utc_date(PICKUP).alias("trip_date"))
                 .agg(F.count("*").alias("trips"), *sums)
                 .select("trip_date", "trips",
                         *[split_sum_total(out, 2).alias(out) for out in money]))


def payment_mix_by_month(trips: DataFrame) -> DataFrame:
    """Trips and their share per (UTC month, payment type); NULL is a type."""
    counts = (trips.groupBy(_month().alias("month_key"), "payment_type")
                   .agg(F.count("*").alias("trip_count")))
    month_total = F.sum("trip_count").over(Window.partitionBy("month_key"))
    return counts.select(month_label(F.col("month_key")).alias("month"), "payment_type",
                         "trip_count", (F.col("trip_count") / month_total).alias("share"))


def vendor_trips_by_month(trips: DataFrame) -> DataFrame:
    """Trips and summed finite distance per (UTC month, vendor)."""
    d = F.col("trip_distance")
    finite = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < float("inf"))
    return (trips.groupBy(_month().alias("month_key"), "vendorid")
                 .agg(F.count("*").alias("trip_count"),
                      F.sum(F.when(finite, d)).alias("distance_sum"))
                 .select(month_label(F.col("month_key")).alias("month"), "vendorid",
                         "trip_count", "distance_sum"))


def trip_distance_histogram(trips: DataFrame, top_bin: int = 50) -> DataFrame:
    """Trips per whole-mile distance bin.

    Bin is floor(distance) below ``top_bin``, ``top_bin`` at or above it
    (infinity included), -1 for negatives, NULL for NULL or NaN.
    """
    d = F.col("trip_distance")
    bin_ = (F.when(d.isNull() | F.isnan(d), F.lit(None).cast("int"))
             .when(d < 0, F.lit(-1))
             .when(d >= top_bin, F.lit(top_bin))
             .otherwise(F.floor(d).cast("int")))
    return trips.groupBy(bin_.alias("bin")).agg(F.count("*").alias("trip_count"))


def rolling_7day_trip_count(trips: DataFrame, days: int = 7) -> DataFrame:
    """Trips per pickup day and over the ``days`` calendar days ending on it.

    Each day's count is sent to the days it contributes to, then summed:
    a distributed equi-aggregation instead of a window over all days.
    """
    daily = trips.groupBy(utc_date(PICKUP).alias("trip_date")).agg(F.count("*").alias("trip_count"))
    spread = daily.select(F.explode(F.sequence(F.col("trip_date"),
                                               F.date_add("trip_date", days - 1))).alias("trip_date"),
                          "trip_count")
    windowed = spread.groupBy("trip_date").agg(F.sum("trip_count").cast("bigint").alias("trips_7d"))
    return daily.join(windowed, "trip_date", "inner")


def peak_hour_by_day(trips: DataFrame) -> DataFrame:
    """Busiest UTC hour of each pickup day (earliest on ties) and its trips."""
    hourly = (trips.groupBy(utc_date(PICKUP).alias("trip_date"), utc_hour(PICKUP).alias("h"))
                   .agg(F.count("*").alias("c")))
    best = F.max(F.struct(F.col("c"), (-F.col("h")).alias("neg_hour")))
    return (hourly.groupBy("trip_date")
                  .agg(best.alias("best"), F.sum("c").cast("bigint").alias("day_trips"))
                  .select("trip_date", (-F.col("best.neg_hour")).cast("int").alias("peak_hour"),
                          F.col("best.c").alias("peak_trips"), "day_trips"))


def card_tip_rate_by_hour(trips: DataFrame) -> DataFrame:
    """Card trips' summed tips over summed fares per UTC hour (exact sums)."""
    kept = trips.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0)
                       & F.col("tip_amount").isNotNull())
    return (kept.groupBy(utc_hour(PICKUP).alias("pickup_hour"))
                .agg(F.count("*").alias("trips"),
                     *split_sum(cents(F.col("tip_amount")), "tips"),
                     *split_sum(cents(F.col("fare_amount")), "fares"))
                .select("pickup_hour", "trips",
                        (split_sum_total("tips", 2).cast("double")
                         / split_sum_total("fares", 2).cast("double")).alias("tip_rate")))


def days_without_trips(trips: DataFrame, first_year: int = 2015, last_year: int = 2016) -> DataFrame:
    """Dates with no trips between the first and last pickup date of the
    covered years, with the length of the trip-free run holding each.

    The distinct dates of a bounded span (at most a few hundred per year)
    are paired with their successor; each gap is expanded into its dates.
    """
    d = utc_date(PICKUP)
    present = (trips.select(d.alias("trip_date"))
                    .where(F.year("trip_date").between(first_year, last_year))
                    .distinct())
    nxt = F.lead("trip_date").over(Window.orderBy("trip_date"))
    gaps = (present.select("trip_date", nxt.alias("next_date"))
                   .where(F.datediff("next_date", "trip_date") > 1)
                   .select(F.explode(F.sequence(F.date_add("trip_date", 1),
                                                F.date_sub("next_date", 1))).alias("missing"),
                           (F.datediff("next_date", "trip_date") - 1).alias("gap_days")))
    return gaps.select(F.col("missing").alias("trip_date"), F.col("gap_days").cast("int"))


def duplicate_trip_rows(trips: DataFrame) -> DataFrame:
    """Records stored more than once (all 19 columns equal, NULL = NULL,
    NaN = NaN), with their number of copies."""
    return (trips.groupBy(*TRIP_FIELDS).agg(F.count("*").alias("copies"))
                 .where(F.col("copies") > 1))


def trip_quality_profile(trips: DataFrame, box: BoundingBox = CITY_BOX) -> DataFrame:
    """Counts of suspect records per UTC pickup month.

    Rows are first grouped on all 19 columns (one shuffle, combined map-side),
    so extra copies fall out of the same pass as the per-kind counts.
    """
    distinct = trips.groupBy(*TRIP_FIELDS).agg(F.count("*").alias("c"))
    c = F.col("c")

    def weighted(flag: F.Column) -> F.Column:
        return F.sum(F.when(F.coalesce(flag, F.lit(False)), c).otherwise(0)).cast("bigint")

    lon, lat = F.col("pickup_longitude"), F.col("pickup_latitude")
    return (distinct.groupBy(_month().alias("month_key"))
                    .agg(F.sum(c).cast("bigint").alias("trips"),
                         weighted(F.col(DROPOFF).isNull()).alias("null_dropoff"),
                         weighted(F.col(DROPOFF) <= F.col(PICKUP)).alias("nonpositive_duration"),
                         weighted(~in_box(lon, lat, box)).alias("outside_box"),
                         weighted((lon == 0) & (lat == 0)).alias("zero_position"),
                         weighted(F.col("tip_amount") < 0).alias("negative_tip"),
                         weighted(F.col("tip_amount").isNull()).alias("null_tip"),
                         F.sum(c - 1).cast("bigint").alias("extra_copies"))
                    .withColumn("month", month_label(F.col("month_key")))
                    .select("month", "trips", "null_dropoff", "nonpositive_duration",
                            "outside_box", "zero_position", "negative_tip", "null_tip",
                            "extra_copies"))


def trip_duration_quantiles_by_hour(trips: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile durations (seconds) per
    UTC pickup hour, with the exact kept count.

    ``percentile_approx`` merges mergeable summaries across partitions; its
    rank error is at most 1/accuracy of the rows (0.1% by default, a tenth
    of the 1% the report allows), and it returns observed values.
    """
    kept = trips.where(F.col(DROPOFF) > F.col(PICKUP))
    secs = (duration_micros(PICKUP, DROPOFF) / 1_000_000).alias("secs")
    q = F.percentile_approx("secs", [0.5, 0.9, 0.99], accuracy)
    return (kept.select(utc_hour(PICKUP).alias("pickup_hour"), secs)
                .groupBy("pickup_hour")
                .agg(F.count("*").alias("trips"), q.alias("q"))
                .select("pickup_hour", "trips",
                        F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p90_seconds"),
                        F.col("q")[2].alias("p99_seconds")))


def distinct_cells_by_day(trips: DataFrame) -> DataFrame:
    """Distinct in-box pickup cells per UTC day.

    Counted exactly in two map-side-combined aggregations: (day, cell) pairs
    first, then pairs per day.  The box holds a fixed number of cells, so
    the pairs stay bounded by days x cells however many trips there are.
    (A HyperLogLog sketch is off by one cell on small days, more than the
    5% the report allows.)
    """
    cells = cells_in_box(trips, keep=(utc_date(PICKUP).alias("trip_date"),))
    pairs = cells.groupBy("trip_date", "lon_cell", "lat_cell").agg(F.count("*").alias("c"))
    return (pairs.groupBy("trip_date")
                 .agg(F.count("*").cast("double").alias("distinct_cells")))


def heavy_hitter_cells(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Cells holding more than ``share`` of in-box pickups, with their counts.

    The grid inside the box has a fixed number of cells (about 66,000 at
    0.001 degrees), so exact per-cell counts are a small, bounded result of a
    map-side-combined aggregation; the total is summed over that result.
    """
    counts = count_cells(cells_in_box(trips))
    total = F.sum("taxi_count").over(Window.partitionBy())
    return (counts.withColumn("__n", total)
                  .where(F.col("taxi_count") > F.col("__n") * share)
                  .select("lon_grid", "lat_grid", "taxi_count"))


def _cell_key(lon: F.Column, lat: F.Column) -> F.Column:
    """A long ordered by (lon_grid, lat_grid); 0.001-degree cells only."""
    return ((lon * 1000).cast("long") + 180_000) * 1_000_000 + ((lat * 1000).cast("long") + 90_000)


def _key_lon(key: F.Column) -> F.Column:
    return ((F.floor(key / 1_000_000) - 180_000) / 1000).cast("decimal(7,3)")


def _key_lat(key: F.Column) -> F.Column:
    return ((F.pmod(key, F.lit(1_000_000)) - 90_000) / 1000).cast("decimal(7,3)")


def dense_cell_regions(trips: DataFrame, busy_share: float = 1e-4) -> DataFrame:
    """Connected regions of busy pickup cells (eight-neighbour touching).

    A cell is busy when it holds at least ``busy_share`` of all in-box
    pickups.  Neighbour pairs come from an equi-join on the eight shifted
    cell keys (no pairwise comparison); regions are the connected
    components, labelled by their cell with the smallest lon_grid, then
    lat_grid.
    """
    from taxilake.operators.components import connected_components
    from taxilake.session import storage_root

    storage_root(trips.sparkSession)  # the busy cells are checkpointed there
    counts = count_cells(cells_in_box(trips))
    total = F.sum("taxi_count").over(Window.partitionBy())
    busy = (counts.withColumn("__n", total)
                  .where(F.col("taxi_count") >= F.col("__n") * busy_share)
                  .select("lon_grid", "lat_grid", "taxi_count",
                          _cell_key(F.col("lon_grid"), F.col("lat_grid")).alias("id"))
                  .checkpoint())
    shifts = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)]
    near = busy.select("id", F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                                                for dx, dy in shifts])).alias("o"))
    # Shifting a key by dx cells of longitude moves it by dx * 1e6; by dy of latitude, by dy.
    candidates = near.select(F.col("id").alias("src"),
                             (F.col("id") + F.col("o.dx") * 1_000_000 + F.col("o.dy")).alias("dst"))
    edges = candidates.join(busy.select(F.col("id").alias("dst")), "dst", "left_semi")
    regions = connected_components(busy.select("id"), edges)
    sized = (busy.join(regions, "id")
                 .withColumn("region_cells", F.count("*").over(Window.partitionBy("component")))
                 .withColumn("region_trips", F.sum("taxi_count").over(Window.partitionBy("component"))))
    return sized.select("lon_grid", "lat_grid", "taxi_count",
                        _key_lon(F.col("component")).alias("region_lon"),
                        _key_lat(F.col("component")).alias("region_lat"),
                        "region_cells", F.col("region_trips").cast("bigint"))


def trip_speed_by_hour(trips: DataFrame, fast_mph: float = 60.0, accuracy: int = 1_000) -> DataFrame:
    """Trip speeds per UTC pickup hour: how many usable trips, the median and
    95th percentile speed in miles per hour (mergeable quantile sketch, rank
    error at most 1/accuracy), and the exact share above ``fast_mph``, a
    sign of meter faults.  Usable: dropoff after pickup and a finite,
    positive distance."""
    d = F.col("trip_distance")
    kept = trips.where((F.col(DROPOFF) > F.col(PICKUP)) & (d > 0) & (d < float("inf"))
                       & ~F.isnan(d))
    hours = duration_micros(PICKUP, DROPOFF) / 3_600_000_000
    speeds = kept.select(utc_hour(PICKUP).alias("pickup_hour"), (d / hours).alias("mph"))
    q = F.percentile_approx("mph", [0.5, 0.95], accuracy)
    return (speeds.groupBy("pickup_hour")
                  .agg(F.count("*").alias("trips"), q.alias("q"),
                       F.count_if(F.col("mph") > fast_mph).alias("fast"))
                  .select("pickup_hour", "trips", F.col("q")[0].alias("median_mph"),
                          F.col("q")[1].alias("p95_mph"),
                          (F.col("fast") / F.col("trips")).alias("share_over_fast")))


def trip_speed_by_cell(trips: DataFrame) -> DataFrame:
    """Exact median speed in miles per hour per UTC pickup hour and in-box
    pickup cell, over trips with a dropoff after the pickup and a finite,
    positive distance."""
    d = F.col("trip_distance")
    kept = trips.where((F.col(DROPOFF) > F.col(PICKUP)) & (d > 0) & (d < float("inf")) & ~F.isnan(d))
    mph = d / (duration_micros(PICKUP, DROPOFF) / 3_600_000_000)
    cells = cells_in_box(kept, keep=(utc_hour(PICKUP).alias("pickup_hour"), mph.alias("mph")))
    medians = exact_medians(cells, ["pickup_hour", "lon_cell", "lat_cell"], "mph", "median_mph")
    return with_grid_labels(medians)
