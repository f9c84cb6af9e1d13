"""Reports on taxi zones and on how busy the fleet is.

A position belongs to the zone that lists its grid cell.  Zones cover a city,
so their tables are small next to the trips.
"""

from __future__ import annotations

import collections
import datetime as dt
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilake.functions.geo import grid_index
from taxilake.functions.numeric import cents, split_sum, split_sum_total
from taxilake.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, duration_micros, utc_date, utc_hour
from taxilake.operators.medians import exact_medians, with_group_values
from taxilake.schema import DROPOFF, PICKUP, TRIP_FIELDS


def _zones_by_cell(zone_cells: DataFrame, prefix: str = "") -> DataFrame:
    return zone_cells.select(F.col("zone_id").alias(f"{prefix}zone_id"),
                             *[(F.col(f"{axis}_grid") * 1000).cast("long").alias(f"{prefix}{axis}_cell")
                               for axis in ("lon", "lat")])


def with_zones(trips: DataFrame, zone_cells: DataFrame) -> DataFrame:
    """Add ``pickup_zone_id`` and ``dropoff_zone_id``, NULL outside all zones."""
    for end in ("pickup", "dropoff"):
        cells = [f"{end}_lon_cell", f"{end}_lat_cell"]
        trips = trips.withColumns({cells[0]: grid_index(f"{end}_longitude"),
                                   cells[1]: grid_index(f"{end}_latitude")})
        trips = trips.join(_zones_by_cell(zone_cells, f"{end}_"), cells, "left").drop(*cells)
    return trips


def zone_flows(trips: DataFrame, zone_cells: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips from zone to zone with their median minutes and summed totals.

    Ends outside all zones count under a NULL zone, so the trips add up to
    the whole table.  Only trips that end after they start have a duration.
    """
    keys = ["pickup_zone_id", "dropoff_zone_id"]
    placed = with_zones(trips, zone_cells)
    flows = placed.groupBy(*keys).agg(F.count("*").alias("trips"),
                                      *split_sum(cents(F.col("total_amount")), "total"))
    timed = placed.where(F.col(DROPOFF) > F.col(PICKUP)).select(
        *keys, (duration_micros(PICKUP, DROPOFF) / 60_000_000).alias("minutes"))
    flows = with_group_values(flows, exact_medians(timed, keys, "minutes", "median_minutes").drop("trips"),
                              keys)
    for end in ("pickup", "dropoff"):
        flows = flows.join(zones.select(F.col("zone_id").alias(f"{end}_zone_id"),
                                        F.col("borough").alias(f"{end}_borough"),
                                        F.col("zone_name").alias(f"{end}_zone")),
                           f"{end}_zone_id", "left")
    return flows.select(*keys, "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone",
                        "trips", "median_minutes", split_sum_total("total", 2).alias("total_sum"))


def zone_taxi_balance(trips: DataFrame, zone_cells: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups, dropoffs and their difference per zone and UTC hour of day,
    with a row for every zone and hour.  Each end of a trip counts by itself.

    Trips are counted per cell and hour before any zone is looked up.
    """
    ends = None
    for end, time in (("pickup", PICKUP), ("dropoff", DROPOFF)):
        counted = (trips.where(F.col(time).isNotNull())
                   .groupBy(grid_index(f"{end}_longitude").alias("lon_cell"),
                            grid_index(f"{end}_latitude").alias("lat_cell"),
                            utc_hour(time).alias("hour_of_day"))
                   .agg(F.count("*").alias("n")).withColumn("end", F.lit(end)))
        ends = counted if ends is None else ends.unionByName(counted)
    busy = (ends.join(_zones_by_cell(zone_cells), ["lon_cell", "lat_cell"])
                .groupBy("zone_id", "hour_of_day")
                .agg(*[F.sum(F.when(F.col("end") == end, F.col("n")).otherwise(0)).alias(f"{end}s")
                       for end in ("pickup", "dropoff")]))
    hours = zones.select("zone_id", "borough", "zone_name",
                         F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    pickups, dropoffs = (F.coalesce(c, F.lit(0)) for c in ("pickups", "dropoffs"))
    return hours.join(busy, ["zone_id", "hour_of_day"], "left").select(
        "zone_id", "hour_of_day", "borough", "zone_name", pickups.alias("pickups"),
        dropoffs.alias("dropoffs"), (dropoffs - pickups).alias("balance"))


def shareable_trips_by_hour(trips: DataFrame, zone_cells: DataFrame, minutes: int = 5) -> DataFrame:
    """Trips that another trip between the same two zones follows or precedes
    by at most ``minutes``, per UTC pickup hour.  Repeated records are one trip.

    Trips are counted per zone pair and instant, and instants are compared
    day by day; those near midnight are shown to both days.
    """
    reach = minutes * 60_000_000
    placed = with_zones(trips.select(*TRIP_FIELDS).distinct(), zone_cells)
    at = F.unix_micros(PICKUP).alias("at")
    pair = ["pickup_zone_id", "dropoff_zone_id"]
    instants = placed.groupBy(*pair, at).agg(F.count("*").alias("n"))

    def day(moment):
        return F.floor(moment / MICROS_PER_DAY)

    t = F.col("at")
    shown = instants.withColumn("day", F.explode(F.array_distinct(
        F.array(day(t - reach), day(t), day(t + reach)))))
    order = Window.partitionBy(*pair, "day").orderBy("at")
    near = ((F.col("n") > 1) | (t - F.lag("at").over(order) <= reach)
            | (F.lead("at").over(order) - t <= reach))
    judged = shown.withColumn("near", F.coalesce(near, F.lit(False))).where(F.col("day") == day(t))
    hour = F.floor(F.pmod(t, F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")
    # Trips outside all zones count 0: a filter on the zones would be moved below
    # the joins and there repeat the long cell expressions.
    n = F.when(F.col("pickup_zone_id").isNotNull() & F.col("dropoff_zone_id").isNotNull(),
               F.col("n")).otherwise(0)
    return (judged.groupBy(hour.alias("pickup_hour"))
                  .agg(F.sum(n).alias("trips"),
                       F.sum(F.when(F.col("near"), n).otherwise(0)).alias("shareable_trips"))
                  .where("trips > 0").withColumn("share", F.col("shareable_trips") / F.col("trips")))


def occupied_taxis_by_hour(trips: DataFrame) -> DataFrame:
    """The most trips under way at one instant of each UTC hour, and their
    mean number over the hour.  Repeated records are one trip, and a trip
    that ends at an instant is no longer under way then.

    Starts and ends are netted per instant.  Each hour then needs only its
    own instants and the number of trips that it takes over, so the one
    window over all time runs on a row per hour.
    """
    kept = trips.where(F.col(DROPOFF) > F.col(PICKUP)).select(*TRIP_FIELDS).distinct()
    changes = kept.select(F.explode(F.array(
        F.struct(F.unix_micros(PICKUP).alias("at"), F.lit(1).alias("by")),
        F.struct(F.unix_micros(DROPOFF).alias("at"), F.lit(-1).alias("by")))).alias("c"))
    instants = changes.groupBy("c.at").agg(F.sum("c.by").alias("by")).withColumn(
        "hour", F.floor(F.col("at") / MICROS_PER_HOUR))

    in_order = Window.partitionBy("hour").orderBy("at")
    until = F.coalesce(F.lead("at").over(in_order), (F.col("hour") + 1) * MICROS_PER_HOUR)
    steps = instants.select("hour", "at", "by", F.sum("by").over(in_order).alias("more"),
                            (until - F.col("at")).alias("lasts"))
    hours = steps.groupBy("hour").agg(
        F.sum("by").alias("net"), F.max("more").alias("top"), F.min("at").alias("first"),
        F.sum(F.col("more").cast("double") * F.col("lasts")).alias("area"))

    all_hours = Window.orderBy("hour")
    total = F.sum("net").over(all_hours)
    hours = hours.select("*", (total - F.col("net")).alias("before"), total.alias("after"),
                         F.lead("hour").over(all_hours).alias("next"))
    start = F.col("hour") * MICROS_PER_HOUR
    # Trips taken over are under way at the hour's start unless something changes right then.
    peak = F.greatest(F.col("before") + F.col("top"),
                      F.when(F.col("first") > start, F.col("before")).otherwise(0))
    active = hours.select("hour", peak.alias("peak_trips"),
                          (F.col("before") + F.col("area") / MICROS_PER_HOUR).alias("mean_trips"))
    quiet = hours.where((F.col("after") > 0) & (F.col("next") > F.col("hour") + 1)).select(
        F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"),
        F.col("after").alias("peak_trips"), F.col("after").cast("double").alias("mean_trips"))
    return active.unionByName(quiet).where("peak_trips > 0").select(
        F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour_start"),
        "peak_trips", "mean_trips")


def unusual_zone_demand(trips: DataFrame, zone_cells: DataFrame, zones: DataFrame,
                        first: dt.date, last: dt.date) -> DataFrame:
    """Pickups per zone and UTC date against what is usual there: the median of
    the same weekday in the four weeks before and after, as far as they lie
    between ``first`` and ``last``.  Every zone has a row for every date.

    Trips are counted per cell and date before any zone is looked up.
    """
    date = utc_date(PICKUP)
    counted = (trips.where(date.between(F.lit(first), F.lit(last)))
               .groupBy(grid_index("pickup_longitude").alias("lon_cell"),
                        grid_index("pickup_latitude").alias("lat_cell"), date.alias("trip_date"))
               .agg(F.count("*").alias("n")))
    busy = (counted.join(_zones_by_cell(zone_cells), ["lon_cell", "lat_cell"])
                   .groupBy("zone_id", "trip_date").agg(F.sum("n").alias("n")))
    dates = zones.withColumn("trip_date", F.explode(F.sequence(F.lit(first), F.lit(last))))
    daily = dates.join(busy, ["zone_id", "trip_date"], "left").withColumn(
        "pickups", F.coalesce("n", F.lit(0)).cast("long"))
    # No date is missing, so seven rows are a week.
    in_order = Window.partitionBy("zone_id").orderBy("trip_date")
    weeks = [F.lag("pickups", 7 * week).over(in_order) for week in (-4, -3, -2, -1, 1, 2, 3, 4)]
    known = F.array_sort(F.array_compact(F.array(*weeks)))
    size = F.size("known")
    middle = [F.get("known", F.floor((size - by) / 2).cast("int")) for by in (1, 0)]
    return (daily.withColumn("known", known)
                 .withColumn("usual_pickups", F.when(size > 0, (middle[0] + middle[1]) / 2.0))
                 .select("zone_id", "trip_date", "borough", "zone_name", "pickups", "usual_pickups",
                         (F.col("pickups") - F.col("usual_pickups")).alias("difference")))


def link_trips(batches: Iterable[pd.DataFrame], reach: int) -> Iterator[pd.DataFrame]:
    """How many of each moment's pickups follow a dropoff at most ``reach`` before.

    Moments come in order, zone by zone and date by date.  Every taxi waits
    equally long, so it is best to give each pickup the taxi that has waited longest.
    """
    place, waiting = None, collections.deque()
    for batch in batches:
        links = []
        for date, zone, at, ends, starts in batch.itertuples(index=False):
            if place != (date, zone):
                place, waiting = (date, zone), collections.deque()
            waiting.append([at, ends])
            linked = 0
            while waiting and linked < starts:
                if waiting[0][0] >= at - reach:
                    taken = min(starts - linked, waiting[0][1])
                    linked += taken
                    waiting[0][1] -= taken
                    if waiting[0][1]:
                        break
                waiting.popleft()
            links.append(linked)
        yield pd.DataFrame({"trip_date": batch["trip_date"], "links": links})


def fewest_taxis_by_day(trips: DataFrame, zone_cells: DataFrame, minutes: int = 15) -> DataFrame:
    """The fewest taxis that could serve each UTC date's trips, if a taxi can
    go on with any trip that starts in the zone of its last dropoff within
    ``minutes``.  Repeated records are one trip.

    Each link between two trips saves a taxi, and links in different zones
    don't compete.  Trips are counted per zone and instant first, and a task
    goes through the instants of its zones' days in order, holding only the taxis
    that wait.
    """
    kept = trips.where(F.col(DROPOFF) > F.col(PICKUP)).select(*TRIP_FIELDS).distinct()
    placed = with_zones(kept, zone_cells).withColumn("trip_date", utc_date(PICKUP))
    ends = F.explode(F.array(*[
        F.struct(F.col(f"{end}_zone_id").alias("zone_id"), F.unix_micros(time).alias("at"),
                 F.lit(int(end == "dropoff")).alias("ends"), F.lit(int(end == "pickup")).alias("starts"))
        for end, time in (("pickup", PICKUP), ("dropoff", DROPOFF))]))
    moments = (placed.select("trip_date", ends.alias("e")).select("trip_date", "e.*")
                     .groupBy("trip_date", "zone_id", "at")
                     .agg(F.sum("ends").alias("ends"), F.sum("starts").alias("starts")))
    # A dropoff on a later date leads to no trip of this one.
    useful = moments.where(F.col("zone_id").isNotNull()
                           & (F.floor(F.col("at") / MICROS_PER_DAY) == F.unix_date("trip_date")))

    in_order = (useful.repartition("trip_date", "zone_id").sortWithinPartitions("trip_date", "zone_id", "at")
                      .select("trip_date", "zone_id", "at", "ends", "starts"))
    saved = (in_order.mapInPandas(lambda batches: link_trips(batches, minutes * 60_000_000), "trip_date date, links long")
                     .groupBy("trip_date").agg(F.sum("links").alias("links")))
    daily = moments.groupBy("trip_date").agg(F.sum("starts").alias("trips"))
    return daily.join(saved, "trip_date", "left").select(
        "trip_date", "trips", (F.col("trips") - F.coalesce("links", F.lit(0))).alias("fewest_taxis"))
