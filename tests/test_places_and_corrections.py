"""Searches around a place, corrected views, table copies and fleet sizes, on rows made up here."""

import collections
import datetime as dt
import glob
import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from taxilake.functions.geo import boxes_around
from taxilake.plans.zone_reports import fewest_taxis_by_day
from taxilake.schema import TRIP_SCHEMA
from taxilake.session import fresh_dir
from taxilake.sources import layouts, replicas
from taxilake.sources.replicas import record_differences, sync_copy
from taxilake.sources.store import VersionedTable
from tests.trip_rows import edge_trips, trip


def metres(lon, lat, to_lon, to_lat):
    """Distance by the angle between two directions from the Earth's centre."""
    def direction(x, y):
        x, y = math.radians(x), math.radians(y)
        return math.cos(y) * math.cos(x), math.cos(y) * math.sin(x), math.sin(y)
    a, b = direction(lon, lat), direction(to_lon, to_lat)
    return 6_371_000 * 2 * math.asin(min(1.0, math.dist(a, b) / 2))


@pytest.fixture(scope="module")
def scattered(spark):
    rng = random.Random(5)
    odd = [(None, 40.7), (float("nan"), 40.7), (-73.98, float("inf")), (0.0, 0.0), (-181.0, 40.75), (40.75, -73.98),
           (180.0, 10.0), (-180.0, 10.0), (-179.999, 10.0), (12.0, 90.0), (-100.0, 89.999)]
    spots = odd + [(rng.gauss(-73.98, 0.02), rng.gauss(40.75, 0.02)) for _ in range(4000)] + [(0.0, 0.0)] * 2000
    rows = [trip(f"2016-03-{1 + n % 28:02d} 08:00:00", None, lon, lat) for n, (lon, lat) in enumerate(spots)]
    path = fresh_dir(spark, "scattered")
    spark.createDataFrame(rows, TRIP_SCHEMA).coalesce(1).write.parquet(path)
    table = VersionedTable(spark, fresh_dir(spark, "places"), TRIP_SCHEMA)
    layouts.write_by_place(table, spark.read.schema(TRIP_SCHEMA).parquet(path), files=64)
    return spots, table


@pytest.mark.parametrize("lon, lat, radius", [
    (-73.98, 40.75, 250), (-73.98, 40.75, 0), (180.0, 10.0, 500), (-179.9995, 10.0, 500), (50.0, 89.9995, 900), (0.0, 0.0, 1)])
def test_trips_near_a_place_are_those_of_a_plain_search(scattered, lon, lat, radius):
    spots, table = scattered
    valid = [s for s in spots if s[0] is not None and abs(s[0]) <= 180 and abs(s[1]) <= 90]
    expected = sorted(d for x, y in valid if (d := metres(x, y, lon, lat)) <= radius)
    found = sorted(r.distance_m for r in layouts.trips_near(table.read(), lon, lat, radius).collect())
    assert found == pytest.approx(expected, abs=1e-3)


def test_clustered_files_are_narrow_in_both_directions(scattered):
    spots, table = scattered
    box, = boxes_around(-73.98, 40.75, 250)
    bounds = []
    for path in glob.glob(f"{table.current().data_dirs[0]}/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        for group in map(meta.row_group, range(meta.num_row_groups)):
            stats = {group.column(c).path_in_schema: group.column(c).statistics for c in range(group.num_columns)}
            bounds.append((group.num_rows, stats["pickup_longitude"], stats["pickup_latitude"]))
    assert sum(rows for rows, *_ in bounds) == len(spots)
    # A position with a third of all rows fills many files.
    assert max(rows for rows, *_ in bounds) < len(spots) / 20

    def read(west, east, south, north):
        return sum(rows for rows, lon, lat in bounds if not (lon.has_min_max and lat.has_min_max) or (
            lon.min <= east and lon.max >= west and lat.min <= north and lat.max >= south))
    # 64 files of 94 trips each; in order of one coordinate, a strip of the other would touch all 43 of the city.
    assert read(box.west, box.east, box.south, box.north) < len(spots) / 5
    assert max(read(box.west, box.east, -90, 90), read(-180, 180, box.south, box.north)) < len(spots) / 2


def corrections(spark, pairs):
    rows = [old + new for old, new in pairs]
    names = [f"old_{c}" for c in TRIP_SCHEMA.names] + TRIP_SCHEMA.names
    fields = [f.dataType.simpleString() for f in TRIP_SCHEMA.fields] * 2
    return spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in zip(names, fields)))


def test_a_copy_is_brought_in_line_by_its_differences(spark):
    copy, live = (VersionedTable(spark, fresh_dir(spark, name), TRIP_SCHEMA) for name in ("copy", "live"))
    layouts.exchange_by_month(copy, [], edge_trips(spark).union(edge_trips(spark).limit(3)), "start")
    more = spark.createDataFrame([trip("2016-05-01 08:00:00")] * 3, TRIP_SCHEMA)
    layouts.exchange_by_month(live, [], edge_trips(spark).where("tip_amount is not null").union(more), "start")
    count = lambda table: collections.Counter(map(str, table.read().collect()))
    was, now = count(copy), count(live)
    kept = {f for f in copy.current().data_dirs if layouts.month_of(f) == "2016-04"}
    found = sync_copy(copy, live.read(), fresh_dir(spark, "d")).collect()
    assert sorted((r.copies_before, r.copies_after) for r in found) == sorted(
        (was[k], now[k]) for k in was.keys() | now.keys() if was[k] != now[k])
    assert count(copy) == now and kept <= set(copy.current().data_dirs)
    assert record_differences(copy.read(), live.read()).count() == 0
    assert sync_copy(copy, live.read(), fresh_dir(spark, "d")).count() == 0


def test_only_trips_that_differ_are_gathered_again(spark, monkeypatch):
    """Trips that a correction or a sync leaves alone stay where they lie in their month."""
    copy, live = (VersionedTable(spark, fresh_dir(spark, name), TRIP_SCHEMA) for name in ("copy", "live"))
    for table in (copy, live):
        layouts.exchange_by_month(table, [], edge_trips(spark), "start")
    gathered, exchange = [], layouts.exchange_by_month

    def counted(table, folders, trips, note, kept=None):
        gathered.append((trips.count(), kept.count() if kept is not None else 0))
        exchange(table, folders, trips, note, kept)

    for module in (layouts, replicas):
        monkeypatch.setattr(module, "exchange_by_month", counted)
    wrong, fixed = (trip("2015-01-15 08:00:00", "2015-01-15 08:02:00", -73.9855, 40.7585, tip) for tip in ("1.25", "7.77"))
    layouts.apply_corrections(live, corrections(spark, [(wrong, fixed)]))
    sync_copy(copy, live.read(), fresh_dir(spark, "d"))
    assert [n for n, _ in gathered] == [1, 1] and all(kept > 0 for _, kept in gathered)
    assert record_differences(copy.read(), live.read()).count() == 0
    assert copy.current().rows == live.current().rows == edge_trips(spark).count()


def test_fewest_taxis_is_the_best_matching(spark):
    rng = random.Random(3)
    cells = spark.createDataFrame([(1, "-73.980", "40.750"), (2, "-73.970", "40.750")], "zone_id long, x string, y string").select(
        "zone_id", F.col("x").cast("decimal(7,3)").alias("lon_grid"), F.col("y").cast("decimal(7,3)").alias("lat_grid"))
    spots, trips = [-73.98, -73.97, -70.0], []
    for day in (1, 2, 3):
        for _ in range(25):
            start = dt.datetime(2016, 3, day, 21) + dt.timedelta(minutes=5 * rng.randrange(30))
            end = start + dt.timedelta(minutes=5 * rng.randrange(-1, 8))
            trips.append(trip(str(start), str(end), rng.choice(spots), 40.75, dropoff_longitude=rng.choice(spots), dropoff_latitude=40.75))
    rows = spark.createDataFrame(trips + trips[:5], TRIP_SCHEMA)
    expected = {}
    for day in (1, 2, 3):
        kept = [t for t in dict.fromkeys(trips) if t[1].day == day and t[2] > t[1]]
        follows = [[j for j, b in enumerate(kept) if a[9] == b[5] != -70.0
                    and dt.timedelta(0) <= b[1] - a[2] <= dt.timedelta(minutes=15)] for a in kept]
        partner = {}

        def place(i, seen):
            for j in follows[i]:
                if j not in seen:
                    seen.add(j)
                    if j not in partner or place(partner[j], seen):
                        partner[j] = i
                        return True
            return False
        links = sum(place(i, set()) for i in range(len(kept)))
        expected[dt.date(2016, 3, day)] = (len(kept), len(kept) - links)
    found = {r.trip_date: (r.trips, r.fewest_taxis) for r in fewest_taxis_by_day(rows, cells).collect()}
    assert found == expected
