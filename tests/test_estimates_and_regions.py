"""Approximate reports within their stated error, and cell regions, checked
against brute-force answers computed here."""

import bisect
import collections

from pyspark.sql import functions as F

from taxilake.operators.cells import cells_in_box, count_cells
from taxilake.plans import trip_reports as R
from taxilake.functions.time import utc_date, utc_hour
from taxilake.sources.tables import read_trips


def test_quantiles_within_rank_error(spark, sf_mid):
    trips = read_trips(spark, sf_mid)
    got = {r.pickup_hour: r for r in R.trip_duration_quantiles_by_hour(trips).collect()}
    kept = (trips.where(F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime"))
                 .select(utc_hour("tpep_pickup_datetime").alias("h"),
                         ((F.unix_micros("tpep_dropoff_datetime") - F.unix_micros("tpep_pickup_datetime"))
                          / 1e6).alias("s")).collect())
    by_hour = collections.defaultdict(list)
    for h, s in kept:
        by_hour[h].append(s)
    for h, values in by_hour.items():
        values.sort()
        n = len(values)
        assert got[h].trips == n
        for q, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds"), (0.99, "p99_seconds")):
            v = got[h][col]
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo <= hi, "not an observed duration"
            target = q * n
            assert min(abs(r - target) for r in (lo, hi)) <= 0.01 * n or lo <= target <= hi


def test_distinct_cells_within_five_percent(spark, sf_mid):
    trips = read_trips(spark, sf_mid)
    got = {r.trip_date: r.distinct_cells for r in R.distinct_cells_by_day(trips).collect()}
    exact = {r[0]: r[1] for r in cells_in_box(trips, keep=(utc_date("tpep_pickup_datetime").alias("d"),))
             .groupBy("d").agg(F.countDistinct("lon_cell", "lat_cell")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_heavy_hitters(spark, sf_mid):
    trips = read_trips(spark, sf_mid)
    cells = {(r.lon_grid, r.lat_grid): r.taxi_count for r in count_cells(cells_in_box(trips)).collect()}
    n = sum(cells.values())
    got = {(r.lon_grid, r.lat_grid): r.taxi_count for r in R.heavy_hitter_cells(trips).collect()}
    for cell, c in cells.items():
        if c > 0.01 * n:
            assert cell in got and abs(got[cell] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert cell not in got


def test_dense_regions_match_union_find(spark, sf_small):
    rows = R.dense_cell_regions(read_trips(spark, sf_small)).collect()
    cells = {(int(r.lon_grid * 1000), int(r.lat_grid * 1000)): r for r in rows}
    parent = {k: k for k in cells}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    for (x, y) in cells:
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                other = (x + dx, y + dy)
                if other in cells:
                    a, b = find((x, y)), find(other)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for k in cells:
        groups[find(k)].append(k)
    for root, members in groups.items():
        trips_sum = sum(cells[m].taxi_count for m in members)
        for m in members:
            r = cells[m]
            assert (int(r.region_lon * 1000), int(r.region_lat * 1000)) == min(members)
            assert r.region_cells == len(members) and r.region_trips == trips_sum


def test_speed_quantiles_within_rank_error(spark, sf_mid):
    trips = read_trips(spark, sf_mid)
    got = {r.pickup_hour: r for r in R.trip_speed_by_hour(trips).collect()}
    d = F.col("trip_distance")
    mins = (F.unix_micros("tpep_dropoff_datetime") - F.unix_micros("tpep_pickup_datetime")) / 3.6e9
    rows = (trips.where((F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime")) & (d > 0)
                        & ~F.isnan(d) & (d < float("inf")))
                 .select(utc_hour("tpep_pickup_datetime").alias("h"), (d / mins).alias("v")).collect())
    by_hour = collections.defaultdict(list)
    for h, v in rows:
        by_hour[h].append(v)
    for h, values in by_hour.items():
        values.sort()
        n = len(values)
        assert got[h].trips == n
        assert got[h].share_over_fast == sum(v > 60 for v in values) / n
        for q, col in ((0.5, "median_mph"), (0.95, "p95_mph")):
            lo = bisect.bisect_left(values, got[h][col]) + 1
            hi = bisect.bisect_right(values, got[h][col])
            assert lo <= hi and (lo <= q * n <= hi or min(abs(lo - q * n), abs(hi - q * n)) <= 0.01 * n)
