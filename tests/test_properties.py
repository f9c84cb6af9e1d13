"""Laws of the views on random trips (all rows made up by the generator)."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from taxilake.functions.geo import in_box
from taxilake.plans import trip_views as V
from taxilake.schema import TRIP_SCHEMA
from tests.trip_rows import trip

UTC = dt.timezone.utc
BASE = dt.datetime(2015, 1, 1, tzinfo=UTC)

coordinate = st.one_of(
    st.none(), st.just(float("nan")), st.just(0.0),
    st.sampled_from([-74.05, -73.75, 40.63, 40.85, -73.9855, 40.7585, -73.98549999999999]),
    st.floats(min_value=-74.2, max_value=-73.6, allow_nan=False),
    st.floats(min_value=40.5, max_value=41.0, allow_nan=False))
tip = st.one_of(st.none(), st.decimals(min_value=Decimal("-20"), max_value=Decimal("500"), places=2))


@st.composite
def trips(draw):
    rows = []
    for _ in range(draw(st.integers(min_value=1, max_value=40))):
        pickup = BASE + dt.timedelta(seconds=draw(st.integers(min_value=0, max_value=2 * 366 * 86400)))
        seconds = draw(st.one_of(st.none(), st.integers(min_value=-600, max_value=4 * 3600)))
        dropoff = None if seconds is None else pickup + dt.timedelta(seconds=seconds)
        t = draw(tip)
        rows.append(trip(pickup.isoformat(), dropoff.isoformat() if dropoff else None,
                          draw(coordinate), draw(coordinate), None if t is None else str(t)))
    return rows


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=trips())
def test_view_laws(spark, rows):
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    n = len(rows)
    assert V.trips_by_day(df).agg(F.sum("trip_count")).collect()[0][0] == n
    kept = df.where(in_box("pickup_longitude", "pickup_latitude")).count()
    assert (V.taxi_density(df).agg(F.sum("taxi_count")).collect()[0][0] or 0) == kept
    twice = df.unionByName(df)
    day_once = {r.trip_date: r.trip_count for r in V.trips_by_day(df).collect()}
    day_twice = {r.trip_date: r.trip_count for r in V.trips_by_day(twice).collect()}
    assert day_twice == {k: 2 * v for k, v in day_once.items()}
    assert sorted(V.avg_trip_duration_by_hour(twice).collect()) == \
        sorted(V.avg_trip_duration_by_hour(df).collect())
    spread = df.repartition(7)
    for view in (V.tips_mom_change, V.taxi_density, V.avg_trip_duration_by_hour):
        a, b = view(df), view(spread)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
