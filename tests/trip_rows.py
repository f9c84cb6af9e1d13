"""Small trip tables built inside tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from taxilake.schema import TRIP_SCHEMA

UTC = dt.timezone.utc


def ts(text: str | None):
    if text is None or text == "":
        return None
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def trip(pickup, dropoff=None, lon=-73.9855, lat=40.7585, tip="2.25", **over):
    row = dict(
        vendorid=2, tpep_pickup_datetime=ts(pickup), tpep_dropoff_datetime=ts(dropoff),
        passenger_count=1, trip_distance=2.4, pickup_longitude=lon, pickup_latitude=lat,
        ratecodeid=1, store_and_fwd_flag=False, dropoff_longitude=-73.9712,
        dropoff_latitude=40.7831, payment_type=1, fare_amount=Decimal("11.00"),
        extra=Decimal("0.50"), mta_tax=Decimal("0.50"),
        tip_amount=None if tip is None else Decimal(tip), tolls_amount=Decimal("0"),
        improvement_surcharge=Decimal("0.30"), total_amount=Decimal("14.55"))
    row.update(over)
    return tuple(row[f.name] for f in TRIP_SCHEMA.fields)


# Eleven edge-case trips: zero, negative and missing durations, a year-long
# gap between months, NULL and negative tips, (0, 0), NaN and missing
# positions, box corners, and a 16-digit longitude on a rounding boundary.
EDGE_TRIPS = [
    trip("2015-01-15 08:00:00", "2015-01-15 08:02:00", -73.9855, 40.7585, "1.25"),
    trip("2015-01-15 08:59:59", "2015-01-15 09:02:59", -73.9864, 40.7594, "1.25"),
    trip("2016-01-10 08:10:00", "2016-01-10 08:10:00", -74.05, 40.63, "4.00"),
    trip("2016-02-29 08:10:00", "2016-02-29 08:05:00", -73.75, 40.85, "4.40"),
    trip("2016-03-01 08:10:00", None, -74.0501, 40.7, "1.40"),
    trip("2016-01-31 23:59:59", "2016-02-01 00:09:59", 0.0, 0.0, "0.49"),
    trip("2016-02-29 23:00:00", "2016-02-29 23:20:00", None, 40.7, "5.00"),
    trip("2016-03-31 23:30:00", "2016-04-01 00:00:00", -73.98549999999999, 40.7585, None),
    trip("2016-04-01 23:00:00", "2016-04-01 23:00:30", -73.9, 40.8501, "7.00"),
    trip("2016-03-01 00:00:00", "2016-03-01 00:00:29", float("nan"), 40.7, "-2.50"),
    trip("2016-04-01 00:00:00", "2016-04-01 00:00:30", -73.9, 40.7, "3.00"),
]


def edge_trips(spark):
    return spark.createDataFrame(EDGE_TRIPS, TRIP_SCHEMA)
