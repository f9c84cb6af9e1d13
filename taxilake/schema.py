"""Table schemas.

The trip table has 19 columns in a fixed positional order; delivered CSV
fields bind to them by position, never by header name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Trip columns in table (and CSV field) order, with their stored types.
TRIP_COLUMNS: list[tuple[str, T.DataType]] = [
    ("vendorid", T.ShortType()),
    ("tpep_pickup_datetime", T.TimestampType()),
    ("tpep_dropoff_datetime", T.TimestampType()),
    ("passenger_count", T.ShortType()),
    ("trip_distance", T.DoubleType()),
    ("pickup_longitude", T.DoubleType()),
    ("pickup_latitude", T.DoubleType()),
    ("ratecodeid", T.ShortType()),
    ("store_and_fwd_flag", T.BooleanType()),
    ("dropoff_longitude", T.DoubleType()),
    ("dropoff_latitude", T.DoubleType()),
    ("payment_type", T.ShortType()),
    ("fare_amount", T.DecimalType(10, 2)),
    ("extra", T.DecimalType(10, 2)),
    ("mta_tax", T.DecimalType(10, 2)),
    ("tip_amount", T.DecimalType(10, 2)),
    ("tolls_amount", T.DecimalType(10, 2)),
    ("improvement_surcharge", T.DecimalType(10, 2)),
    ("total_amount", T.DecimalType(12, 2)),
]

TRIP_FIELDS = [name for name, _ in TRIP_COLUMNS]
TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_COLUMNS])

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

FEED_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("drop_dir", T.StringType(), False),
    T.StructField("archive", T.StringType(), True),
    T.StructField("path", T.StringType(), False),
    T.StructField("arrived_at", T.TimestampType(), False),
])

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
])
