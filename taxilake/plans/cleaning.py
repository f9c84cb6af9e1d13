"""A clean copy of trip records for analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.functions.geo import in_box
from taxilake.schema import DROPOFF, PICKUP, TRIP_FIELDS


def mended_position(lon: str, lat: str) -> dict[str, Column]:
    """Both coordinates, exchanged where only that puts them into the city box,
    and NULL where one is missing or not finite or both are 0."""
    def finite(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) < float("inf"))

    known = finite(lon) & finite(lat) & ~((F.col(lon) == 0) & (F.col(lat) == 0))
    swapped = ~in_box(lon, lat) & in_box(lat, lon)
    return {lon: F.when(known, F.when(swapped, F.col(lat)).otherwise(F.col(lon))),
            lat: F.when(known, F.when(swapped, F.col(lon)).otherwise(F.col(lat)))}


def clean_records(trips: DataFrame) -> DataFrame:
    """Each record once, with mended positions, ``copies`` and ``usable``.

    Records are equal if all columns are as stored; those that mending makes
    equal stay apart.  Usable trips end after they start and begin in the city box.
    """
    records = trips.groupBy(*TRIP_FIELDS).agg(F.count("*").alias("copies"))
    mended = records.withColumns(mended_position("pickup_longitude", "pickup_latitude")
                                 | mended_position("dropoff_longitude", "dropoff_latitude"))
    timed = F.coalesce(F.col(DROPOFF) > F.col(PICKUP), F.lit(False))
    return mended.select(*TRIP_FIELDS, "copies",
                         (timed & in_box("pickup_longitude", "pickup_latitude")).alias("usable"))
