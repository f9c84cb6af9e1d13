"""Bounding-box test, 0.001-degree grid cells, distances and Z-order codes."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BoundingBox:
    west: float
    east: float
    south: float
    north: float


# The city box of the density view, in degrees, bounds inclusive.
CITY_BOX = BoundingBox(west=-74.05, east=-73.75, south=40.63, north=40.85)


def box_filter(lon: Column | str, lat: Column | str, box: BoundingBox = CITY_BOX) -> Column:
    """Filter condition: both coordinates inside the box (bounds inclusive),
    on the unrounded doubles.  NULL and NaN never pass.  Plain range
    comparisons, so Parquet can skip row groups by min/max statistics."""
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    return lon.between(box.west, box.east) & lat.between(box.south, box.north)


def in_box(lon: Column | str, lat: Column | str, box: BoundingBox = CITY_BOX) -> Column:
    """As :func:`box_filter`, but false (not NULL) for NULL coordinates, so
    it can be negated and counted directly."""
    return F.coalesce(box_filter(lon, lat, box), F.lit(False))


def _significant15(x: Column) -> Column:
    """The double taken to 15 significant decimal digits, as a decimal.

    The scale is chosen by magnitude so that exactly 15 significant digits
    survive the cast (which rounds half up).  Values that are no coordinate
    (NaN, infinite, 1000 or more) give NULL rather than an error.
    """
    a = F.abs(x)
    return (F.when(a >= 100, x.try_cast("decimal(15,12)"))
            .when(a >= 10, x.try_cast("decimal(15,13)"))
            .when(a >= 1, x.try_cast("decimal(15,14)"))
            .otherwise(x.try_cast("decimal(18,17)").cast("decimal(16,15)")))


def grid_cell(x: Column | str, digits: int = 3) -> Column:
    """Grid label of a coordinate: 15 significant digits, then rounded half
    away from zero to ``digits`` places, as ``decimal(7, digits)``.

    Rounding (not flooring) centres each cell on its label; taking 15 digits
    first makes -73.98549999999999 fall in cell -73.986.
    """
    x = F.col(x) if isinstance(x, str) else x
    return F.round(_significant15(x), digits).cast(f"decimal({4 + digits},{digits})")


def grid_index(x: Column | str, digits: int = 3) -> Column:
    """The grid cell of a coordinate as a whole number of cells (a long):
    ``grid_cell(x, digits) * 10**digits``, computed exactly but cheaply.

    Away from a half-cell boundary, rounding the double directly gives the
    same cell as the 15-significant-digit decimal rule (the two can only
    disagree within about 1e-10 cell of a boundary), so only values within
    1e-6 cell of one take the exact decimal path.  Grouping on longs and
    labelling the (few) groups afterwards is several times faster than
    grouping on decimals.  NaN and values of 1000 or more give NULL.
    """
    x = F.col(x) if isinstance(x, str) else x
    scale = 10 ** digits
    v = x * float(scale)
    a = F.abs(v)
    near_half = F.abs(a - F.floor(a) - 0.5) < 1e-6
    quick = (F.signum(v) * F.floor(a + 0.5)).cast("long")
    exact = (grid_cell(x, digits) * scale).cast("long")
    valid = ~F.isnan(x) & (F.abs(x) < 1000)
    return F.when(valid, F.when(near_half, exact).otherwise(quick))


def grid_label(index: Column | str, digits: int = 3) -> Column:
    """The ``decimal(4+digits, digits)`` label of a cell index."""
    index = F.col(index) if isinstance(index, str) else index
    return (index.cast("decimal(18,0)") / (10 ** digits)).cast(f"decimal({4 + digits},{digits})")


EARTH_RADIUS_M = 6_371_000.0


def is_position(lon: Column | str, lat: Column | str) -> Column:
    """True for a finite longitude and latitude on the globe, else false."""
    return in_box(lon, lat, BoundingBox(west=-180.0, east=180.0, south=-90.0, north=90.0))


def distance_m(lon: Column | str, lat: Column | str, place_lon: float, place_lat: float) -> Column:
    """Great-circle distance in metres from a position to a fixed place."""
    lon, lat = (F.radians(c) for c in (lon, lat))
    across = F.sin((lon - math.radians(place_lon)) / 2)
    along = F.sin((lat - math.radians(place_lat)) / 2)
    h = along * along + F.cos(lat) * math.cos(math.radians(place_lat)) * across * across
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def boxes_around(lon: float, lat: float, radius_m: float) -> list[BoundingBox]:
    """Boxes that hold every position within ``radius_m`` of a place.

    One box, or two where the circle crosses the 180th meridian.  A circle that
    holds a pole takes all longitudes.
    """
    # A little more than the radius, so that rounding loses no position on the rim.
    angle = radius_m / EARTH_RADIUS_M * (1 + 1e-9) + 1e-12
    south, north = lat - math.degrees(angle), lat + math.degrees(angle)
    if south <= -90 or north >= 90:
        return [BoundingBox(-180.0, 180.0, max(south, -90.0), min(north, 90.0))]
    reach = math.degrees(math.asin(min(1.0, math.sin(angle) / math.cos(math.radians(lat))))) + 1e-9
    west, east = lon - reach, lon + reach
    if west < -180:
        return [BoundingBox(-180.0, east, south, north), BoundingBox(west + 360, 180.0, south, north)]
    if east > 180:
        return [BoundingBox(west, 180.0, south, north), BoundingBox(-180.0, east - 360, south, north)]
    return [BoundingBox(west, east, south, north)]


def place_code(lon: Column | str, lat: Column | str, bits: int = 26) -> Column:
    """A number that is close for positions close to each other (Z-order).

    Each coordinate becomes a whole number of ``bits`` binary digits, and the
    two numbers' digits take turns.  Steps are equally wide in both directions,
    with 26 bits under a metre.  NULL for what is no position.
    """
    def spread(c: Column | str, low: float) -> Column:
        c = F.col(c) if isinstance(c, str) else c
        step = F.least(F.floor((c - low) / 360.0 * 2 ** bits), F.lit(2 ** bits - 1))
        # Binary digits read as digits to the base 4 leave a free place after each.
        return F.conv(F.bin(step), 4, 10).cast("long")

    return F.when(is_position(lon, lat), spread(lon, -180.0) + 2 * spread(lat, -90.0))
