"""Grid-cell counting shared by the density reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.functions.geo import CITY_BOX, BoundingBox, box_filter, grid_index, grid_label


def cells_in_box(trips: DataFrame, lon: str = "pickup_longitude",
                 lat: str = "pickup_latitude", box: BoundingBox = CITY_BOX,
                 digits: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose (lon, lat) lie in the box, as (lon_cell, lat_cell, *keep):
    whole-number cell indices (see :func:`grid_index`); label them with
    :func:`with_grid_labels` once grouped.

    The box test runs on the raw doubles, so Parquet can skip row groups by
    their min/max statistics before any cell is computed.
    """
    kept = trips.where(box_filter(lon, lat, box))
    return kept.select(grid_index(lon, digits).alias("lon_cell"),
                       grid_index(lat, digits).alias("lat_cell"), *keep)


def with_grid_labels(df: DataFrame, digits: int = 3, prefix: str = "") -> DataFrame:
    """Replace ``{prefix}lon_cell``/``{prefix}lat_cell`` by decimal labels
    ``{prefix}lon_grid``/``{prefix}lat_grid``, keeping the column order."""
    out = []
    for c in df.columns:
        if c in (f"{prefix}lon_cell", f"{prefix}lat_cell"):
            out.append(grid_label(c, digits).alias(c.replace("_cell", "_grid")))
        else:
            out.append(F.col(c))
    return df.select(*out)


def count_cells(cells: DataFrame, by: list[str] | None = None, digits: int = 3) -> DataFrame:
    """Count rows per cell (and optional extra keys) as ``taxi_count``, with
    the cells labelled ``lon_grid``, ``lat_grid`` after the aggregation."""
    keys = [*(by or []), "lon_cell", "lat_cell"]
    counts = cells.groupBy(*keys).agg(F.count("*").alias("taxi_count"))
    return with_grid_labels(counts, digits)
