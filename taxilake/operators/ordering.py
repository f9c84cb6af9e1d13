"""Display order for small results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def sorted_small(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a result that is small by construction (one row per day, hour,
    month or grid cell) in a single task.

    A global ``orderBy`` first runs a sampling job to pick range boundaries;
    for results bounded by the calendar or the grid, one sorted partition is
    cheaper.  Not for results that grow with the number of trips.
    """
    return df.repartition(1).sortWithinPartitions(*order)


def sorted_in_place(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a result that already sits in one partition (such as the output
    of :func:`taxilake.operators.period_change.with_percent_change`)."""
    return df.sortWithinPartitions(*order)
