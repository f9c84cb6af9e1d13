"""Exact medians per group, also where one group holds much of the data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _matching(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping the left side's keys."""
    named = right.withColumnsRenamed({k: f"__{k}" for k in keys})
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    return left.join(named, same, how).drop(*[f"__{k}" for k in keys])


def exact_medians(rows: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """One row per group of ``keys`` with ``trips``, its number of rows, and
    the median of its positive values (the mean of the middle two for an
    even count).

    Values are first counted in bins of about 1% width, combined map-side.
    The counts tell which bins hold the middle ranks, and only the values in
    those are put in order, so no task ever sorts a whole busy group.
    """
    binned = rows.select(*keys, value, F.floor(F.log2(value) * 64).alias("__bin"))
    counts = binned.groupBy(*keys, "__bin").agg(F.count("*").alias("__c"))
    group = Window.partitionBy(*keys)
    upto = F.sum("__c").over(group.orderBy("__bin"))
    bins = counts.select(*keys, "__bin", (upto - F.col("__c")).alias("__before"),
                         upto.alias("__upto"), F.sum("__c").over(group).alias("trips"))
    low, high = F.floor((F.col("trips") + 1) / 2), F.floor(F.col("trips") / 2) + 1
    middle = bins.where((F.col("__before") < high) & (F.col("__upto") >= low)).drop("__upto")

    values = (_matching(binned, middle, [*keys, "__bin"], "inner")
              .groupBy(*keys, "__bin", "__before", "trips", value).agg(F.count("*").alias("__c")))
    rank = F.col("__before") + F.sum("__c").over(Window.partitionBy(*keys, "__bin").orderBy(value))
    ranked = values.withColumn("__rank", rank)

    def at(place: Column) -> Column:
        held = (F.col("__rank") >= place) & (F.col("__rank") - F.col("__c") < place)
        return F.max(F.when(held, F.col(value)))

    return ranked.groupBy(*keys, "trips").agg(((at(low) + at(high)) / 2).alias(out))


def with_group_values(groups: DataFrame, values: DataFrame, keys: list[str]) -> DataFrame:
    """Add the columns of ``values`` to the groups that have them (NULL elsewhere)."""
    return _matching(groups, values, keys, "left")
