"""Adds results to rows without touching columns that happen to share a name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held(frame: DataFrame, **columns: Column) -> DataFrame:
    """The whole row as one column, ``row``, beside the given ones."""
    return frame.select(F.struct("*").alias("row"), *[c.alias(name) for name, c in columns.items()])


def released(frame: DataFrame, columns: list[str], **results: Column) -> DataFrame:
    """The columns of a held row with the results in the place of equal names, or behind."""
    old = [results.get(name, F.col("row")[name]).alias(name) for name in columns]
    return frame.select(*old, *[c.alias(name) for name, c in results.items() if name not in columns])


def with_fields(frame: DataFrame, result: Column, names: list[str]) -> DataFrame:
    """Add the named fields of a struct result, replacing columns of these names."""
    return released(held(frame, result=result), frame.columns,
                    **{name: F.col("result")[name] for name in names})
