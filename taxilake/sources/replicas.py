"""Keeping a separate copy of the trip table in line with the live one.

Only what differs is carried over: records that both tables hold equally often
are neither sent nor written, and of a copy kept in month folders only the
months with differences are written again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.operators.bitmaps import possibly_among, surely_not_among
from taxilake.schema import PICKUP, TRIP_FIELDS
from taxilake.sources.layouts import exchange_by_month, month_of, pickup_month, record_mark
from taxilake.sources.store import VersionedTable


def record_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Records that two trip tables hold in different numbers, with
    ``copies_before`` and ``copies_after``.

    Records are equal if all columns are, NULL to NULL and NaN to NaN.  Two
    hashes of each record are counted first.  A bitmap of those with different
    counts keeps nearly all other records out of the shuffle, however many differ.
    """
    marks = {"_mark": F.xxhash64(*TRIP_FIELDS), "_mark2": F.xxhash64(F.lit(1), *TRIP_FIELDS)}
    both = before.select(*TRIP_FIELDS, F.lit(1).alias("_was"), F.lit(0).alias("_is")).union(
        after.select(*TRIP_FIELDS, F.lit(0), F.lit(1))).withColumns(marks)
    uneven = both.groupBy(*marks).agg(F.sum(F.col("_was") - F.col("_is")).alias("n")).where("n <> 0")
    return (possibly_among(both, uneven.select(F.col("_mark").alias("id")), "_mark").groupBy(*TRIP_FIELDS)
                .agg(F.sum("_was").alias("copies_before"), F.sum("_is").alias("copies_after"))
                .where("copies_before <> copies_after"))


def _matching(rows: DataFrame, records: DataFrame, how: str) -> DataFrame:
    same = [rows[c].eqNullSafe(records[c]) for c in TRIP_FIELDS]
    return rows.join(records, same, how)


def sync_copy(copy: VersionedTable, live: DataFrame, staging: str) -> DataFrame:
    """Make ``copy`` hold the rows of ``live``; returns the differences that it had.

    The differences are written to the new folder ``staging`` first and the
    copy changes in one commit, so after a stop a rerun finishes the work.
    """
    record_differences(copy.read(), live).write.parquet(staging)
    changed = copy.spark.read.schema(live.select(*TRIP_FIELDS).schema.add("copies_before", "long")
                                     .add("copies_after", "long")).parquet(staging)
    months = {r[0] for r in changed.select(pickup_month()).distinct().collect()}
    if months:
        current = copy.current()
        touched = [f for f in (current.data_dirs if current else []) if month_of(f) in months | {None}]
        marks = changed.select(record_mark().alias("id"))

        def part(rows: DataFrame, which: Callable[[DataFrame, DataFrame, str], DataFrame]) -> DataFrame:
            return which(rows.select(*TRIP_FIELDS, record_mark().alias("_mark")), marks, "_mark").drop("_mark")

        rows, kept = _matching(part(live, possibly_among), changed, "left_semi"), None
        if touched:
            held = copy.spark.read.schema(copy.read().schema).parquet(*touched)
            rows = rows.union(_matching(part(held, possibly_among), changed, "left_anti"))
            kept = part(held, surely_not_among)
        exchange_by_month(copy, touched, rows, "brought in line with the live table", kept)
    return changed
