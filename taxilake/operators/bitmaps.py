"""Filters by a bitmap of ids, which is broadcast whatever the number of ids.

The ids are marked in ``2**bits`` bits, 16 MB in parts of 4 KB.  None of them is
missed; others pass where their marks coincide.  So large rows that can't find a
partner in a join need not be shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _marked(rows: DataFrame, ids: DataFrame, column: str, bits: int, how: str) -> tuple[DataFrame, Column]:
    def mark(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(1 << bits))

    marks = ids.select(F.bitmap_bucket_number(mark("id")).alias("part"),
                       F.bitmap_bit_position(mark("id")).alias("bit")).groupBy("part").agg(
        F.bitmap_construct_agg("bit").alias("marks"))
    own = rows.withColumn("bit", F.bitmap_bit_position(mark(column)).cast("int")).withColumn(
        "part", F.bitmap_bucket_number(mark(column)))
    byte = F.conv(F.hex(F.expr("substring(marks, bit div 8 + 1, 1)")), 16, 10).cast("int")
    return own.join(F.broadcast(marks), "part", how), F.getbit(byte, F.pmod("bit", F.lit(8)))


def possibly_among(rows: DataFrame, ids: DataFrame, column: str = "doc_id", bits: int = 27) -> DataFrame:
    """The rows whose ``column`` may be among ``ids`` (``id``)."""
    marked, bit = _marked(rows, ids, column, bits, "inner")
    return marked.where(bit == 1).select(*rows.columns)


def surely_not_among(rows: DataFrame, ids: DataFrame, column: str = "doc_id", bits: int = 27) -> DataFrame:
    """All rows that :func:`possibly_among` leaves out."""
    marked, bit = _marked(rows, ids, column, bits, "left")
    return marked.where(F.coalesce(bit, F.lit(0)) == 0).select(*rows.columns)
