"""Taking rows of files that were loaded twice back out of the trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.plans.loading import parse_files, repeat_deliveries
from taxilake.schema import TRIP_FIELDS
from taxilake.sources.store import VersionedTable


def without_rows(rows: DataFrame, taken: DataFrame) -> DataFrame:
    """``rows`` less ``taken``, each as often as ``taken`` holds it.

    Rows are equal if all columns are, null to null and NaN to NaN.  Only rows
    whose hash occurs in ``taken`` are counted; the others pass as they are.
    """
    mark = F.xxhash64(*rows.columns)
    marks = taken.select(*rows.columns).select(mark.alias("_mark")).distinct()
    marked = rows.withColumn("_mark", mark)
    touched = marked.join(marks, "_mark", "left_semi").drop("_mark")
    return marked.join(marks, "_mark", "left_anti").drop("_mark").union(
        touched.exceptAll(taken.select(*rows.columns)))


def withdraw_repeats(spark: SparkSession, table: VersionedTable, files: DataFrame, feed_lines: DataFrame,
                     staging: str) -> list[int]:
    """Take repeated deliveries of loaded files back out of the trip table.

    Of the deliveries of one file that the table holds, the first stays.  The
    others' rows leave the table as often as each delivery holds them; equal
    rows of other files stay.  The rows and the record of withdrawn files change
    as one step, so a rerun finds nothing more to do, and restarted loads don't
    bring the files back.  Returns the withdrawn file ids.
    """
    ledger = table.ledger()
    if ledger is None:
        return []
    if "withdrawn" not in ledger.columns:
        ledger = ledger.withColumn("withdrawn", F.lit(False))
    ledger = ledger.select("file_id", F.coalesce("withdrawn", F.lit(False)).alias("withdrawn"))
    loaded = files.join(ledger.where("not withdrawn"), "file_id", "left_semi")
    repeats = repeat_deliveries(loaded, feed_lines).where("delivery_no > 1").select("file_id")
    repeats.write.parquet(f"{staging}/repeats")
    repeats = spark.read.schema("file_id long").parquet(f"{staging}/repeats")
    withdrawn = [r.file_id for r in repeats.collect()]
    if withdrawn:
        parse_files(repeats, feed_lines).select(*TRIP_FIELDS).write.parquet(f"{staging}/rows")
        taken = spark.read.schema(table.read().schema).parquet(f"{staging}/rows")
        gone = repeats.withColumn("gone", F.lit(True))
        table.replace(without_rows(table.read(), taken), note=f"withdrew {len(withdrawn)} repeated deliveries",
                      ledger=ledger.join(gone, "file_id", "left").select(
                          "file_id", F.coalesce("gone", "withdrawn").alias("withdrawn")))
    return withdrawn
