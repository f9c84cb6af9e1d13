"""Which delivered files a load takes, how each is judged, and what each
error policy does with the verdicts.

Delivered files are described by ``feed_files`` (file_id, drop_dir, archive,
path, arrived_at) and their text by ``feed_lines`` (file_id, line_no, line).
The first line of every CSV file is a header and is skipped; each later line
is judged by :func:`taxilake.sources.csv_lines.parse_trip_lines`.  A file is
bad if any of its lines after the first is bad; each file is loaded whole or
not at all.

All steps are joins and aggregations keyed by file_id: the per-file verdict
table has one row per file, so it stays small next to the lines, and Spark
broadcasts it only when its measured size allows (adaptive execution).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilake.functions.time import utc_date
from taxilake.schema import TRIP_FIELDS
from taxilake.sources.csv_lines import parse_trip_lines

LOADED, REJECTED, NOT_ATTEMPTED = "loaded", "rejected", "not attempted"


def _name(path: str = "path") -> F.Column:
    return F.element_at(F.split(F.col(path), "/"), -1)


def csv_files(feed_files: DataFrame, loose_only: bool = False) -> DataFrame:
    """Files (loose or archive members) whose path ends in '.csv', any case."""
    files = feed_files.where(F.lower("path").endswith(".csv"))
    return files.where(F.col("archive").isNull()) if loose_only else files


def directory_files(feed_files: DataFrame) -> DataFrame:
    """What a landing-folder scan takes: loose files directly in the folder
    whose name ends in '.csv' (case-sensitive), not starting with '.'.

    Adds ``name_rank``: the file's 1-based position in its folder by path
    bytes (Spark compares strings by their UTF-8 bytes).
    """
    taken = feed_files.where(F.col("archive").isNull() & ~F.col("path").contains("/")
                             & F.col("path").endswith(".csv") & ~F.col("path").startswith("."))
    rank = F.row_number().over(Window.partitionBy("drop_dir").orderBy("path"))
    return taken.withColumn("name_rank", rank.cast("int"))


def archive_top_members(feed_files: DataFrame) -> DataFrame:
    """Archive members directly at the archive's top whose name ends in
    lower-case '.csv' (the deployed loader's rule)."""
    return feed_files.where(F.col("archive").isNotNull() & ~F.col("path").contains("/")
                            & F.col("path").endswith(".csv"))


def parse_files(files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Judged data lines (line_no > 1) of the given files, with file_id."""
    lines = (feed_lines.where(F.col("line_no") > 1)
                       .join(files.select("file_id"), "file_id", "left_semi"))
    return parse_trip_lines(lines)


def file_verdicts(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per file: row_count (lines after the header), bad_row_count
    and ``bad``.  Header-only and empty files have 0 rows and are good."""
    counts = (parsed.groupBy("file_id")
                    .agg(F.count("*").alias("row_count"),
                         F.count_if("bad").alias("bad_row_count"),
                         F.min(F.when(F.col("bad"), F.struct("line_no", "reason")))
                         .alias("first_bad")))
    return (files.join(counts, "file_id", "left")
                 .withColumn("row_count", F.coalesce("row_count", F.lit(0)).cast("bigint"))
                 .withColumn("bad_row_count", F.coalesce("bad_row_count", F.lit(0)).cast("bigint"))
                 .withColumn("bad", F.col("bad_row_count") > 0))


def skip_policy(verdicts: DataFrame) -> DataFrame:
    """Every file judged on its own: good files load, bad files are dropped."""
    return verdicts.withColumn("status", F.when(F.col("bad"), F.lit(REJECTED))
                                          .otherwise(F.lit(LOADED)))


def stop_policy(verdicts: DataFrame, order_within: str = "drop_dir") -> DataFrame:
    """Files of each group (folder or archive) taken in path byte order; the
    first bad file is rejected and ends the run, later files are not
    attempted, earlier good files stay loaded."""
    first_bad = F.min(F.when(F.col("bad"), F.col("path"))).over(Window.partitionBy(order_within))
    return (verdicts.withColumn("__first_bad", first_bad)
                    .withColumn("status",
                                F.when(F.col("__first_bad").isNull()
                                       | (F.col("path") < F.col("__first_bad")), F.lit(LOADED))
                                 .when(F.col("path") == F.col("__first_bad"), F.lit(REJECTED))
                                 .otherwise(F.lit(NOT_ATTEMPTED)))
                    .drop("__first_bad"))


def error_text(status: F.Column) -> F.Column:
    """A readable message for files that did not load."""
    where = F.concat(F.col("drop_dir"), F.lit("/"), F.col("path"))
    detail = F.concat(F.lit(" (line "), F.col("first_bad.line_no").cast("string"),
                      F.lit(": "), F.col("first_bad.reason"), F.lit(")"))
    return (F.when(status == REJECTED,
                   F.concat(F.lit("rejected "), where, F.coalesce(detail, F.lit(""))))
             .when(status == NOT_ATTEMPTED,
                   F.concat(F.lit("not attempted after an earlier bad file: "), where)))


def loaded_rows(parsed: DataFrame, decided: DataFrame) -> DataFrame:
    """Typed rows of the files whose status is 'loaded', repeats kept."""
    ok = decided.where(F.col("status") == LOADED).select("file_id")
    return parsed.join(ok, "file_id", "left_semi").select(*TRIP_FIELDS)


def feed_delivery_lag(feed_files: DataFrame) -> DataFrame:
    """How late each monthly trip file arrived: for every delivered file
    (loose or in an archive) ending in '.csv' in any case whose name holds
    'yellow_tripdata_YYYY-MM_', the whole UTC days from the first day after
    its month to its arrival (negative when it came early)."""
    name = F.element_at(F.split("path", "/"), -1)
    month = F.regexp_extract(name, r"yellow_tripdata_([0-9]{4}-[0-9]{2})_", 1)
    monthly = (feed_files.where(F.lower("path").endswith(".csv"))
                         .withColumn("file_month", month).where(F.col("file_month") != ""))
    month_end = F.add_months(F.to_date(F.concat(F.col("file_month"), F.lit("-01"))), 1)
    arrived = utc_date("arrived_at")
    return monthly.select("file_id", "drop_dir", "archive", "path", "file_month", "arrived_at",
                          F.datediff(arrived, month_end).alias("lag_days"))


def repeat_deliveries(feed_files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """CSV files that were delivered more than once: the same name (wherever
    it lies) with the same lines.

    Lines are compared by hashes of number and text, summed up per file in
    two independent ways (128 bits), so no text is shuffled.
    """
    by_name = Window.partitionBy("file_name")
    files = (csv_files(feed_files).withColumn("file_name", _name())
             .withColumn("__same_name", F.count("*").over(by_name)).where("__same_name > 1"))
    texts = feed_lines.join(files.select("file_id"), "file_id", "left_semi").groupBy("file_id").agg(
        F.count("*").alias("__lines"), F.count_if(F.col("line_no") > 1).alias("data_lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("__one"),
        F.bit_xor(F.xxhash64("line", F.lit("|"), "line_no")).alias("__two"))
    marks = ["__lines", "__one", "__two", "data_lines"]
    same = Window.partitionBy("file_name", *marks)
    return (files.join(texts, "file_id", "left").fillna(0, marks)
            .withColumn("deliveries", F.count("*").over(same).cast("int")).where("deliveries > 1")
            .withColumn("delivery_no", F.row_number().over(same.orderBy("arrived_at", "file_id")))
            .select("file_id", "file_name", "drop_dir", "archive", "arrived_at", "delivery_no",
                    "deliveries", "data_lines"))
