"""Delivered CSV files read straight from storage.

Gives the same two relations the loader works on, so landing folders load
with the same judging and error policies:

* files: (file_id, drop_dir, archive, path, arrived_at), one row per file,
  listed without reading contents, so header-only, zero-byte and
  '_'-prefixed files are seen too;
* lines: (file_id, line_no, line), read with the text source split on line
  feeds only (a carriage return stays in the line for the parser to drop).

Exact line numbers come without sorting a file in one task: the lines are
staged once with the split they came from and their position in it; per
split, a count and the first position give each split's offset in its file
(a small relation, one row per split), and a line's number is its split's
offset plus its place in the split.  A file split over many tasks is never
gathered into one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilake.sources import meta


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """One row per file in ``folder``: a listing of file names and sizes on
    the driver (as Spark's own file index does), hidden names such as
    '_x.csv' and zero-byte files included; contents are not read."""
    import datetime as dt

    rows = [(path, location, size, dt.datetime.fromtimestamp(mtime, dt.timezone.utc))
            for path, location, size, mtime in meta.list_files(folder, recursive)]
    listed = spark.createDataFrame(
        rows, "path string, location string, size bigint, arrived_at timestamp")
    return listed.select(F.xxhash64("location").alias("file_id"),
                         F.lit(folder.rstrip("/")).alias("drop_dir"),
                         F.lit(None).cast("string").alias("archive"),
                         "path", "arrived_at", "location", "size")


def _exactly(location: str) -> str:
    """A path that Spark doesn't read as a pattern, whatever characters it holds."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", location)


def _hidden(path: F.Column) -> F.Column:
    name = F.element_at(F.split(path, "/"), -1)
    return name.startswith("_") | name.startswith(".")


def _stream_hidden(batches):
    """Lines of files Spark's file sources skip by name, read on executors."""
    import pandas as pd

    for batch in batches:
        for location, file_id in zip(batch["location"], batch["file_id"]):
            filesystem, inner = meta._resolve(location)
            rows, number, tail = [], 0, b""
            with filesystem.open_input_stream(inner) as source:
                while True:
                    block = source.read(1 << 20)
                    if not block:
                        break
                    parts = (tail + block).split(b"\n")
                    tail = parts.pop()
                    for part in parts:
                        number += 1
                        rows.append((file_id, number, part.decode("utf-8", errors="replace")))
                    if len(rows) >= 50_000:
                        yield pd.DataFrame(rows, columns=["file_id", "line_no", "line"])
                        rows = []
            if tail:
                number += 1
                rows.append((file_id, number, tail.decode("utf-8", errors="replace")))
            if rows:
                yield pd.DataFrame(rows, columns=["file_id", "line_no", "line"])


def read_lines(spark: SparkSession, files: DataFrame, staging: str) -> DataFrame:
    """(file_id, line_no, line) of the listed files, numbered from 1.

    The raw lines are written once to ``staging`` with their split and
    position, so the numbering reads stable positions.  Files whose names
    Spark's file sources treat as hidden ('_x.csv') are streamed by a small
    executor-side reader instead, one task per file.
    """
    # Zero-byte files have no lines.
    readable = files.where(F.col("size") > 0).select("location", "file_id")
    visible = [(r.location, r.file_id) for r in readable.where(~_hidden(F.col("location"))).collect()]
    hidden = readable.where(_hidden(F.col("location")))
    parts = []
    if visible:
        ids = spark.createDataFrame(visible, "location string, file_id bigint")
        file_path = F.regexp_replace("location", "^file:(/+)", "/")
        raw = (spark.read.option("lineSep", "\n").text([_exactly(location) for location, _ in visible])
               .select(F.col("_metadata.file_path").alias("location"),
                       F.col("_metadata.file_block_start").alias("block"),
                       F.monotonically_increasing_id().alias("pos"),
                       F.col("value").alias("line"))
               # Spark gives the path as a URI; a plus sign in it is no space.
               .withColumn("location", F.url_decode(F.replace("location", F.lit("+"), F.lit("%2B"))))
               .withColumn("location", file_path))
        raw = raw.join(ids.withColumn("location", file_path), "location").drop("location")
        raw.write.mode("errorifexists").parquet(f"{staging}/split")
        staged = spark.read.parquet(f"{staging}/split")
        splits = (staged.groupBy("file_id", "block")
                        .agg(F.count("*").alias("n"), F.min("pos").alias("first")))
        lost = ids.join(splits, "file_id", "left_anti").first()
        if lost is not None:
            raise RuntimeError(f"no lines came from {lost.location}, which is not empty")
        before = Window.partitionBy("file_id").orderBy("block").rowsBetween(
            Window.unboundedPreceding, -1)
        offsets = splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
        parts.append(staged.join(offsets.select("file_id", "block", "first", "offset"),
                                 ["file_id", "block"])
                           .select("file_id",
                                   (F.col("offset") + F.col("pos") - F.col("first") + 1)
                                   .cast("int").alias("line_no"),
                                   "line"))
    parts.append(hidden.repartition(spark.sparkContext.defaultParallelism)
                       .mapInPandas(_stream_hidden, "file_id bigint, line_no int, line string"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
