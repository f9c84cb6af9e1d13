"""Physical layouts of the trip table and the operations that rely on them:
month partitions with pruned time-range reads, hash buckets on the pickup
timestamp, clustering by pickup position, retention of old months, and record
corrections.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.functions.geo import box_filter, boxes_around, distance_m, place_code
from taxilake.functions.time import month_key, month_label, utc_date
from taxilake.operators.bitmaps import possibly_among, surely_not_among
from taxilake.schema import PICKUP, TRIP_FIELDS, TRIP_SCHEMA
from taxilake.sources.store import VersionedTable


def pickup_month(col: str = PICKUP) -> F.Column:
    """'YYYY-MM' of the UTC pickup."""
    return month_label(month_key(utc_date(col)))


def write_by_month(table: VersionedTable, trips: DataFrame) -> DataFrame:
    """Store trips partitioned by pickup month (one folder per month)."""
    table.replace(trips.withColumn("pickup_month", pickup_month()),
                  partition_by=["pickup_month"], note="partitioned by pickup month")
    return table.read()


def month_of(folder: str) -> str | None:
    """The pickup month of a month folder; None for folders of any trips."""
    _, found, month = folder.rstrip("/").rpartition("/pickup_month=")
    return month if found else None


def exchange_by_month(table: VersionedTable, folders: list[str], trips: DataFrame, note: str,
                      kept: DataFrame | None = None) -> None:
    """Put ``trips`` in the place of the given folders, in a folder for each month.

    ``kept`` are more trips of those folders, which aren't shuffled again where
    they come from month folders.
    """
    if kept is not None and not all(map(month_of, folders)):
        trips, kept = trips.unionByName(kept), None
    trips = trips.withColumn("pickup_month", pickup_month())
    if kept is None:
        table.exchange(folders, trips, "pickup_month", note)
    else:
        table.exchange(folders, kept.withColumn("pickup_month", pickup_month()).unionByName(
            trips.hint("rebalance", "pickup_month")), "pickup_month", note, gathered=True)


def record_mark(prefix: str = "") -> F.Column:
    """A hash of the whole trip record; equal records have equal ones."""
    return F.xxhash64(*[F.col(f"{prefix}{f.name}").cast(f.dataType) for f in TRIP_SCHEMA])


def months_between(start: dt.datetime, end: dt.datetime) -> list[str]:
    """Month labels overlapping [start, end)."""
    months, y, m = [], start.year, start.month
    last = end - dt.timedelta(microseconds=1)
    while (y, m) <= (last.year, last.month):
        months.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def time_range(table: VersionedTable, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Trips with start <= pickup < end, reading only overlapping months.

    The month predicate is on the partition column, so the scan lists only
    those month folders; the exact bounds then filter inside them (and are
    pushed to Parquet as min/max filters).
    """
    months = months_between(start, end)
    return (table.read()
                 .where(F.col("pickup_month").isin(months))
                 .where((F.col(PICKUP) >= F.lit(start)) & (F.col(PICKUP) < F.lit(end)))
                 .select(*TRIP_FIELDS))


def write_by_place(table: VersionedTable, trips: DataFrame, files: int | None = None) -> DataFrame:
    """Store trips clustered by pickup position, so that a search around a
    place reads few files and pages, however narrow its box is in either direction.

    Files are ranges of a Z-order code, by default as many as the session has
    shuffle partitions.  Trips of one position are in order of pickup time and
    then of their place in the input: a position that holds much of the table
    (0, 0 or none at all) takes as many files as its share.  ``trips`` should
    come straight from stored files, whose rows keep their order if a task runs again.
    """
    files = files or int(table.spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ["_place", PICKUP, "_row"]
    placed = trips.withColumns({"_place": place_code("pickup_longitude", "pickup_latitude"),
                                "_row": F.monotonically_increasing_id()})
    current = table.current()
    table.exchange(current.data_dirs if current else [],
                   placed.repartitionByRange(files, *keys).sortWithinPartitions(*keys).drop("_place", "_row"),
                   note="clustered by pickup position")
    return table.read()


def trips_near(trips: DataFrame, lon: float, lat: float, radius_m: float) -> DataFrame:
    """Trips that began at most ``radius_m`` metres from a place, with ``distance_m``.

    The circle's box is a plain range on both coordinates, which the scan of a
    table stored by :func:`write_by_place` uses to pass over all other places.
    The result doesn't depend on how the trips are stored.
    """
    position = ("pickup_longitude", "pickup_latitude")
    boxes = [box_filter(*position, box) for box in boxes_around(lon, lat, radius_m)]
    return (trips.where(functools.reduce(operator.or_, boxes))
                 .withColumn("distance_m", distance_m(*position, lon, lat))
                 .where(F.col("distance_m") <= radius_m))


def write_bucketed(spark: SparkSession, trips: DataFrame, folder: str, buckets: int,
                   key: str = PICKUP) -> DataFrame:
    """Store trips in ``buckets`` hash buckets of ``key``; a NULL key fails
    the write and nothing becomes readable.

    Rows are shuffled on (bucket number, a hash of the whole record): each
    task then holds whole buckets' slices and writes one file per bucket it
    holds, so the file count stays bounded, and a hot key is spread over
    several tasks instead of landing in one.  The bucket number is Spark's
    own (``pmod(hash(key), buckets)``), so the files keep bucketing's
    promise: all rows of a key sit in the same bucket.
    """
    checked = trips.withColumn(
        key, F.when(F.col(key).isNull(),
                    F.raise_error(F.lit(f"refusing a row without {key}"))).otherwise(F.col(key)))
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = max(1, parallel // buckets)
    bucket = F.pmod(F.hash(F.col(key)), F.lit(buckets))
    record = F.pmod(F.xxhash64(*[F.col(c) for c in trips.columns]), F.lit(spread))
    name = f"trips_bucketed_{uuid.uuid4().hex[:12]}"
    (checked.repartition(buckets * spread, bucket, record).write.mode("errorifexists")
            .option("path", folder).bucketBy(buckets, key).sortBy(key)
            .saveAsTable(name))
    return spark.table(name)


def archive_before(live: VersionedTable, archive: VersionedTable, cutoff: dt.datetime) -> None:
    """Move trips whose pickup is before ``cutoff`` from ``live`` to ``archive``.

    The copy is committed and its count checked before the rows leave the live
    table.  Of a table kept in month folders (:func:`exchange_by_month`), later
    months are neither read nor written.  The archive commit records which of the live
    table's folders it copied from and up to which pickup.  If the job stops
    before the live table is rewritten, a rerun copies only what is missing,
    also when more trips were loaded in between.
    """
    current = live.current()
    if current is None:
        return
    spark, ledger = live.spark, archive.ledger()
    copied = {} if ledger is None else {
        r.folder: r.cutoff for r in ledger.groupBy("folder").agg(F.max("cutoff").alias("cutoff")).collect()}
    stored, before = live.read(), F.col(PICKUP) < F.lit(cutoff)
    last = (cutoff.astimezone(dt.timezone.utc) - dt.timedelta(microseconds=1)).strftime("%Y-%m")
    touched = [folder for folder in current.data_dirs if (month_of(folder) or "") <= last]
    if not touched:
        return
    stored, folders = spark.read.schema(stored.schema).parquet(*touched), {}
    for folder in touched:
        folders.setdefault(copied.get(folder), []).append(folder)
    old = stored.limit(0)
    for since, group in folders.items():
        rows = spark.read.schema(stored.schema).parquet(*group).where(before)
        old = old.union(rows if since is None else rows.where(F.unix_micros(PICKUP) >= since))
    expected = old.count()
    if expected:
        held = archive.current().rows if archive.current() else 0
        micros = int(cutoff.timestamp()) * 1_000_000 + cutoff.microsecond
        ledger = spark.createDataFrame([(folder, micros) for folder in touched], "folder string, cutoff long")
        commit = archive.append(old, note=f"trips before {cutoff.isoformat()}", ledger=ledger)
        if commit.rows - held != expected:
            raise RuntimeError("archive copy does not hold every old row; live kept")
    if stored.where(before).limit(1).count():
        exchange_by_month(live, touched, stored.where(~before), f"dropped months before {cutoff.isoformat()}")


def apply_corrections(table: VersionedTable, corrections: DataFrame) -> None:
    """Replace records by their corrected versions.

    ``corrections`` holds, per corrected record, its 19 original columns
    prefixed ``old_`` and its 19 corrected columns.  Every stored row equal
    to an original (NULL equal to NULL) is replaced by the correction; other
    rows are kept.  One join keyed on the whole record, which only rows that may be
    among the originals go through, then one commit.  Of a
    table kept in month folders, only the months of the originals are read and
    written again; corrected trips of other months get folders beside the old.
    """
    old = [f"old_{c}" for c in TRIP_FIELDS]
    keyed = corrections.select(*[F.col(o) for o in old],
                               F.struct(*TRIP_FIELDS).alias("__fixed")).dropDuplicates(old)
    months = {r[0] for r in keyed.select(pickup_month(f"old_{PICKUP}")).distinct().collect()}
    touched = [folder for folder in table.current().data_dirs if month_of(folder) in months | {None}]
    if not touched:
        return
    stored = table.spark.read.schema(table.read().schema).parquet(*touched).withColumn("_mark", record_mark())
    marks = keyed.select(record_mark("old_").alias("id"))
    rows, kept = (part(stored, marks, "_mark").drop("_mark") for part in (possibly_among, surely_not_among))
    cond = None
    for c, o in zip(TRIP_FIELDS, old):
        term = rows[c].eqNullSafe(keyed[o])
        cond = term if cond is None else cond & term
    joined = rows.join(keyed, cond, "left")
    fixed = joined.select(*[F.when(F.col("__fixed").isNotNull(), F.col(f"__fixed.{c}"))
                            .otherwise(rows[c]).alias(c) for c in TRIP_FIELDS])
    exchange_by_month(table, touched, fixed, "corrections applied", kept)


def open_bucketed(spark: SparkSession, folder: str, buckets: int, key: str = PICKUP) -> DataFrame:
    """Register a folder written by :func:`write_bucketed` as a bucketed
    table again (a session catalog forgets bucket specs between sessions)
    and return it.

    Reading through the bucket spec matters at scale: aggregations whose
    keys include the pickup timestamp, such as duplicate detection over all
    19 columns, find the rows already clustered and need no shuffle.
    """
    from taxilake.schema import TRIP_SCHEMA

    name = f"trips_bucketed_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TRIP_SCHEMA.fields)
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet "
              f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS "
              f"LOCATION '{location}'")
    return spark.table(name)
