"""Streaming aggregates over trips arriving in several files, with a restart."""

import os
import tempfile

from pyspark.sql import functions as F

from taxilake.plans import trip_views as V
from taxilake.sources.store import VersionedTable
from taxilake.sources.tables import read_trips
from taxilake.streaming import aggregates as A


def test_counts_survive_batches_and_restart(spark, sf_small):
    trips = read_trips(spark, sf_small)
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-")
    # Split the table into parts arriving one after the other; later parts
    # hold rows of days already counted (late rows).
    parts = trips.withColumn("__part", F.abs(F.xxhash64(*trips.columns)) % 4)
    table = VersionedTable(spark, f"{work}/table")
    for p in range(4):
        parts.where(F.col("__part") == p).drop("__part").coalesce(2) \
            .write.parquet(f"{landing}/batch-{p}")
        stream = (spark.readStream.schema(trips.schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(landing))
        A.run_to_end(A.keep_current(A.daily_counts(stream), table, ["trip_date"],
                                    f"{work}/checkpoint"))
    got = table.read()
    want = V.trips_by_day(trips)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert len(table.commits()) >= 4  # at least one batch per arrival


def test_replayed_batch_is_applied_once(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    table = VersionedTable(spark, f"{work}/table")
    merge = A.merge_batches(table, ["k"])
    batch = spark.createDataFrame([(1, 5), (2, 7)], "k int, n bigint")
    merge(batch, 0)
    merge(spark.createDataFrame([(1, 6)], "k int, n bigint"), 1)
    merge(spark.createDataFrame([(1, 99)], "k int, n bigint"), 1)  # replay of batch 1
    assert sorted(map(tuple, table.read().collect())) == [(1, 6), (2, 7)]


def test_hourly_sums_finish_the_tip_views_exactly(spark, sf_small):
    trips = read_trips(spark, sf_small)
    hourly = A.hourly_tip_sums(trips)
    for period, direct in (("month", V.tips_mom_change(trips)), ("quarter", V.tips_qoq_change(trips))):
        derived = V.tips_change_from_hourly_sums(hourly, period)
        assert derived.exceptAll(direct).count() == 0 and direct.exceptAll(derived).count() == 0


def test_file_ingest_across_arrivals_and_restarts(spark):
    import datetime as dt

    from taxilake.schema import FEED_FILES_SCHEMA, FEED_LINES_SCHEMA, TRIP_SCHEMA
    from taxilake.streaming.ingest import ingest_files

    # Made-up delivered files: two good, one bad, one not taken.
    header = "a,b,c,d,e,f,g,h,i,j,k,l,m,n,o,p,q,r,s"
    row = ("1,2016-02-01 10:00:00,2016-02-01 10:12:00,1,1.1,-73.99,40.75,1,f,"
           "-73.98,40.76,1,8.50,0.50,0.50,1.00,0,0.30,10.80")
    bad = row.replace("1.1", "1.1d")
    t0 = dt.datetime(2016, 3, 1, tzinfo=dt.timezone.utc)
    files = [(1, "in", None, "a.csv", t0), (2, "in", None, "b.csv", t0),
             (3, "in", None, "c.csv", t0), (4, "in", None, "d.CSV", t0)]
    lines = [(1, 1, header), (1, 2, row), (1, 3, row), (2, 1, header), (2, 2, bad),
             (3, 1, header), (3, 2, row), (4, 1, header), (4, 2, row)]
    feed_lines = spark.createDataFrame(lines, FEED_LINES_SCHEMA)
    landing, work = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="ingest-")
    table = VersionedTable(spark, f"{work}/table", TRIP_SCHEMA)
    for n, part in enumerate((files[:2], files[2:], [])):
        if part:
            spark.createDataFrame(part, FEED_FILES_SCHEMA).write.parquet(f"{landing}/arrival-{n}")
        stream = (spark.readStream.schema(FEED_FILES_SCHEMA).option("recursiveFileLookup", "true")
                  .option("maxFilesPerTrigger", 1).parquet(landing))
        A.run_to_end(ingest_files(spark, stream, feed_lines, table, f"{work}/checkpoint"))
    assert table.read().count() == 3  # a.csv's two rows and c.csv's one; b.csv is bad


def test_restart_after_a_stop_before_the_last_checkpoint_commit(spark, sf_small):
    """The table has the last batch, but the stream's checkpoint doesn't know yet."""
    work = tempfile.mkdtemp(prefix="stream-")
    trips = read_trips(spark, sf_small)
    trips.limit(500).write.parquet(f"{work}/in")
    table = VersionedTable(spark, f"{work}/table")

    def run():
        stream = A.daily_counts(A.trip_stream(spark, f"{work}/in"))
        A.run_to_end(A.keep_current(stream, table, ["trip_date"], f"{work}/checkpoint"))

    run()
    for name in ("0", ".0.crc"):
        os.remove(f"{work}/checkpoint/commits/{name}")
    trips.limit(200).write.mode("append").parquet(f"{work}/in")
    run()
    expected = A.daily_counts(spark.read.parquet(f"{work}/in"))
    assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, expected.collect()))
