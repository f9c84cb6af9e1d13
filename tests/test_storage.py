"""Layouts, retention and snapshots on small tables built here."""

import contextlib
import re
import datetime as dt
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from taxilake.schema import TRIP_SCHEMA
from taxilake.session import fresh_dir
from taxilake.sources import layouts, meta
from taxilake.sources.snapshots import SnapshotError, restore_latest, restore_tables, take_snapshot
from taxilake.sources.store import VersionedTable
from tests.trip_rows import edge_trips, trip

UTC = dt.timezone.utc


def test_null_pickup_refuses_bucketed_write(spark):
    rows = edge_trips(spark).unionByName(spark.createDataFrame([trip(None, None)], TRIP_SCHEMA))
    folder = fresh_dir(spark, "b")
    with pytest.raises(Exception):
        layouts.write_bucketed(spark, rows, folder, 4)
    assert not os.path.exists(folder) or not any(
        f.endswith(".parquet") for _, _, fs in os.walk(folder) for f in fs)


def test_same_pickup_same_bucket(spark):
    rows = edge_trips(spark).unionByName(edge_trips(spark))
    out = layouts.write_bucketed(spark, rows, fresh_dir(spark, "b"), 4)
    placed = out.select("tpep_pickup_datetime", F.input_file_name().alias("f")).collect()
    bucket_of = {}
    for r in placed:
        bucket = r.f.rsplit("_", 1)[-1].split(".")[0]
        bucket_of.setdefault(r.tpep_pickup_datetime, set()).add(bucket)
    assert all(len(b) == 1 for b in bucket_of.values())
    assert out.count() == 22


def test_time_range_reads_only_overlapping_months(spark):
    table = VersionedTable(spark, fresh_dir(spark, "m"))
    layouts.write_by_month(table, edge_trips(spark))
    df = layouts.time_range(table, dt.datetime(2016, 3, 15, tzinfo=UTC), dt.datetime(2016, 6, 1, tzinfo=UTC))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    pruned = next(line for line in out.getvalue().splitlines() if line.startswith("PartitionFilters"))
    assert "pickup_month" in pruned and "2016-03,2016-04,2016-05" in pruned
    assert df.count() == 3


def test_retention_rerun_loses_and_repeats_nothing(spark):
    live = VersionedTable(spark, fresh_dir(spark, "live"), TRIP_SCHEMA)
    archive = VersionedTable(spark, fresh_dir(spark, "arch"), TRIP_SCHEMA)
    live.append(edge_trips(spark))
    cutoff = dt.datetime(2016, 1, 1, tzinfo=UTC)
    for _ in range(3):
        layouts.archive_before(live, archive, cutoff)
    assert archive.read().count() == 2 and live.read().count() == 9


def test_trips_loaded_between_a_stop_and_the_rerun_are_archived_once(spark, monkeypatch):
    live = VersionedTable(spark, fresh_dir(spark, "live"), TRIP_SCHEMA)
    archive = VersionedTable(spark, fresh_dir(spark, "arch"), TRIP_SCHEMA)
    live.append(edge_trips(spark))
    with monkeypatch.context() as stop:
        stop.setattr(live, "exchange", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            layouts.archive_before(live, archive, dt.datetime(2016, 1, 1, tzinfo=UTC))
    live.append(edge_trips(spark))
    for cutoff, archived in ((dt.datetime(2016, 2, 1, tzinfo=UTC), 8), (dt.datetime(2016, 1, 1, tzinfo=UTC), 8),
                             (dt.datetime(2016, 3, 1, tzinfo=UTC), 12)):
        layouts.archive_before(live, archive, cutoff)
        assert archive.read().count() == archived and live.read().count() == 22 - archived


def test_only_touched_months_are_written_again(spark):
    """Corrections and retention leave the files of all other months alone."""
    table = VersionedTable(spark, fresh_dir(spark, "t"), TRIP_SCHEMA)
    layouts.exchange_by_month(table, [], edge_trips(spark), "first")
    layouts.exchange_by_month(table, [], edge_trips(spark), "second")
    files = lambda: {month: {f for f in table.read().inputFiles() if f"={month}/" in f}
                     for month in ("2015-01", "2016-01", "2016-02", "2016-03", "2016-04")}
    before = files()
    assert all(len(found) == 2 for found in before.values()) and table.current().rows == 22
    wrong = edge_trips(spark).where("tpep_pickup_datetime = timestamp'2016-02-29 08:10:00Z'")
    moved = wrong.withColumn("tpep_pickup_datetime", F.expr("timestamp'2016-03-01 08:10:00Z'"))
    old = wrong.select(*[F.col(c).alias(f"old_{c}") for c in wrong.columns])
    layouts.apply_corrections(table, old.crossJoin(moved))
    after = files()
    assert {m for m in before if not before[m] <= after[m]} == {"2016-02"} and len(after["2016-03"]) == 3
    assert table.read().where("tpep_pickup_datetime = timestamp'2016-03-01 08:10:00Z'").count() == 4
    archive = VersionedTable(spark, fresh_dir(spark, "a"), TRIP_SCHEMA)
    layouts.archive_before(table, archive, dt.datetime(2016, 2, 29, 20, tzinfo=UTC))
    left = files()
    assert not left["2015-01"] and not left["2016-01"] and left["2016-03"] == after["2016-03"]
    assert archive.read().count() == archive.current().rows == 8 and table.read().count() == table.current().rows == 14


def test_tables_are_restored_together_or_not_at_all(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="snaps-")
    one, two = (VersionedTable(spark, fresh_dir(spark, "t"), TRIP_SCHEMA) for _ in range(2))
    one.append(edge_trips(spark))
    two.append(edge_trips(spark).limit(4))
    take_snapshot(spark, {"one": one.read(), "two": two.read()}, root, dt.datetime(2020, 1, 1, tzinfo=UTC))
    one.append(edge_trips(spark))
    two.append(edge_trips(spark))
    targets = {"one": (one, []), "two": (two, ["tpep_pickup_datetime"])}
    counts = lambda: (one.read().count(), two.read().count())
    write = meta.write_json
    for stop_at in (1, 2, 3):
        written = []

        def stopping(path, record):
            written.append(path)
            if len(written) == stop_at:
                raise InterruptedError
            write(path, record)

        monkeypatch.setattr(meta, "write_json", stopping)
        with pytest.raises(InterruptedError):
            restore_tables(spark, root, targets)
        assert counts() == (22, 15)
    monkeypatch.setattr(meta, "write_json", write)
    one.append(edge_trips(spark).limit(1))
    assert counts() == (23, 15) and one.current().rows == 23
    restore_tables(spark, root, targets)
    assert counts() == (11, 4)
    with pytest.raises(SnapshotError):
        restore_tables(spark, root, targets | {"three": (one, [])})


def test_restore_skips_incomplete_and_checks_counts(spark):
    root = tempfile.mkdtemp(prefix="snaps-")
    table = VersionedTable(spark, fresh_dir(spark, "t"), TRIP_SCHEMA)
    table.append(edge_trips(spark))
    t = dt.datetime(2020, 1, 1, tzinfo=UTC)
    take_snapshot(spark, {"taxi_trips": table.read()}, root, t)
    table.append(edge_trips(spark))
    take_snapshot(spark, {"taxi_trips": table.read()}, root, t + dt.timedelta(seconds=1))
    table.append(edge_trips(spark))
    take_snapshot(spark, {"taxi_trips": table.read()}, root, t + dt.timedelta(seconds=2),
                  write_manifest=False)
    assert restore_latest(spark, root, "taxi_trips", table) == "20200101T000001Z"
    assert table.read().count() == 22
    # A copy that lost rows is refused and the table stays as it was.
    edge_trips(spark).limit(3).write.mode("append").parquet(f"{root}/20200101T000001Z/taxi_trips")
    with pytest.raises(SnapshotError):
        restore_latest(spark, root, "taxi_trips", table)
    assert table.read().count() == 22


def test_snapshot_job_copies_every_row(spark, sf_small):
    from taxilake.jobs.storage import snapshot_tables
    from taxilake.sources.tables import read_trips
    out = {r.table_name: r for r in snapshot_tables(spark, sf_small).collect()}
    trips = read_trips(spark, sf_small)
    assert out["taxi_trips"].row_count == trips.count()
    assert set(out) == {"taxi_trips", "mv_avg_trip_duration_by_hour", "mv_tips_mom_change",
                        "mv_tips_qoq_change", "mv_taxi_density", "mv_trips_by_day"}
    assert len({r.snapshot_id for r in out.values()}) == 1
    assert re.fullmatch(r"\d{8}T\d{6}Z", out["taxi_trips"].snapshot_id)


def test_snapshot_round_trip_keeps_values_and_types(spark):
    root = tempfile.mkdtemp(prefix="snaps-")
    trips = edge_trips(spark).unionByName(edge_trips(spark))
    take_snapshot(spark, {"taxi_trips": trips}, root, dt.datetime(2021, 5, 6, 7, 8, 9, tzinfo=UTC))
    back = spark.read.parquet(f"{root}/20210506T070809Z/taxi_trips")
    assert back.schema == trips.schema
    assert back.exceptAll(trips).count() == 0 and trips.exceptAll(back).count() == 0


def test_corrections_replace_every_copy_and_keep_the_rest(spark):
    from taxilake.schema import TRIP_FIELDS
    wrong = trip("2016-02-02 10:00:00", "2016-02-02 10:10:00", 0.0, 0.0, "-1.00")
    right = trip("2016-02-02 11:00:00", "2016-02-02 11:10:00")
    rows = spark.createDataFrame([wrong, wrong, right], TRIP_SCHEMA)
    table = VersionedTable(spark, fresh_dir(spark, "t"), TRIP_SCHEMA)
    table.append(rows)
    fixed = dict(zip(TRIP_FIELDS, wrong))
    fixed.update(pickup_longitude=None, pickup_latitude=None)
    feed = spark.createDataFrame([tuple(wrong) + tuple(fixed[c] for c in TRIP_FIELDS)],
                                 ", ".join([f"old_{f.name} {f.dataType.simpleString()}" for f in TRIP_SCHEMA.fields]
                                           + [f"{f.name} {f.dataType.simpleString()}" for f in TRIP_SCHEMA.fields]))
    layouts.apply_corrections(table, feed)
    out = table.read().collect()
    assert len(out) == 3
    assert sum(r.pickup_longitude is None for r in out) == 2
    assert sum(r.pickup_longitude == -73.9855 for r in out) == 1


def test_latest_correction_of_each_record_counts(spark, sf_small):
    from collections import Counter

    from taxilake.jobs.storage import apply_trip_corrections
    from taxilake.sources.tables import read_trip_corrections, read_trips

    # repr makes NaN equal to NaN.
    feed = sorted(read_trip_corrections(spark, sf_small).collect(),
                  key=lambda r: (r.received_at, r.correction_id))
    fixes = {repr(tuple(r.original)): repr(tuple(r.corrected)) for r in feed
             if r.corrected.tpep_pickup_datetime is not None}
    stored = [repr(tuple(r)) for r in read_trips(spark, sf_small).collect()]
    want = Counter(fixes.get(r, r) for r in stored)
    assert want != Counter(stored)
    assert Counter(repr(tuple(r)) for r in apply_trip_corrections(spark, sf_small).collect()) == want
