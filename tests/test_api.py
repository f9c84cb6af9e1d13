"""The whole workflow through the one-stop functions (files made up for the test)."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from taxilake import api
from taxilake.session import fresh_dir

HEADER = "a,b,c,d,e,f,g,h,i,j,k,l,m,n,o,p,q,r,s"
ROW = "1,2016-02-01 10:00:00,2016-02-01 10:12:00,1,1.1,-73.99,40.75,1,f,-73.98,40.76,1,8.50,0.50,0.50,1.00,0,0.30,10.80"


def test_create_load_refresh_snapshot_restore(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    with open(os.path.join(landing, "a.csv"), "w") as fh:
        fh.write("\n".join([HEADER, ROW, ROW]) + "\n")
    table = api.create_trips(spark, fresh_dir(spark, "trips"))
    assert api.create_trips(spark, table.path).read().count() == 0
    report = api.load(spark, landing, table, on_error="stop")
    assert [r.status for r in report.collect()] == ["loaded"]
    views = api.view_catalog(spark, fresh_dir(spark, "views"))
    statuses = {r.view: r.status for r in api.refresh_all(views, api.trips(table)).collect()}
    assert set(statuses.values()) == {"ok"}
    assert api.read_view(views, "mv_taxi_density").collect()[0].taxi_count == 2
    assert api.lookup(views, "mv_trips_by_day", F.col("trip_date") == "2016-02-01").count() == 1
    root = fresh_dir(spark, "snaps")
    sid = api.snapshot(spark, {"taxi_trips": api.trips(table)}, root)
    api.append_trips(api.trips(table), table)
    assert api.trips(table).count() == 4
    assert api.restore(spark, root, table) == sid
    assert api.trips(table).count() == 2


def test_names_with_special_characters_load_whole(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    names = ["a b.csv", "a%20b.csv", "a+b.csv", "é.csv", "trips[1].csv", "trips1.csv", "x{y}*.csv"]
    for rows, name in enumerate(names, 1):
        with open(os.path.join(landing, name), "w") as fh:
            fh.write("\n".join([HEADER] + [ROW] * rows) + "\n")
    table = api.create_trips(spark, fresh_dir(spark, "trips"))
    report = api.load(spark, landing, table, on_error="skip").collect()
    assert {r.path: (r.status, r.row_count) for r in report} == {
        name: ("loaded", rows) for rows, name in enumerate(names, 1)}
    assert api.trips(table).count() == sum(range(1, len(names) + 1))


def test_reading_files_and_archives(spark):
    import zipfile

    folder = tempfile.mkdtemp(prefix="landing-")
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("\n".join([HEADER, ROW, ROW.replace("8.50", '"8,50"')]) + "\n")
    with open(os.path.join(folder, "B.CSV"), "w") as fh:
        fh.write("\n".join([HEADER, ROW]) + "\n")
    lines = api.read_trips_csv(spark, folder).collect()
    assert sorted(r.bad for r in lines) == [False, False, True]
    assert [r.path for r in api.read_trips_dir(spark, folder).collect()] == ["a.csv"]
    zips = tempfile.mkdtemp(prefix="zips-")
    with zipfile.ZipFile(os.path.join(zips, "x.zip"), "w") as zf:
        zf.writestr("d/a.csv", "\n".join([HEADER, ROW, ROW]) + "\n")
        zf.writestr("n.txt", "notes\n")
    rows = api.read_trips_zip(spark, zips).collect()
    assert len(rows) == 2 and not any(r.bad for r in rows)
