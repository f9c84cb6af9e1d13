"""Loading real CSV files from a landing folder (files made up for the test)."""

import os
import tempfile

from pyspark.sql import functions as F

from taxilake.jobs.loading import load_landing_folder
from taxilake.schema import TRIP_SCHEMA
from taxilake.session import fresh_dir
from taxilake.sources.csv_files import list_files, read_lines
from taxilake.sources.store import VersionedTable

HEADER = "VendorID,pickup,dropoff,p,d,lon,lat,r,f,dlon,dlat,pay,fare,x,m,tip,tolls,i,total"
ROW = "2,2016-01-10 08:10:00,2016-01-10 08:22:30,1,2.4,-73.9855,40.7585,1,N,-73.9712,40.7831,1,11.00,0.50,0.50,2.25,0,0.30,14.55"
BAD = ROW.replace("2.25", '""')


def write(folder, name, lines, end="\n"):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write("".join(line + end for line in lines))


def landing():
    folder = tempfile.mkdtemp(prefix="landing-")
    write(folder, "01.csv", [HEADER, ROW, ROW, ROW], end="\r\n")
    write(folder, "02.csv", [HEADER, ROW, BAD, ROW])
    write(folder, "03.csv", [HEADER, ROW, ROW])
    write(folder, "04.csv", [HEADER])
    write(folder, "_05.csv", [HEADER, ROW])
    write(folder, "06.CSV", [HEADER, ROW])
    write(folder, "sub/07.csv", [HEADER, ROW])
    write(folder, "notes.txt", ["hello"])
    open(os.path.join(folder, "08.csv"), "w").close()
    return folder


def test_lines_are_numbered_exactly(spark):
    folder = landing()
    files = list_files(spark, folder)
    lines = read_lines(spark, files, fresh_dir(spark, "lines"))
    names = {r.file_id: r.path for r in files.collect()}
    got = sorted((names[r.file_id], r.line_no, r.line) for r in lines.collect())
    assert ("01.csv", 1, HEADER + "\r") in got and ("02.csv", 3, BAD) in got
    assert [n for (p, n, _) in got if p == "03.csv"] == [1, 2, 3]
    assert {"08.csv", "_05.csv", "notes.txt"} <= set(names.values())
    assert "sub/07.csv" not in names.values()


def test_skip_and_stop_policies_on_files(spark):
    folder = landing()
    skip_path, stop_path = fresh_dir(spark, "t"), fresh_dir(spark, "t")
    report = {r.path: r.status for r in load_landing_folder(spark, folder, skip_path, "skip").collect()}
    assert report == {"01.csv": "loaded", "02.csv": "rejected", "03.csv": "loaded",
                      "04.csv": "loaded", "08.csv": "loaded", "_05.csv": "loaded"}
    assert VersionedTable(spark, skip_path, TRIP_SCHEMA).read().count() == 6
    rows = VersionedTable(spark, skip_path, TRIP_SCHEMA).read().collect()
    assert all(r.tip_amount is not None and r.store_and_fwd_flag is False for r in rows)
    load_landing_folder(spark, folder, stop_path, "stop")
    # '01.csv' loads, '02.csv' is bad and stops the run.
    assert VersionedTable(spark, stop_path, TRIP_SCHEMA).read().count() == 3


def test_directory_rows_keep_every_line_and_blank_the_bad(spark, sf_small):
    from taxilake.jobs.loading import read_trip_directory
    from taxilake.sources.tables import read_feed_files, read_feed_lines

    rows = read_trip_directory(spark, sf_small).collect()
    taken = {f.file_id for f in read_feed_files(spark, sf_small).collect()
             if f.archive is None and "/" not in f.path and f.path.endswith(".csv")}
    want = {(n.file_id, n.line_no) for n in read_feed_lines(spark, sf_small).drop("line").collect()
            if n.file_id in taken and n.line_no > 1}
    assert {(r.file_id, r.line_no) for r in rows} == want and len(rows) == len(want)
    assert all(value is None for r in rows if r.bad for value in r[5:])
