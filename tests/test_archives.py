"""ZIP archives built by the test (contents made up for the test)."""

import datetime as dt
import os
import tempfile
import zipfile

from taxilake.jobs.loading import archive_load_and_build_views, read_trip_archive

HEADER = "vendor,pickup,dropoff,p,d,lon,lat,r,f,dlon,dlat,pay,fare,x,m,tip,tolls,i,total"
ROW = "2,2016-01-10 08:10:00,2016-01-10 08:22:30,1,2.4,-73.9855,40.7585,1,N,-73.9712,40.7831,1,11.00,0.50,0.50,2.25,0,0.30,14.55"
BAD = ROW.replace("2.4", "2.4d")


def make(folder, name, members):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as zf:
        for member, lines in members.items():
            zf.writestr(member, "".join(line + "\n" for line in lines))


def test_reads_csv_members_at_any_depth_and_case(spark):
    folder = tempfile.mkdtemp(prefix="zips-")
    make(folder, "in/one.zip", {"a.csv": [HEADER, ROW, ROW], "d/B.CSV": [HEADER, ROW],
                                "n.txt": ["hello"]})
    make(folder, "in/notes.zip", {"n.txt": ["only notes"]})
    rows = read_trip_archive(spark, folder).collect()
    assert sorted((r.archive, r.path, r.line_no) for r in rows) == [
        ("in/one.zip", "a.csv", 2), ("in/one.zip", "a.csv", 3), ("in/one.zip", "d/B.CSV", 2)]
    assert not any(r.bad for r in rows)


def test_deployed_loader_stops_runs_and_builds_views_after_clean_runs(spark):
    folder = tempfile.mkdtemp(prefix="zips-")
    make(folder, "a.zip", {"01.csv": [HEADER, ROW], "02.csv": [HEADER, ROW, ROW],
                           "sub/03.csv": [HEADER, ROW], "04.CSV": [HEADER, ROW]})
    make(folder, "b.zip", {"01.csv": [HEADER, ROW], "02.csv": [HEADER, BAD], "03.csv": [HEADER, ROW]})
    make(folder, "c.zip", {"readme.txt": ["no csv here"]})
    table, catalog, errors = archive_load_and_build_views(spark, folder)
    assert table.read().count() == 4  # a: 3 rows; b: 1 row before its bad file
    assert any("b.zip/02.csv" in e for e in errors)
    assert any("c.zip" in e for e in errors)
    # Views reflect the table after the last clean run (a.zip only).
    assert catalog.read("mv_trips_by_day").collect()[0].trip_count == 3
