"""Loading policies on a small hand-made landing folder (made up for the tests)."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import DataFrame

from taxilake.plans import loading as L
from taxilake.schema import FEED_FILES_SCHEMA, FEED_LINES_SCHEMA
from taxilake.sources.store import Commit, VersionedTable

HEADER = "VendorID,pickup,dropoff,passengers,distance,lon,lat,rate,flag,dlon,dlat,pay,fare,extra,mta,tip,tolls,imp,total"
ROW = "2,2016-01-10 08:10:00,2016-01-10 08:22:30,1,2.4,-73.9855,40.7585,1,N,-73.9712,40.7831,1,11.00,0.50,0.50,2.25,0,0.30,14.55"
BAD = ROW.replace("2.25", '"1,25"')
T0 = dt.datetime(2016, 2, 1, tzinfo=dt.timezone.utc)

# drop_dir, path, lines
FILES = [
    ("in", "01.csv", [HEADER, ROW, ROW, ROW]),
    ("in", "02.csv", [HEADER, ROW, BAD, ROW]),
    ("in", "03.csv", [HEADER, ROW, ROW]),
    ("in", "04.csv", [HEADER]),
    ("in", "05.CSV", [HEADER, ROW]),
    ("in", "sub/06.csv", [HEADER, ROW]),
    ("in", "notes.txt", ["hello"]),
    ("only-notes", "readme.txt", ["hi"]),
]


class Stopped(RuntimeError):
    """Stands for the crash of a load."""


class StoppingTable(VersionedTable):
    """Takes one append; the next writes its data and stops before the commit."""

    appended = False

    def append(self, df: DataFrame, **kw) -> Commit:
        if self.appended:
            df.write.parquet(f"{self.path}/data/uncommitted-{uuid.uuid4().hex}")
            raise Stopped("stopped before a commit")
        self.appended = True
        return super().append(df, **kw)


@pytest.fixture()
def feed(spark):
    files = spark.createDataFrame(
        [(i, d, None, p, T0) for i, (d, p, _) in enumerate(FILES)], FEED_FILES_SCHEMA)
    lines = spark.createDataFrame(
        [(i, n + 1, text) for i, (_, _, ls) in enumerate(FILES) for n, text in enumerate(ls)],
        FEED_LINES_SCHEMA)
    return files, lines


def statuses(outcome):
    return {r.path: r.status for r in outcome.report.collect()}


def test_scan_takes_only_loose_lowercase_csv(spark, feed):
    files, _ = feed
    got = sorted((r.path, r.name_rank) for r in L.directory_files(files).collect())
    assert got == [("01.csv", 1), ("02.csv", 2), ("03.csv", 3), ("04.csv", 4)]
