"""The Spark line parser against a plain-Python statement of the rules."""

import datetime as dt
import math
import os
from decimal import Decimal

import pytest

from taxilake.jobs.loading import read_trip_csv
from taxilake.schema import TRIP_FIELDS
from tests.conftest import data_root
from tests.line_rules import judge

GOOD = ("2,2016-01-10 08:10:00,2016-01-10 08:22:30,1,2.4,-73.9855,40.7585,1,N,"
        "-73.9712,40.7831,1,11.00,0.50,0.50,2.25,0,0.30,14.55")


def with_field(i, text):
    parts = GOOD.split(",")
    parts[i] = text
    return ",".join(parts)


CASES = [
    (GOOD, False), (GOOD + "\r", False), (GOOD + "\r\r", True), (with_field(0, "2\r"), True),
    (with_field(4, "2.4\r"), True), (with_field(12, "11.00\r"), True), (with_field(0, '"2"'), False),
    (with_field(8, "Y"), False), (with_field(8, "on"), False), (with_field(8, "of"), False),
    (with_field(8, "o"), True), (with_field(15, "1.005"), False), (with_field(4, ".5"), False),
    (with_field(15, ""), False), (with_field(1, "2015-01-01 00:00:00-05"), False),
    (with_field(15, '""'), True), (with_field(15, '"1,25"'), True),
    (with_field(15, "100000000"), True), (with_field(3, "1.0"), True),
    (with_field(3, "40000"), True), (with_field(4, "1.5d"), True), (with_field(1, ""), True),
    (with_field(1, "2015"), True), (with_field(1, "2015-02-30 00:00:00"), True),
    (GOOD + ",1", True), (GOOD.rsplit(",", 1)[0], True), ("", True), ("x" * 20000, True),
    (with_field(5, "NaN"), False), (with_field(5, "-Infinity"), False),
    (with_field(12, " 11.00 "), False), (with_field(12, '" 11.00"'), False),
    (with_field(12, "   "), True), (with_field(12, '"11"x'), True),
    (with_field(1, "2016-01-10T08:10:00.123456+05:30"), False),
    (with_field(5, "1e400"), True), (with_field(15, "-0.005"), False),
    (with_field(1, "2015-01-01 00:00:00+0530"), True), (with_field(5, "-NaN"), True),
    (with_field(5, "inf"), False), (with_field(8, "TRUE"), False), (with_field(8, "ye"), False),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    if isinstance(a, dt.datetime):
        a = a.replace(tzinfo=None)
    if isinstance(b, dt.datetime):
        b = b.replace(tzinfo=None)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return a is not None and b is not None and Decimal(a) == Decimal(b)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_delivered_line_matches_rules(spark, folder):
    d = os.path.join(data_root(), folder)
    got = read_trip_csv(spark, d).collect()
    lines = {(r.file_id, r.line_no): r.line for r in
             spark.read.parquet(os.path.join(d, "feed_lines.parquet")).collect()}
    assert got
    for r in got:
        bad, values = judge(lines[(r.file_id, r.line_no)])
        assert r.bad == bad, (r.file_id, r.line_no, lines[(r.file_id, r.line_no)][:200])
        if not bad:
            for name, want in zip(TRIP_FIELDS, values):
                assert _same(r[name], want), (name, r[name], want)
        else:
            assert all(r[name] is None for name in TRIP_FIELDS)
