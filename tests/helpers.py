"""Result comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("taxi_trips", "feed_files", "feed_lines", "taxi_zones", "zone_cells")


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(v):
    if v is None:
        return ("0", "")
    if isinstance(v, (int, float, Decimal)) and not isinstance(v, bool):
        return ("1", f"{float(v):+.9e}")
    return ("2", str(v))


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple(_sort_key(v) for v in r))


def same_values(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    return a == b


def assert_same_bag(spark_rows, expected_rows, rel=1e-9):
    got = normalise([tuple(r) for r in spark_rows])
    want = normalise(expected_rows)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        assert all(same_values(x, y, rel) for x, y in zip(g, w)), f"\n got  {g}\n want {w}"
