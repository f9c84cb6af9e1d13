"""Feed jobs against a plain-Python rebuild from the raw delivered tables."""

import collections
import datetime as dt
import math
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from taxilake.jobs import loading
from tests.conftest import data_root
from tests.line_rules import judge


def _raw(folder):
    files = pq.read_table(os.path.join(folder, "feed_files.parquet")).to_pylist()
    lines = collections.defaultdict(list)
    for r in pq.read_table(os.path.join(folder, "feed_lines.parquet")).to_pylist():
        lines[r["file_id"]].append((r["line_no"], r["line"]))
    for v in lines.values():
        v.sort()
    return files, lines


def _norm_value(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm_value(v) for v in r) for r in rows)


def _judged(lines):
    return [(n, line, *judge(line)) for n, line in lines if n > 1]


def _good_rows(lines):
    return [values for _, _, bad, values in _judged(lines) if not bad]


def _is_bad(lines):
    return any(bad for _, _, bad, _ in _judged(lines))


def _taken(f):
    p = f["path"]
    return f["archive"] is None and "/" not in p and p.endswith(".csv") and not p.startswith(".")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_quarantine(spark, folder):
    files, lines = _raw(folder)
    want = {(f["file_id"], n, line) for f in files if f["path"].lower().endswith(".csv")
            for n, line, bad, _ in _judged(lines[f["file_id"]]) if bad}
    got = {(r.file_id, r.line_no, r.line) for r in loading.quarantine_bad_lines(spark, folder).collect()}
    assert got == want


def test_late_rows(spark, folder):
    files, lines = _raw(folder)
    want = {}
    for f in files:
        name = f["path"].rsplit("/", 1)[-1]
        m = re.search(r"yellow_tripdata_([0-9]{4}-[0-9]{2})_", name)
        if not (f["path"].lower().endswith(".csv") and m):
            continue
        months = [v[1].strftime("%Y-%m") for v in _good_rows(lines[f["file_id"]])]
        want[f["file_id"]] = (m.group(1), len(months), sum(x < m.group(1) for x in months),
                              sum(x > m.group(1) for x in months))
    got = {r.file_id: (r.file_month, r.good_rows, r.late_rows, r.early_rows)
           for r in loading.late_rows_by_file(spark, folder).collect()}
    assert got == want


def test_append_trips(spark, folder):
    files, lines = _raw(folder)
    want = [v for f in files if f["archive"] is None and f["path"].lower().endswith(".csv")
            and not _is_bad(lines[f["file_id"]]) for v in _good_rows(lines[f["file_id"]])]
    got = [tuple(r) for r in loading.append_trips(spark, folder).collect()]
    assert _bag(got) == _bag(want)


def test_withdrawn_repeats(spark, folder):
    files, lines = _raw(folder)
    firsts = {}
    for f in sorted(files, key=lambda f: (f["arrived_at"], f["file_id"])):
        if f["path"].lower().endswith(".csv") and not _is_bad(lines[f["file_id"]]):
            firsts.setdefault((f["path"].rsplit("/", 1)[-1], tuple(lines[f["file_id"]])), f["file_id"])
    want = [v for file_id in firsts.values() for v in _good_rows(lines[file_id])]
    assert _bag([tuple(r) for r in loading.withdraw_repeat_loads(spark, folder).collect()]) == _bag(want)


def _policies(files, lines):
    by_dir = collections.defaultdict(list)
    for f in files:
        if _taken(f):
            by_dir[f["drop_dir"]].append(f)
    skip, stop = {}, {}
    for d, fs in by_dir.items():
        stopped = False
        for f in sorted(fs, key=lambda f: f["path"].encode()):
            bad = _is_bad(lines[f["file_id"]])
            skip[f["file_id"]] = "rejected" if bad else "loaded"
            if stopped:
                stop[f["file_id"]] = "not attempted"
            elif bad:
                stop[f["file_id"]], stopped = "rejected", True
            else:
                stop[f["file_id"]] = "loaded"
    return skip, stop


def test_folder_loads_and_report(spark, folder):
    files, lines = _raw(folder)
    skip, stop = _policies(files, lines)
    report = loading.load_report(spark, folder).collect()
    assert {r.file_id: r.status for r in report if r.policy == "skip"} == skip
    assert {r.file_id: r.status for r in report if r.policy == "stop"} == stop
    for r in report:
        data = [x for x in lines[r.file_id] if x[0] > 1]
        assert r.row_count == len(data)
        assert r.bad_row_count == sum(judge(line)[0] for _, line in data)
        assert (r.error is None) == (r.status == "loaded")
    for policy, job in (("skip", loading.directory_load_skip_bad),
                        ("stop", loading.directory_load_stop_on_error)):
        status = skip if policy == "skip" else stop
        want = [v for fid, s in status.items() if s == "loaded" for v in _good_rows(lines[fid])]
        got = [tuple(r) for r in job(spark, folder).collect()]
        assert _bag(got) == _bag(want), policy
