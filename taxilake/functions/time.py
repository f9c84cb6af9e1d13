"""UTC time buckets computed from epoch microseconds.

Day, hour, month, quarter and year are derived arithmetically from
``unix_micros`` so they never depend on the session time zone and need no
per-row zone conversion.  Durations are differences of epoch microseconds:
elapsed time between two instants, unaffected by daylight-saving changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.floor(F.pmod(_micros(ts), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def duration_micros(start: Column | str, end: Column | str) -> Column:
    """Elapsed microseconds from ``start`` to ``end`` (NULL if either is)."""
    return _micros(end) - _micros(start)


# Period keys are integers that sort like their labels; grouping on them is
# cheaper than formatting a string per row.  Labels are made after grouping.

def year_key(date: Column) -> Column:
    return F.year(date)


def month_key(date: Column) -> Column:
    return F.year(date) * 100 + F.month(date)


def quarter_key(date: Column) -> Column:
    return F.year(date) * 10 + F.quarter(date)


def year_label(key: Column) -> Column:
    """'YYYY'."""
    return F.lpad(key.cast("string"), 4, "0")


def month_label(key: Column) -> Column:
    """'YYYY-MM' from a month key."""
    return F.concat(F.lpad(F.floor(key / 100).cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(F.pmod(key, F.lit(100)).cast("string"), 2, "0"))


def quarter_label(key: Column) -> Column:
    """'YYYY-Qn' from a quarter key."""
    return F.concat(F.lpad(F.floor(key / 10).cast("string"), 4, "0"), F.lit("-Q"),
                    F.pmod(key, F.lit(10)).cast("string"))


PERIODS = ("year", "quarter", "month")


def period_key(period: str, date: Column) -> Column:
    return {"year": year_key, "quarter": quarter_key, "month": month_key}[period](date)


def period_label(period: str, key: Column) -> Column:
    return {"year": year_label, "quarter": quarter_label, "month": month_label}[period](key)
