"""A plain-Python statement of the delivered-line rules, used to check the
Spark parser line by line."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import ROUND_HALF_UP, Decimal

from taxilake.schema import TRIP_COLUMNS
from pyspark.sql import types as T

TRUE = {"t", "tr", "tru", "true", "y", "ye", "yes", "on", "1"}
FALSE = {"f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0"}
TS = re.compile(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?"
                r"(?:([+-])(\d{2})(?::(\d{2}))?)?")


def split_fields(text: str):
    fields, i, n = [], 0, len(text)
    while True:
        k = i
        while k < n and text[k] in " \t":
            k += 1
        if k < n and text[k] == '"':
            k += 1
            buf = []
            while True:
                if k >= n:
                    return None
                if text[k] == '"':
                    if k + 1 < n and text[k + 1] == '"':
                        buf.append('"')
                        k += 2
                        continue
                    k += 1
                    break
                buf.append(text[k])
                k += 1
            while k < n and text[k] in " \t":
                k += 1
            fields.append(("q", "".join(buf)))
        else:
            k = i
            while k < n and text[k] not in ',"':
                k += 1
            if k < n and text[k] == '"':
                return None
            fields.append(("u", text[i:k]))
        if k == n:
            return fields
        if text[k] != ",":
            return None
        i = k + 1


def convert(text: str, dtype):
    if isinstance(dtype, T.ShortType):
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return None, False
        v = int(text)
        return v, -32768 <= v <= 32767
    if isinstance(dtype, T.DoubleType):
        if re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", text):
            v = float(text)
            return v, math.isfinite(v)
        if re.fullmatch(r"(?i)(?:nan|[+-]?(?:inf|infinity))", text):
            return float(text.lower().replace("infinity", "inf")), True
        return None, False
    if isinstance(dtype, T.BooleanType):
        low = text.lower()
        if low in TRUE:
            return True, True
        if low in FALSE:
            return False, True
        return None, False
    if isinstance(dtype, T.TimestampType):
        m = TS.fullmatch(text)
        if not m:
            return None, False
        y, mo, d, h, mi, s, frac, sign, oh, om = m.groups()
        try:
            micros = int((frac or "").ljust(6, "0"))
            value = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros)
        except ValueError:
            return None, False
        if sign:
            offset = dt.timedelta(hours=int(oh), minutes=int(om or 0))
            value = value - offset if sign == "+" else value + offset
        return value, True
    if isinstance(dtype, T.DecimalType):
        if not re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", text):
            return None, False
        v = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        return v, abs(v) < Decimal(10) ** (dtype.precision - dtype.scale)
    raise TypeError(dtype)


def judge(line: str):
    """(bad, values) for one data line."""
    text = line[:-1] if line.endswith("\r") else line
    fields = split_fields(text)
    if text == "" or fields is None or len(fields) != len(TRIP_COLUMNS):
        return True, None
    values = []
    for (kind, raw), (_, dtype) in zip(fields, TRIP_COLUMNS):
        if kind == "u" and raw == "":
            values.append(None)
            continue
        if kind == "q" and raw == "":
            return True, None
        value, ok = convert(raw.strip(" \t"), dtype)
        if not ok:
            return True, None
        values.append(value)
    if values[1] is None:
        return True, None
    return False, values
