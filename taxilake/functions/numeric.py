"""Exact rounding on decimals and the percent-change text of the tip views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_number(total: Column) -> Column:
    """A decimal sum rounded half away from zero to a whole number (bigint)."""
    return F.round(total, 0).cast("bigint")


def round_half_up_div(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded to the nearest integer, halves away
    from zero, computed exactly in integer decimal arithmetic.

    Both sides must be whole numbers; the result is a bigint.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    magnitude = F.abs(n) * 2 + F.abs(d)
    divisor = F.abs(d) * 2
    # Subtracting the remainder first makes the decimal division exact.
    quotient = ((magnitude - F.pmod(magnitude, divisor)) / divisor).cast("bigint")
    negative = (F.signum(n) * F.signum(d)) < 0
    return F.when(negative, -quotient).otherwise(quotient)


def percent_change_text(current: Column, previous: Column) -> Column:
    """Percent change from ``previous`` to ``current`` as text.

    'No change' when there is no previous value or it is 0; NULL when the
    current value is NULL; otherwise 100*(current-previous)/previous rounded
    half away from zero to two places and written with exactly two decimals,
    '-' for negatives and no '+', '%' or separators ('33.33', '0.00',
    '-200.00').  The divisor keeps its sign.  Inputs are whole numbers.
    """
    hundredths = round_half_up_div((current - previous).cast("decimal(20,0)") * 10000,
                                   previous)
    text = (hundredths.cast("decimal(20,0)") * F.lit(0.01).cast("decimal(2,2)")).cast("string")
    return (F.when(previous.isNull() | (previous == 0), F.lit("No change"))
            .when(current.isNull(), F.lit(None).cast("string"))
            .otherwise(text))


# Exact sums on long accumulators.  Spark sums a decimal(10,2) into a
# decimal(20,2) buffer, which is too wide for a long, so every row pays for
# arbitrary-precision arithmetic.  Instead each whole-number value is split
# into a high part (multiples of SPLIT_UNIT) and the remainder, and both are
# summed as longs: hi * SPLIT_UNIT + lo equals the value exactly however hi is
# rounded, and neither sum can overflow for any realistic group.
SPLIT_UNIT = 1_000_000


def cents(money: Column) -> Column:
    """A scale-2 decimal as a whole number of cents (long), exactly."""
    return (money * F.lit(100).cast("decimal(3,0)")).cast("long")


def split_sum(value: Column, name: str) -> list[Column]:
    """Aggregates whose combination (:func:`split_sum_total`) is the exact
    sum of the long ``value`` (NULL when it has no values)."""
    hi = F.floor(value / SPLIT_UNIT)
    return [F.sum(hi).alias(f"{name}__hi"), F.sum(value - hi * SPLIT_UNIT).alias(f"{name}__lo")]


def split_sum_total(name: str, scale: int = 0) -> Column:
    """The exact sum from :func:`split_sum` as ``decimal(38, scale)``,
    dividing by 10**scale (for example cents back to dollars)."""
    whole = (F.col(f"{name}__hi").cast("decimal(38,0)") * SPLIT_UNIT
             + F.col(f"{name}__lo").cast("decimal(38,0)"))
    if scale:
        whole = whole / (10 ** scale)
    return whole.cast(f"decimal(38,{scale})")
