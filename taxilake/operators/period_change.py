"""Change against the previous present period.

"Previous" is the previous row that exists in the same partition (for example
the same hour of day), ordered by the period key, not the previous calendar
period: with nothing in between, 2016-01 is compared with 2015-01.

The input is already aggregated (one row per period and partition key), a
relation bounded by the calendar however large the trips table grows.  It
is gathered into one partition before the window, so the window needs no
shuffle of its own and a display sort can follow in the same task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilake.functions.numeric import percent_change_text


def with_percent_change(df: DataFrame, value: str, order_key: str,
                        partition_by: list[str], out: str) -> DataFrame:
    """Add ``out``: percent change of ``value`` on the previous present row."""
    window = Window.partitionBy(*partition_by).orderBy(order_key) if partition_by \
        else Window.orderBy(order_key)
    previous = "__previous_value"
    return (df.repartition(1).withColumn(previous, F.lag(value).over(window))
              .withColumn(out, percent_change_text(F.col(value), F.col(previous)))
              .drop(previous))
