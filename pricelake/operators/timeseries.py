"""Calendar-month time-series helpers over the long series.

Every series (city, market, segment) holds at most one row per month, so a
window partitioned by series is bounded by the calendar, never by the number
of cities or files.  Frames are *range* frames over a month index, so a
missing month never stretches a window or a lag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.labels import months_since_2008

SERIES = ["city_code", "market", "segment"]


def month_index(period: Column) -> Column:
    return months_since_2008(period)


def series_window(keys: list[str] = SERIES) -> Window:
    return Window.partitionBy(*keys).orderBy("_t")


def with_month_index(df: DataFrame) -> DataFrame:
    return df.withColumn("_t", month_index(F.col("period")))


def value_months_before(value: str, months: int, keys: list[str] = SERIES) -> Column:
    """``value`` of the same series exactly ``months`` calendar months earlier (NULL if absent)."""
    w = series_window(keys).rangeBetween(-months, -months)
    return F.first(F.col(value)).over(w)


def trailing(agg: Column, months: int, keys: list[str] = SERIES) -> Column:
    """Aggregate over the ``months`` calendar months ending at the row (row included)."""
    return agg.over(series_window(keys).rangeBetween(-(months - 1), 0))


def pct_change(now: Column, before: Column) -> Column:
    """100 * (now / before - 1); NULL when ``before`` is NULL or zero."""
    return F.when(before != 0, (now / before - 1) * 100)
