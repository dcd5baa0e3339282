"""Operators on daily time series with at most one row per key and ``day``.

Callers must aggregate to that grain first. This bounds each window partition by the number of
calendar days, regardless of key skew in the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def date_ordered_window(keys: Sequence[str | Column]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date. Range frames count calendar days, not rows."""
    return Window.partitionBy(*keys).orderBy(F.unix_date("day"))


def date_range_window(
    keys: Sequence[str], start_offset: int, end_offset: int
) -> WindowSpec:
    """Return a window between two inclusive day offsets from the current row; negative offsets precede it."""
    return date_ordered_window(keys).rangeBetween(start_offset, end_offset)


def lead_by_days(value_col: str, keys: Sequence[str], days: int) -> Column:
    """Return the value of ``value_col`` ``days`` calendar days later, or null if that day has no row."""
    return F.first(value_col).over(date_range_window(keys, days, days))


def day_over_day_change(value_col: str, keys: Sequence[str]) -> Column:
    """Return the change in ``value_col`` since the previous calendar day as a bigint; null if either value is missing."""
    window = date_ordered_window(keys)
    is_adjacent = F.datediff("day", F.lag("day").over(window)) == 1
    return F.when(
        is_adjacent, F.col(value_col).cast("bigint") - F.lag(value_col).over(window)
    )


def date_sequence(start: Column, end: Column) -> Column:
    """Return an array of the dates from ``start`` to ``end`` inclusive, or null if ``start`` is after ``end``."""
    return F.when(start <= end, F.sequence(start, end))


def add_consecutive_run_id(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``run_id`` shared by a key's rows on consecutive calendar days (gaps and islands)."""
    return df.withColumn(
        "run_id", F.unix_date("day") - F.row_number().over(date_ordered_window(keys))
    )


def median_of_sorted(values: Column) -> Column:
    """Return the exact median of a sorted, non-empty array."""
    count = F.size(values)
    return (
        F.get(values, ((count - 1) / 2).cast("int"))
        + F.get(values, (count / 2).cast("int"))
    ) / 2
