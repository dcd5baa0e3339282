"""Date and timestamp helpers.

Tables store their date in one of three layouts: a single ``day`` column, ``month`` and ``day``
(``2020-12``, ``05``) for reports, or ``year``, ``month`` and ``day`` for tweets. Weeks run from
Wednesday to Tuesday. All helpers are independent of the session time zone.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casechatter.functions.numbers import floor_div

DateOrDates = date | Iterable[date]

REPORT_DATE_COLUMNS = ("month", "day")
PARTITION_DATE_COLUMNS = ("year", "month", "day")
SECONDS_PER_DAY = 86_400
WEDNESDAY = 2

_ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:[0-5]\d\z"
_US_TIMESTAMP_SHORT_YEAR_PATTERN = r"^(\d\d?)/(\d\d?)/(\d\d) (\d\d?:\d\d)\z"
_US_TIMESTAMP_LONG_YEAR_PATTERN = r"^(\d\d?)/(\d\d?)/((?!0000)\d{4}) (\d\d?:\d\d)\z"


def utc_today() -> date:
    return datetime.now(UTC).date()


def normalize_dates(days: DateOrDates) -> list[date]:
    """Convert a date or an iterable of dates to a sorted, deduplicated list."""
    return [days] if isinstance(days, date) else sorted(set(days))


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(f"The range ends ({end}) before it starts ({start})")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def days_before(day: date, count: int = 7) -> list[date]:
    """Return the ``count`` dates preceding ``day``, excluding ``day`` itself."""
    return date_range(day - timedelta(days=count), day - timedelta(days=1))


def report_date() -> Column:
    """Build a date from the ``month`` and ``day`` columns."""
    return F.concat_ws("-", *REPORT_DATE_COLUMNS).cast("date")


def partition_date() -> Column:
    """Build a date from the ``year``, ``month`` and ``day`` columns."""
    return F.concat_ws("-", *PARTITION_DATE_COLUMNS).cast("date")


def format_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return day.cast("string").substr(1, 7)


def with_month_and_day(df: DataFrame, day: Column) -> DataFrame:
    """Add the ``month`` (``yyyy-MM``) and ``day`` (``dd``) columns used by report tables."""
    return df.withColumns(
        {"month": format_month(day), "day": day.cast("string").substr(9, 2)}
    )


def build_date_filter(days: DateOrDates, date_columns: Sequence[str]) -> Column:
    """Build a predicate matching rows whose date, stored in ``date_columns``, is in ``days``.

    The stored columns are compared with literals, using one IN-list per month. Unlike a filter on a
    derived date, this allows both partition pruning and Parquet row group skipping.
    """
    days_by_month: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for day in normalize_dates(days):
        *month_parts, day_value = day.isoformat().rsplit("-", len(date_columns) - 1)
        days_by_month[tuple(month_parts)].append(day_value)
    predicates = []
    for month_parts, day_values in days_by_month.items():
        month_conditions = [
            F.col(name) == value for name, value in zip(date_columns, month_parts)
        ]
        predicates.append(
            reduce(
                operator.and_,
                month_conditions,
                F.col(date_columns[-1]).isin(day_values),
            )
        )
    return reduce(operator.or_, predicates, F.lit(False))


def is_reported_on_or_before(day: date) -> Column:
    """Build a predicate for report dates on or before ``day`` that supports partition pruning."""
    month, day_of_month = day.isoformat().rsplit("-", 1)
    return (F.col("month") < month) | (
        (F.col("month") == month) & (F.col("day") <= day_of_month)
    )


def week_start(day: Column) -> Column:
    """Return the Wednesday on or before ``day``."""
    return F.date_sub(day, (F.weekday(day) + (7 - WEDNESDAY)) % 7)


def epoch_day(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to days since 1970-01-01."""
    return floor_div(epoch_seconds, SECONDS_PER_DAY)


def parse_update_timestamp(text: Column) -> Column:
    """Parse a report's last-update string as a timestamp without time zone.

    Supports the formats publishers use: ``2020-12-05 04:30:00`` (with a space or ``T`` separator),
    ``12/5/20 4:30`` and ``12/5/2020 4:30``. Returns null for other formats and invalid timestamps.
    """
    iso_text = (
        F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text)
        .when(
            text.rlike(_US_TIMESTAMP_SHORT_YEAR_PATTERN),
            F.regexp_replace(text, _US_TIMESTAMP_SHORT_YEAR_PATTERN, "20$3-$1-$2 $4"),
        )
        .when(
            text.rlike(_US_TIMESTAMP_LONG_YEAR_PATTERN),
            F.regexp_replace(text, _US_TIMESTAMP_LONG_YEAR_PATTERN, "$3-$1-$2 $4"),
        )
    )
    return iso_text.try_cast("timestamp_ntz")
