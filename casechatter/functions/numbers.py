"""Safe numeric parsing: malformed values become null instead of failing the job.

Spark's casts accept values that are invalid in a report (``1e3``, ``NaN``, ``12f``), so every cast
is guarded by a regex. Results are the same whether ANSI mode is on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(?:\.[0-9]+)? *\z"


def parse_integer(text: Column, type_name: str) -> Column:
    """Parse optionally signed digits as the given integer type, or return null if malformed or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(type_name))


def plain_count(text: Column) -> Column:
    """Parse a decimal string such as ``12`` or `` 12.7`` as an int, truncating the fractional part."""
    return F.when(
        text.rlike(_DECIMAL_PATTERN), F.substring_index(text, ".", 1).try_cast("int")
    )


def plain_float(text: Column) -> Column:
    """Parse a decimal string as a float, or return null if it is malformed or overflows."""
    value = text.try_cast("float")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(value), value)


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity. The result is exact for every bigint."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def non_negative_delta(current: Column, previous: Column) -> Column:
    """Return the increase in a running total, or 0 if it decreased or either value is null."""
    return F.greatest(current - previous, F.lit(0))


def zero_if_negligible(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values within ``tolerance`` of zero with 0.0 to suppress floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)
