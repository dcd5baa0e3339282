"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_range_index(
    key: Column, upper_bounds: Sequence[int | dict], key_type: str = "bigint"
) -> Column:
    """Count the sorted ``upper_bounds`` less than ``key``, or return 0 if it is null. Pass struct bounds as dicts."""
    return _bisect_left(
        F.from_json(F.lit(json.dumps(list(upper_bounds))), f"array<{key_type}>"), key
    )


def sorted_contains(sorted_array: Column, key: Column) -> Column:
    """Check whether an ascending array contains ``key`` in logarithmic time. Returns false if either is null."""
    found = let(
        key,
        lambda target: F.get(sorted_array, _bisect_left(sorted_array, target))
        == target,
    )
    return F.coalesce(found, F.lit(False))


def _bisect_left(sorted_array: Column, key: Column) -> Column:
    """Return the leftmost insertion index of ``key``, using a binary search that determines one bit per step."""

    def search_step(index: Column, bit: Column) -> Column:
        candidate = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < key, candidate).otherwise(
            index
        )

    highest_bit = F.length(F.bin(F.array_size(sorted_array))) - 1
    return F.aggregate(
        F.sequence(highest_bit, F.lit(0), F.lit(-1)), F.lit(0), search_step
    )
