"""Discovery of built-in queries for lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from casechatter.queries import (
    attention,
    cases,
    chatter,
    feed,
    models,
    operations,
    reports,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            reports,
            feed,
            operations,
            cases,
            chatter,
            attention,
            streams,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
