"""SparkSession helpers. The library works with any session; the one built here is for the CLI and tests."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class _ConfOverrides(NamedTuple):
    """A config key's original value and its overrides from active ``settings`` contexts."""

    original: str | None
    values: list[object]


_conf_overrides_by_session: WeakKeyDictionary[
    SparkSession, dict[str, _ConfOverrides]
] = WeakKeyDictionary()
_settings_lock = Lock()


def build_session(
    master: str | None = None, options: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session in UTC. If ``master`` is omitted, the one passed to ``spark-submit`` applies."""
    builder = SparkSession.builder.appName("casechatter")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_CONF, **(options or {})}).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override session config values for the duration of a ``with`` block.

    Contexts in different threads may exit in any order; the last to exit restores the original values.
    """
    with _settings_lock:
        overrides = _conf_overrides_by_session.setdefault(spark, {})
        for key, value in values.items():
            overrides.setdefault(
                key, _ConfOverrides(spark.conf.get(key, None), [])
            ).values.append(value)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            for key, value in values.items():
                overrides[key].values.remove(value)
                restored_value = (
                    overrides[key].values[-1]
                    if overrides[key].values
                    else overrides.pop(key).original
                )
                if restored_value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, restored_value)


def tune_for_many_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for workloads whose cost scales with partition count rather than data size.

    By default Spark would write hundreds of small partition directories from a single task, launch one
    listing task per directory, and leave the one large file among them unsplit.
    """
    return settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
            "spark.sql.files.openCostInBytes": "256k",
        },
    )
