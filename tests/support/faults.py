"""Fault injection helpers for Spark jobs and tasks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from casechatter.storage.lake import TableSpec


class SimulatedShutdown(Exception):
    """Raised to simulate an application shutdown."""


@contextmanager
def stopped_after_writing(spec: TableSpec) -> Iterator[None]:
    """Simulate a shutdown right after rows are inserted into the table, before the write can be recorded."""
    original_insert = DataFrameWriter.insertInto

    def insert_and_stop(writer: DataFrameWriter, table: str, overwrite: bool) -> None:
        original_insert(writer, table, overwrite)
        if table.endswith(f".{spec.name}"):
            raise SimulatedShutdown

    with mock.patch.object(DataFrameWriter, "insertInto", insert_and_stop):
        yield


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted all its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This task is lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)


def drop_cached_blocks(spark: SparkSession) -> None:
    """Simulate executor loss by removing all cached blocks without unpersisting their RDDs."""
    java_context = spark.sparkContext._jsc
    for rdd_id in java_context.getPersistentRDDs():
        java_context.sc().env().blockManager().master().removeRdd(rdd_id, True)
