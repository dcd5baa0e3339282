"""Helpers for running streaming queries that write to the lake.

These jobs accept arbitrarily late data, so a watermark cannot bound a state store. State is kept in
partitioned tables instead: each micro-batch is reduced to a delta, which is appended or merged into
the affected partitions. Spark replays an interrupted batch from its checkpoint, and ``Table`` writes
are idempotent per batch id, which gives exactly-once results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from casechatter.storage.lake import Lake, Table


def run_stream(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch of ``stream_df``, resuming from the checkpoint ``name``.

    With a trigger interval such as ``every="1 minute"``, return the running query. Otherwise process
    all available data and return the query once it has terminated.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.queryName(f"{lake.database}_{name}").trigger(
        **trigger
    )
    query = (
        writer.option("checkpointLocation", lake.checkpoint_of(name))
        .foreachBatch(process_batch)
        .start()
    )
    if not every:
        query.awaitTermination()
    return query


def merge_aggregates(
    table: Table,
    batch_id: int,
    df: DataFrame,
    key_columns: Sequence[str],
    aggregates: Sequence[Column],
) -> list:
    """Merge ``df`` into ``table``, grouping by ``key_columns``, and return the affected partition values.

    The ``aggregates`` are reapplied to their own results, so they must be re-aggregatable (e.g. sum, min, max).
    """
    return table.merge(
        batch_id,
        df,
        lambda partials_df: partials_df.groupBy(*key_columns).agg(*aggregates),
    )
