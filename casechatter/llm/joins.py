"""Helpers for joining computed results back to the rows of a corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casechatter.operators.joins import salted_join
from casechatter.storage.scratch import create_scratch_folder, write_and_scan

BROADCAST_THRESHOLD_KEY = "spark.casechatter.llm.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 24 << 20


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str | Column | None = None,
) -> DataFrame:
    """Join ``rows`` with ``table`` (inner, left, semi or anti), materializing ``table`` first to measure its size.

    A table within the ``BROADCAST_THRESHOLD_KEY`` limit (default 24 MB uncompressed) is broadcast to avoid
    shuffling texts. Otherwise, hot keys are salted by ``spread_by``; omit it if the join keys are unique in ``rows``.
    """
    spark, keys = rows.sparkSession, list(keys)
    threshold = int(
        spark.conf.get(BROADCAST_THRESHOLD_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    folder = create_scratch_folder(spark, "lookup")
    table = write_and_scan(table, folder)
    if folder.size() <= threshold and _estimate_uncompressed_bytes(table) <= threshold:
        return rows.join(F.broadcast(table), keys, how)
    return (
        rows.join(table, keys, how)
        if spread_by is None
        else salted_join(rows, table, keys, spread_by, how)
    )


def build_keyed_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return each document's join ``key``, its ``text`` and its original ``row`` as a struct.

    The key sorts by id, nulls last, and includes a hash of the text to distinguish rows with null or
    duplicate ids. Nesting the row prevents name collisions between ``docs`` and intermediate columns.
    """
    doc_id = F.col(id_col)
    key = F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text_col).alias("hash"),
    )
    return docs.select(
        key.alias("key"), F.col(text_col).alias("text"), F.struct("*").alias("row")
    )


def _estimate_uncompressed_bytes(table: DataFrame) -> int:
    """Return the size of the rows serialized as JSON, which approximates their size in a hash table."""
    return table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
