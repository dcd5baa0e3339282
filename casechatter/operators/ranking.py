"""Top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank as ``rank_no``.

    Spark applies the limit both before and after the shuffle, so even the largest group shuffles
    at most ``k`` rows per task. ``order_by`` should break all ties.
    """
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)


def collect_in_rank_order(value: Column | str, keep: Column | None = None) -> Column:
    """Aggregate ``value`` from ``top_k`` output into an array ordered by rank, optionally filtered by ``keep``."""
    entry = F.struct(
        "rank_no", (F.col(value) if isinstance(value, str) else value).alias("value")
    )
    return F.sort_array(
        F.collect_list(entry if keep is None else F.when(keep, entry))
    ).getField("value")
