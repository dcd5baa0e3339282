"""Salted join for data with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_SALT_BUCKETS = 1024


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup_df`` using an inner, left, semi or anti join.

    Unless size statistics let Spark broadcast ``lookup_df``, the rows of each key are distributed over up
    to 1,024 salt buckets by hashing ``spread_by``. Each lookup row is replicated only to the salts that its
    key uses, which costs an extra pass over the keys of ``df``.
    """
    broadcast_threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if (
        lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= broadcast_threshold
    ):
        return df.join(lookup_df, list(join_keys), how)
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(_NUM_SALT_BUCKETS))
    )
    replicated_df = lookup_df.join(
        salted_df.select(*join_keys, "salt").distinct(), list(join_keys)
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")
