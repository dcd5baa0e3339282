"""Deduplicate place statistics that have accumulated extra rows from reruns and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casechatter.plans.places import (
    to_versioned_rows,
    current_versions,
    has_coordinates,
)
from casechatter.sources.dataset import resolve_source
from casechatter.storage.lake import Lake
from casechatter.storage.tables import CURRENT_PLACES, UNLOCATED_ROWS


def upsert_places(lake: Lake, batch_id: str, batch: str | DataFrame) -> None:
    """Upsert a batch into ``current_places``, which has one row per place and report date.

    Only the dates in the batch are rewritten. Rows without coordinates cannot be assigned to a place and
    are written to ``unlocated_rows``. Batches may arrive out of order, and replaying a ``batch_id`` is idempotent.
    """
    versions_df = to_versioned_rows(resolve_source(lake.spark, batch))
    lake.table(UNLOCATED_ROWS).overwrite_partitions(
        versions_df.filter(~has_coordinates()).withColumn("batch", F.lit(batch_id))
    )
    lake.table(CURRENT_PLACES).merge(
        batch_id, versions_df.filter(has_coordinates()), current_versions
    )
