"""Exact search for 64-bit fingerprints within Hamming distance ``r``, using pivot-based filtering.

A *pivot* is a fixed reference fingerprint. By the triangle inequality, two fingerprints whose distances to
any pivot differ by more than ``r`` cannot be within ``r`` of each other. Candidate pairs are therefore pruned by
the maximum difference between their pivot distances, and only the remaining pairs are compared bit by bit.

Pivot distances also serve as blocking keys. For this, pivots are grouped into ``r + 1`` *families*, and the
pivots of a family differ from each other only in that family's disjoint subset of the bits. Two fingerprints within
``r`` agree on at least one subset, so their distances to that family's pivots differ by a constant. A family's
distances, minus the first one, thus identify a *cell* (bucket) that contains both. A cell that is oversized,
because of corpus size or a cluster of near duplicates, is split recursively with a new set of families.
Only cell ids and fingerprints are shuffled; each task computes its pivot distance table before comparing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched, count
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casechatter.llm.batches import ship_library
from casechatter.llm.joins import lookup
from casechatter.storage.scratch import materialize

TABLE_PIVOTS = 32
PIVOTS_PER_FAMILY = 12
MAX_CELL_ROWS = 2048

# Above this distance, each family has too few bits for splitting a cell to be effective.
_MAX_SUPPORTED_DISTANCE = 7
_STEPS_BETWEEN_MERGES = 16


def generate_pivot_families(max_distance: int, seed: int) -> list[list[int]]:
    """Generate ``max_distance + 1`` families of random pivots as signed 64-bit integers."""
    rng = Random(seed)
    bits = rng.sample(range(64), 64)
    families = []
    for index in range(max_distance + 1):
        family_mask, base = sum(
            1 << bit for bit in bits[index :: max_distance + 1]
        ), rng.getrandbits(64)
        pivots = [
            base ^ (rng.getrandbits(64) & family_mask) for _ in range(PIVOTS_PER_FAMILY)
        ]
        families.append(np.array(pivots, np.uint64).view(np.int64).tolist())
    return families


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Return ``src``, ``dst`` edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have a unique, non-null ``fingerprint`` column. Each connected component within a cell
    is reduced to a star graph, so the edge count scales with the number of fingerprints rather than pairs.
    Cells with more than ``max_cell_rows`` rows are split before processing, and no rows are dropped.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must lie between 0 and {_MAX_SUPPORTED_DISTANCE}"
        )
    final_dfs = []
    rows_to_split = fingerprints.select("fingerprint", F.lit(0).alias("cell"))
    for depth in count():
        assigned = _assign_cells(
            rows_to_split, generate_pivot_families(max_distance, seed=depth)
        )
        oversized_cells = materialize(
            assigned.groupBy("cell").count().filter(F.col("count") > max_cell_rows)
        )
        if oversized_cells.isEmpty():
            final_dfs.append(assigned)
            break
        flagged = lookup(
            assigned, oversized_cells, ["cell"], "left", spread_by="fingerprint"
        )
        final_dfs.append(flagged.filter(F.col("count").isNull()).drop("count"))
        rows_to_split = materialize(
            flagged.filter(F.col("count").isNotNull()).select("fingerprint", "cell")
        )

    def build_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _build_star_edges(batch, max_distance)
            for batch in _rebatch_by_cell(batches)
        )

    ship_library(fingerprints.sparkSession)
    pivots = np.frombuffer(Random("table").randbytes(8 * TABLE_PIVOTS), "<i8").tolist()
    df = (
        reduce(DataFrame.unionByName, final_dfs)
        .repartition("cell")
        .withColumn("distances", _pivot_distances(pivots))
    )
    return df.sortWithinPartitions("cell", F.col("distances")[0]).mapInArrow(
        build_partition_edges, "src bigint, dst bigint"
    )


def _pivot_distances(pivots: list[int]) -> Column:
    """Return an array of the Hamming distances from ``fingerprint`` to each pivot."""
    return F.expr(
        "array("
        + ", ".join(f"tinyint(bit_count(fingerprint ^ {pivot}L))" for pivot in pivots)
        + ")"
    )


def _assign_cells(df: DataFrame, families: list[list[int]]) -> DataFrame:
    """Explode each ``fingerprint`` into one row per family, assigned to a child of its current ``cell``."""
    cells = []
    for start in range(0, len(families) * PIVOTS_PER_FAMILY, PIVOTS_PER_FAMILY):
        deltas_sql = ", ".join(
            f"distances[{start + n}] - distances[{start}]"
            for n in range(1, PIVOTS_PER_FAMILY)
        )
        cells.append(F.expr(f"xxhash64(cell, {start}, {deltas_sql})"))
    with_distances = df.withColumn(
        "distances",
        _pivot_distances([pivot for family in families for pivot in family]),
    )
    return with_distances.select(
        F.explode(F.array(*cells)).alias("cell"), "fingerprint"
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by cell so that no cell spans two batches."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        cells = rows["cell"].to_numpy()
        last_cell_start = np.searchsorted(cells, cells[-1])
        if last_cell_start:
            yield rows[:last_cell_start]
        carryover = [rows[last_cell_start:]]
    yield from carryover


def _build_star_edges(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Build star edges by comparing each row with those 1, 2, 3, ... positions later, vectorized across cells.

    Each cell is sorted by its first pivot distance, which bounds the window of candidates for a row.
    A row stops early once every row in its window is already in the same component.
    """
    cells = batch["cell"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    first_dist, *other_dists = np.ascontiguousarray(
        batch["distances"].flatten().to_numpy().reshape(len(batch), -1).T
    )
    sort_key = 128 * np.cumsum(np.diff(cells, prepend=cells[0]) != 0) + first_dist
    window_end = np.searchsorted(sort_key, sort_key + max_distance, side="right") - 1

    roots = np.arange(len(batch))
    active = np.arange(len(batch))
    for offsets in batched(count(1), _STEPS_BETWEEN_MERGES):
        root_changes = np.cumsum(np.diff(roots, prepend=0) != 0)
        active = active[window_end[active] >= active + offsets[0]]
        active = active[root_changes[window_end[active]] > root_changes[active]]
        if not len(active):
            break
        left = np.repeat(active, len(offsets))
        right = np.add.outer(active, offsets).ravel()
        is_candidate = (right <= window_end[left]) & (
            roots[left] != roots.take(right, mode="clip")
        )
        left, right = _filter_candidate_pairs(
            left[is_candidate], right[is_candidate], other_dists, max_distance
        )
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        roots = _merge_components(roots, np.stack([left[is_match], right[is_match]]))
    is_child = roots != np.arange(len(batch))
    return pa.record_batch(
        {"src": fingerprints[roots[is_child]], "dst": fingerprints[is_child]}
    )


def _filter_candidate_pairs(
    left: np.ndarray,
    right: np.ndarray,
    pivot_distances: list[np.ndarray],
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the row pairs whose distances to every pivot differ by at most ``max_distance``."""
    for distances in pivot_distances:
        in_range = np.flatnonzero(
            np.abs(distances[left] - distances[right]) <= max_distance
        )
        left, right = left[in_range], right[in_range]
    return left, right


def _merge_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge components along ``edges`` (union-find) and return each row's root, the lowest index in its component."""
    while True:
        low, high = np.sort(roots[edges], axis=0)
        if (low == high).all():
            return roots
        np.minimum.at(roots, high, low)
        while (roots[roots] != roots).any():
            roots = roots[roots]
