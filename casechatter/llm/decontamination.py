"""Detect benchmark contamination in training texts using spaced seeds, which tolerate word substitutions.

A document and a benchmark item *overlap* where 13 consecutive words, ignoring case and punctuation,
match in all but at most 2 positions. A *seed* is the hash of the words that a mask selects at a given
position. The two sides are joined on their seeds, and each hit is verified against its surrounding words.

A common phrase gives many items the same seed, which would join them all to every document containing
the phrase. Both sides replace such a *hot* seed with extended seeds, whose masks each span a full overlap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casechatter.llm.batches import build_schema_with_id, map_text_batches
from casechatter.llm.joins import build_keyed_rows, lookup
from casechatter.llm.words import tokenize_normalized
from casechatter.storage.scratch import RollingCheckpoint, materialize

WINDOW_WORDS = 13
MAX_SUBSTITUTIONS = 2
# A 0 is a wildcard. For any two substitutions in a window, at least one mask fits in the window and avoids both.
SEED_MASKS = ("1111111", "1110010111", "11001110011")
MIN_ITEM_WORDS = 8
MAX_PASSAGES_PER_SEED = 256

# A seed's context covers every window that could contain the seed.
_LEFT_CONTEXT_WORDS = WINDOW_WORDS - min(map(len, SEED_MASKS))
_CONTEXT_WORDS = _LEFT_CONTEXT_WORDS + WINDOW_WORDS
# Padding values for context positions outside the text. They differ so that padding never matches.
_DOCUMENT_EDGE, _ITEM_EDGE = 0, 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PROBE_SHIFTS = (36, 18, 0)
_SEEDS_PER_BATCH = 50_000


@dataclass(frozen=True)
class _SeedBloomFilter:
    """A Bloom filter of at most 32 MB that prunes nearly all corpus seeds before the join."""

    blocks: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame) -> _SeedBloomFilter:
        blocks = np.zeros(1 << min((4 * seeds.count()).bit_length(), 22), np.int64)
        probes = (
            F.shiftright("seed", shift).bitwiseAND(64 * len(blocks) - 1)
            for shift in _PROBE_SHIFTS
        )
        bit_positions = seeds.select(F.explode(F.array(*probes)).alias("bit"))
        nonzero_blocks = (
            bit_positions.groupBy(F.shiftright("bit", 6))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
            .toArrow()
        )
        blocks[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
        return cls(blocks)

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be in the filter."""
        indices = np.arange(len(seeds))
        for shift in _PROBE_SHIFTS:
            bit_positions = (seeds >> shift) & (64 * len(self.blocks) - 1)
            matches = np.flatnonzero(
                (self.blocks[bit_positions >> 6] >> (bit_positions & 63)) & 1
            )
            indices, seeds = indices[matches], seeds[matches]
        return indices


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    max_passages_per_seed: int = MAX_PASSAGES_PER_SEED,
) -> DataFrame:
    """Return one row per overlapping pair of document id and ``item_id``. The masks yield no false negatives.

    ``start_word`` (zero-based) and ``end_word`` (exclusive) span the document words that match the item within
    overlaps, and ``agreeing_words`` is the highest match count in any window. Documents are scanned once and
    never shuffled; only the hits are, and only if the benchmark is too large to broadcast. A seed is hot if it
    occurs in more than ``max_passages_per_seed`` distinct passages, which affects performance but not results.

    Items of 8 to 10 words must match exactly; shorter or null items are not evidence of contamination and are
    ignored. Null and empty documents never overlap. Rows with the same id, including null, share a result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(
        F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text")
    ).distinct()
    broadcast = docs.sparkSession.sparkContext.broadcast
    with RollingCheckpoint() as checkpoint:
        item_seeds, hot_seed_filter = checkpoint.store(_build_item_seeds(items)), None
        passage_counts = (
            item_seeds.select("seed", "item_context").distinct().groupBy("seed").count()
        )
        hot_seeds = passage_counts.filter(F.col("count") > max_passages_per_seed)
        if not hot_seeds.isEmpty():
            hot_seed_filter = broadcast(_SeedBloomFilter.of(hot_seeds))
            item_seeds = checkpoint.store(_build_item_seeds(items, hot_seed_filter))
        candidates = _extract_seeds(
            texts,
            _DOCUMENT_EDGE,
            hot_seed_filter,
            wanted=broadcast(_SeedBloomFilter.of(item_seeds)),
        )
        hits = lookup(
            materialize(candidates.drop("words")), item_seeds, ["seed"], spread_by="id"
        )
    overlaps = _verify_hits(hits).groupBy(F.col("id").alias(id_col), "item_id")
    return overlaps.agg(
        F.min("start_word").alias("start_word"),
        F.max("end_word").alias("end_word"),
        F.max("agreeing_words").alias("agreeing_words"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_text_col: str = "text",
) -> DataFrame:
    """Drop rows whose own text overlaps a benchmark item, preserving all columns. Ids may be null or duplicated."""
    keyed_df = build_keyed_rows(docs, id_col, text_col)
    # Use a constant item id so that the seeds of passages shared between items are deduplicated.
    passages = benchmark.select(
        F.lit(0).alias("item_id"), F.col(item_text_col).alias("text")
    )
    return lookup(
        keyed_df,
        find_overlaps(keyed_df, passages, "key").select("key"),
        ["key"],
        "anti",
    ).select("row.*")


def _build_item_seeds(
    items: DataFrame, hot_seed_filter: Broadcast[_SeedBloomFilter] | None = None
) -> DataFrame:
    """Return each ``seed`` whose ``item_context`` has at least the ``needed`` words for an overlap with ``item_id``."""
    seeds = _extract_seeds(items, _ITEM_EDGE, hot_seed_filter).filter(
        F.col("words") >= MIN_ITEM_WORDS
    )
    min_matches = F.least("words", F.lit(WINDOW_WORDS - MAX_SUBSTITUTIONS)).alias(
        "needed"
    )
    seeds = seeds.select(
        "seed",
        F.col("id").alias("item_id"),
        F.col("context").alias("item_context"),
        min_matches,
    )
    return seeds.filter(
        F.size(F.array_remove("item_context", _ITEM_EDGE)) >= F.col("needed")
    ).distinct()


def _extract_seeds(
    texts: DataFrame,
    pad_value: int,
    hot_seed_filter: Broadcast[_SeedBloomFilter] | None,
    wanted: Broadcast[_SeedBloomFilter] | None = None,
) -> DataFrame:
    """Return each ``seed`` with its word ``position``, its ``context`` word hashes and its text's length in ``words``.

    An extended seed's context contains only the words its mask selects, so it is identical across passages.
    """

    def hash_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = tokenize_normalized(batch["text"])
            # Concatenate the texts with one window of padding around each, so that no window spans two texts.
            padded_positions = np.arange(len(words.codes)) + WINDOW_WORDS * (
                words.text_numbers + 1
            )
            padded_hashes = np.full(
                len(words.codes) + WINDOW_WORDS * (len(batch) + 1), pad_value, np.uint64
            )
            word_indices = np.full(len(padded_hashes), -1)
            padded_hashes[padded_positions], word_indices[padded_positions] = (
                words.hashes(),
                np.arange(len(padded_positions)),
            )
            contexts = sliding_window_view(
                padded_hashes.astype(np.int32), _CONTEXT_WORDS
            )
            for mask, starts, seeds in _iter_seeds_by_mask(
                sliding_window_view(padded_hashes, WINDOW_WORDS),
                hot_seed_filter and hot_seed_filter.value,
            ):
                seed_indices = (
                    wanted.value.passing(seeds) if wanted else np.arange(len(seeds))
                )
                seed_indices = seed_indices[
                    (word_indices[starts[seed_indices]] >= 0)
                    & (word_indices[starts[seed_indices] + len(mask) - 1] >= 0)
                ]
                for chunk_offset in range(0, len(seed_indices), _SEEDS_PER_BATCH):
                    chunk_indices = seed_indices[
                        chunk_offset : chunk_offset + _SEEDS_PER_BATCH
                    ]
                    seed_starts = starts[chunk_indices]
                    text_indices = words.text_numbers[word_indices[seed_starts]]
                    context = np.where(
                        _get_context_mask(mask),
                        contexts[seed_starts - _LEFT_CONTEXT_WORDS],
                        pad_value,
                    ).ravel()
                    yield pa.record_batch(
                        {
                            "id": batch["id"].take(text_indices),
                            "seed": seeds[chunk_indices],
                            "position": word_indices[seed_starts]
                            - words.offsets[text_indices],
                            "context": pa.ListArray.from_arrays(
                                np.arange(len(seed_starts) + 1) * _CONTEXT_WORDS,
                                context,
                            ),
                            "words": words.counts[text_indices],
                        }
                    )

    schema = build_schema_with_id(
        texts, "seed bigint, position bigint, context array<int>, words bigint"
    )
    return map_text_batches(texts, hash_seeds, schema)


def _iter_seeds_by_mask(
    windows: np.ndarray, hot_seed_filter: _SeedBloomFilter | None
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield ``(mask, starts, seeds)`` for each mask. False positives in ``hot_seed_filter`` affect both join sides equally."""
    starts = np.arange(len(windows))
    for mask in SEED_MASKS:
        seeds = _hash_masked_windows(windows, mask)
        if hot_seed_filter is None:
            yield mask, starts, seeds
            continue
        hot_indices = hot_seed_filter.passing(seeds)
        yield mask, np.delete(starts, hot_indices), np.delete(seeds, hot_indices)
        for extended_mask, shift in _build_extended_masks()[mask]:
            yield extended_mask, hot_indices - shift, _hash_masked_windows(
                windows[hot_indices - shift], extended_mask
            )


@cache
def _build_extended_masks() -> dict[str, list[tuple[str, int]]]:
    """Group every match pattern that forms an overlap by the first seed mask that fits in it, with that mask's offset."""
    patterns = {
        f"{bits:b}".rstrip("0")
        for bits in range(2**WINDOW_WORDS)
        if bits.bit_count() >= WINDOW_WORDS - MAX_SUBSTITUTIONS
    }
    short_item_patterns = {
        "1" * num_words for num_words in range(MIN_ITEM_WORDS, WINDOW_WORDS)
    }
    extended_masks = {mask: [] for mask in SEED_MASKS}
    for pattern in sorted(patterns | short_item_patterns):
        matches = (
            (mask, re.search(mask.replace("0", "."), pattern)) for mask in SEED_MASKS
        )
        mask, shift = next((mask, match.start()) for mask, match in matches if match)
        extended_masks[mask].append((pattern, shift))
    return extended_masks


def _get_context_mask(mask: str) -> list[bool]:
    return [
        mask in SEED_MASKS or bit == "1"
        for bit in ("0" * _LEFT_CONTEXT_WORDS + mask).ljust(_CONTEXT_WORDS, "0")
    ]


def _hash_masked_windows(windows: np.ndarray, mask: str) -> np.ndarray:
    """Return one hash per window, combining the mask with the word hashes it selects."""
    hashes = np.full(len(windows), int(mask, 2), np.uint64)
    for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
        hashes *= _HASH_MULTIPLIER
        hashes += windows[:, offset]
    return hashes.view(np.int64)


def _verify_hits(hits: DataFrame) -> DataFrame:
    """Return the hits that are part of an overlap. Bit ``n`` of ``agreement`` is set if the contexts match at word ``n``."""
    agreement = F.expr(
        " | ".join(
            f"if(context[{n}] = item_context[{n}], {1 << n}, 0)"
            for n in range(_CONTEXT_WORDS)
        )
    )
    windows = [
        F.col("agreement").bitwiseAND(((1 << WINDOW_WORDS) - 1) << start)
        for start in range(_LEFT_CONTEXT_WORDS + 1)
    ]
    overlap_windows = (
        F.when(F.bit_count(window) >= F.col("needed"), window).otherwise(0)
        for window in windows
    )
    # Wrapping the context comparison in explode() stops the optimiser from inlining it at every reference.
    agreement_df = hits.select(
        "id",
        "item_id",
        "position",
        "needed",
        F.explode(F.array(agreement)).alias("agreement"),
    )
    covered = F.col("covered")
    context_start = F.col("position") - _LEFT_CONTEXT_WORDS
    return (
        agreement_df.withColumn(
            "covered",
            reduce(lambda left, right: left.bitwiseOR(right), overlap_windows),
        )
        .filter(covered != 0)
        .select(
            "id",
            "item_id",
            (context_start + F.bit_count(covered.bitwiseAND(-covered) - 1)).alias(
                "start_word"
            ),
            (context_start + F.length(F.bin(covered))).alias("end_word"),
            F.greatest(*map(F.bit_count, windows)).alias("agreeing_words"),
        )
    )
