"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints a small Hamming distance apart."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from casechatter.llm.batches import (
    offsets_to_parent_indices,
    get_string_buffers,
    make_text_udf,
)
from casechatter.llm.joins import build_keyed_rows, lookup
from casechatter.llm.pivots import link_fingerprints
from casechatter.llm.words import split_on_whitespace
from casechatter.operators.graph import connected_components
from casechatter.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def compute_simhash_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and the 64-bit SimHash ``fingerprint`` of its full text, as a bigint.

    Text is split on ASCII whitespace and only A-Z is lowercased. A bit is set if it is set in the XXH64 hash
    of more than half of the shingles, duplicates included, so a tie gives 0. A text shorter than one shingle
    is treated as a single shingle. A null text or a text with no words has fingerprint 0.
    """
    fingerprint_udf = make_text_udf(
        docs.sparkSession,
        partial(_compute_batch_fingerprints, shingle_words=shingle_words),
        "bigint",
    )
    return docs.select(id_col, fingerprint_udf(text_col).alias("fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. Fingerprints are
    deduplicated before the search, so any number of exact copies adds only one row to it. Texts with no
    words form a regular group. Duplicate rows and null ids are preserved; ``component_id`` is null only if
    every id in the group is null.
    """
    fingerprints = materialize(
        compute_simhash_fingerprints(docs, shingle_words, id_col, text_col).toDF(
            "id", "fingerprint"
        )
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("first_id"), F.count("*").alias("rows")
        )
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    members = distinct_fingerprints.join(
        components.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left"
    )
    members = members.filter((F.col("rows") > 1) | F.col("component").isNotNull())
    group_key = F.coalesce("component", "fingerprint").alias("group")
    members = materialize(members.select("fingerprint", "first_id", group_key))
    canonical_ids = members.groupBy("group").agg(F.min("first_id").alias("leader"))
    canonical_by_fingerprint = lookup(
        members, canonical_ids, ["group"], spread_by="fingerprint"
    ).select("fingerprint", "leader")
    return lookup(
        fingerprints, canonical_by_fingerprint, ["fingerprint"], "left", spread_by="id"
    ).select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.coalesce("leader", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by ``find_near_duplicate_groups``.

    The row with the minimum id is kept. Null ids sort last, and duplicate rows are reduced to one.
    """
    keyed_rows = build_keyed_rows(docs, id_col, text_col)
    groups = find_near_duplicate_groups(keyed_rows, shingle_words, max_distance, "key")
    is_canonical = F.first(F.col("key") == F.col("component_id")).alias("is_leader")
    duplicate_keys = (
        groups.groupBy("key")
        .agg(is_canonical, F.count("*").alias("rows"))
        .filter("rows > 1 OR NOT is_leader")
    )
    duplicate_keys = materialize(duplicate_keys.drop("rows"))
    deduplicated = lookup(keyed_rows.drop("text"), duplicate_keys, ["key"], "anti")
    duplicate_canonical_keys = duplicate_keys.filter("is_leader")
    if not duplicate_canonical_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            lookup(
                keyed_rows.drop("text"), duplicate_canonical_keys, ["key"], "semi"
            ).dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _compute_batch_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, offsets = split_on_whitespace(pc.ascii_lower(texts))
    data, word_starts = get_string_buffers(pc.binary_join_element_wise(words, " ", ""))
    word_counts = np.diff(offsets)
    shingle_counts = np.where(
        word_counts >= shingle_words,
        word_counts - shingle_words + 1,
        np.minimum(word_counts, 1),
    )
    text_indices = offsets_to_parent_indices(offsets)
    first_word_indices = np.flatnonzero(
        np.arange(len(text_indices)) - offsets[text_indices]
        < shingle_counts[text_indices]
    )
    text_indices = text_indices[first_word_indices]
    starts = word_starts[first_word_indices]
    ends = (
        word_starts[
            np.minimum(first_word_indices + shingle_words, offsets[text_indices + 1])
        ]
        - 1
    )

    text_bytes = data.tobytes()
    digests = (
        xxh64_intdigest(text_bytes[start:end], _HASH_SEED)
        for start, end in zip(starts.data, ends.data)
    )
    hash_bytes = np.fromiter(digests, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)
    # Build one histogram per text and hash byte, so that eight bits are counted at once.
    histograms = (
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack([histogram @ _BYTE_TO_BITS for histogram in histograms])
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
