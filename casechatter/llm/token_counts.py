"""Exact token counts that are updated incrementally after edits, without re-encoding the whole document.

Each document has a segment tree. A leaf covers about 256 bytes of complete pre-tokens, and every node stores
the character and token counts of its subtree. An edit locates its leaves by character offset. Only those
leaves are re-encoded, plus the adjacent leaf if the edit touches a boundary, and their ancestors are updated.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casechatter.llm.batches import (
    offsets_to_parent_indices,
    get_string_buffers,
    make_text_udf,
)
from casechatter.llm.encoding import CachingEncoder, broadcast_tokenizer, worker_encoder

LEAF_BYTES = 256

_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
_TREE_ARROW_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)
_REVISION_SCHEMA = f"text string, tree {_TREE_SCHEMA}, reencoded_chars bigint"
_REVISION_ARROW_TYPE = pa.struct(
    {"text": pa.string(), "tree": _TREE_ARROW_TYPE, "reencoded_chars": pa.int64()}
)
_EMPTY_EDIT = {"start": 0, "end": 0, "replacement": ""}

type _Leaf = tuple[int, int]


@dataclass
class SegmentTree:
    """Array-backed segment tree: node 1 is the root, node ``n`` has children ``2n`` and ``2n + 1``. Leaves may be empty."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: list[_Leaf]) -> SegmentTree:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls([0] * 2 * width, [0] * 2 * width)
        tree.set_leaves(0, leaves)
        return tree

    @property
    def width(self) -> int:
        return len(self.chars) // 2

    def leaves(self) -> list[_Leaf]:
        return list(zip(self.chars[self.width :], self.tokens[self.width :]))

    def find(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing character ``position``, clamped to the text."""
        position = max(0, min(position, self.chars[1] - 1))
        node, start, width = 1, 0, self.width
        while node < width:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - width, start, start + self.chars[node]

    def set_leaves(self, first_leaf: int, leaves: list[_Leaf]) -> None:
        """Overwrite a contiguous range of leaves and recompute the sums of their ancestors."""
        for sums, values in zip((self.chars, self.tokens), zip(*leaves)):
            low = self.width + first_leaf
            high = self.width + first_leaf + len(values) - 1
            sums[low : high + 1] = values
            while low > 1:
                low, high = low // 2, high // 2
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]


@dataclass
class _EditRegion:
    """A contiguous range of leaves, its span in the original text, and its (start, end, replacement) edits."""

    first_leaf: int
    last_leaf: int
    start: int
    end: int
    edits: list[tuple[int, int, str]] = field(default_factory=list)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add each full text's ``token_tree`` and ``tokens`` count to ``docs``, replacing existing columns of those names.

    A null or empty text has 0 tokens. Rows are processed independently, so duplicates and null ids have no effect.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def build_trees(texts: pa.Array) -> pa.Array:
        leaves_by_text = _build_leaves(worker_encoder(tokenizer.value), texts)
        return pa.array(
            [vars(SegmentTree.over(leaves)) for leaves in leaves_by_text],
            _TREE_ARROW_TYPE,
        )

    return _with_token_count(
        docs.withColumn(
            "token_tree",
            make_text_udf(docs.sparkSession, build_trees, _TREE_SCHEMA)(text_col),
        )
    )


def apply_edits(
    counted_docs: DataFrame,
    tokenizer_file: str,
    edits_col: str = "edits",
    text_col: str = "text",
) -> DataFrame:
    """Apply each row's edits to the output of ``count_tokens`` or of this function, then drop ``edits_col``.

    ``edits_col`` is an array of structs with fields ``start``, ``end`` and ``replacement``. Offsets are
    zero-based code points into the row's current text, end exclusive. The text, ``token_tree`` and ``tokens``
    are updated, and ``reencoded_chars`` is set to the number of characters re-encoded. No shuffle is needed.

    Out-of-range offsets are clamped to the text. Edits are applied in range order, with ties in input order.
    An edit that overlaps an earlier one starts at the end of that edit. A null end is an insertion and a null
    replacement is a deletion; a null array, edit or start is a no-op. A null text is treated as empty, and a
    row with a null tree is encoded in full.
    """
    tokenizer = broadcast_tokenizer(counted_docs.sparkSession, tokenizer_file)

    def apply_batch_edits(
        texts: pa.Array, trees: pa.Array, edits: pa.Array
    ) -> pa.Array:
        texts, trees, edits = (
            texts.to_pylist(),
            _deserialize_trees(trees),
            [row_edits or [] for row_edits in edits.to_pylist()],
        )
        for row_index in (i for i, tree in enumerate(trees) if tree is None):
            trees[row_index] = SegmentTree.over([(len(texts[row_index]), 0)])
            edits[row_index].append(_EMPTY_EDIT)
        regions_by_row = list(map(_find_edit_regions, texts, trees, edits))
        edited_spans = [
            _apply_text_edits(text, r.start, r.end, r.edits)
            for text, regions in zip(texts, regions_by_row)
            for r in regions
        ]
        new_leaves = iter(
            _build_leaves(
                worker_encoder(tokenizer.value), pa.array(edited_spans, pa.string())
            )
        )
        revisions = []
        for text, tree, regions in zip(texts, trees, regions_by_row):
            leaves_by_region = [next(new_leaves) for _ in regions]
            text = _apply_text_edits(
                text,
                0,
                len(text),
                [edit for region in regions for edit in region.edits],
            )
            revisions.append(
                (
                    text,
                    vars(_update_tree(tree, regions, leaves_by_region)),
                    sum(n for leaves in leaves_by_region for n, _ in leaves),
                )
            )
        return pa.array(revisions, _REVISION_ARROW_TYPE)

    revision = make_text_udf(
        counted_docs.sparkSession, apply_batch_edits, _REVISION_SCHEMA
    )(text_col, "token_tree", edits_col)
    column_to_field = {
        text_col: "text",
        "token_tree": "tree",
        "reencoded_chars": "reencoded_chars",
    }
    edited_docs = counted_docs.withColumn(edits_col, revision)
    edited_docs = edited_docs.withColumns(
        {column: F.col(edits_col)[name] for column, name in column_to_field.items()}
    )
    return _with_token_count(edited_docs.drop(edits_col))


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn("tokens", F.col("token_tree.tokens")[1].cast("bigint"))


def _deserialize_trees(column: pa.StructArray) -> list[SegmentTree | None]:
    rows = zip(*(sums.to_numpy(zero_copy_only=False) for sums in column.flatten()))
    return [
        None if chars is None else SegmentTree(chars.tolist(), tokens.tolist())
        for chars, tokens in rows
    ]


def _build_leaves(encoder: CachingEncoder, texts: pa.Array) -> list[list[_Leaf]]:
    """Return each text's leaves: the character and token counts of the segments starting in each ``LEAF_BYTES`` chunk."""
    segments = encoder.encode(texts)
    _, byte_offsets = get_string_buffers(segments.strings)
    first_segment = segments.offsets[offsets_to_parent_indices(segments.offsets)]
    chunk_indices = (byte_offsets[:-1] - byte_offsets[first_segment]) // LEAF_BYTES
    leaf_starts = np.flatnonzero(
        (np.diff(chunk_indices, prepend=-1) != 0)
        | (np.arange(len(chunk_indices)) == first_segment)
    )
    char_counts = np.add.reduceat(
        pc.utf8_length(segments.strings).to_numpy(), leaf_starts
    )
    token_counts = np.add.reduceat(segments.ids.value_lengths().to_numpy(), leaf_starts)
    leaves = list(zip(char_counts.tolist(), token_counts.tolist()))
    return [
        leaves[start:end]
        for start, end in pairwise(
            np.searchsorted(leaf_starts, segments.offsets).tolist()
        )
    ]


def _find_edit_regions(
    text: str, tree: SegmentTree, edits: list[dict | None]
) -> list[_EditRegion]:
    """Return the leaf ranges that must be re-encoded.

    A pre-token boundary depends on the character on either side of it, so each range extends one
    character beyond its edits.
    """
    if tree.chars[1] != len(text):
        raise ValueError("A token tree does not belong to its row's text")
    valid_edits = (edit for edit in edits if edit and edit["start"] is not None)
    normalized_edits = [
        (edit["start"], max(edit["start"], edit["end"] or 0), edit["replacement"] or "")
        for edit in valid_edits
    ]
    regions, cursor = [], 0
    for start, end, replacement in sorted(normalized_edits, key=lambda edit: edit[:2]):
        start, cursor = (
            min(max(position, cursor), len(text)) for position in (start, end)
        )
        first_leaf, region_start, _ = tree.find(start - 1)
        last_leaf, _, region_end = tree.find(cursor)
        if not regions or regions[-1].last_leaf < first_leaf:
            regions.append(_EditRegion(first_leaf, last_leaf, region_start, region_end))
        regions[-1].last_leaf, regions[-1].end = last_leaf, region_end
        regions[-1].edits.append((start, cursor, replacement))
    return regions


def _apply_text_edits(
    text: str, start: int, end: int, edits: list[tuple[int, int, str]]
) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])


def _update_tree(
    tree: SegmentTree, regions: list[_EditRegion], new_leaves: list[list[_Leaf]]
) -> SegmentTree:
    """Update each region's leaves in place, or rebuild the tree if any region has over twice as many leaves as slots."""
    slot_counts = [region.last_leaf - region.first_leaf + 1 for region in regions]
    if any(
        len(leaves) > 2 * num_slots
        for leaves, num_slots in zip(new_leaves, slot_counts)
    ):
        all_leaves = tree.leaves()
        for region, leaves in zip(reversed(regions), reversed(new_leaves)):
            all_leaves[region.first_leaf : region.last_leaf + 1] = leaves
        return SegmentTree.over([leaf for leaf in all_leaves if leaf[0]])
    for region, leaves, num_slots in zip(regions, new_leaves, slot_counts):
        leaf_groups = (
            leaves[i * len(leaves) // num_slots : (i + 1) * len(leaves) // num_slots]
            for i in range(num_slots)
        )
        tree.set_leaves(
            region.first_leaf,
            [
                (sum(c for c, _ in group), sum(t for _, t in group))
                for group in leaf_groups
            ],
        )
    return tree
