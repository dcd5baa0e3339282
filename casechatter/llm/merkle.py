"""Merkle trees of texts in pure Spark SQL: equal roots mean equal texts, and differing subtrees locate edits.

The root hashes the sections, each section its paragraphs and each paragraph its sentences. A paragraph is one
line. A section ends at a blank line or at a paragraph whose hash starts with 0 or 1 (one in eight on average).
Because these boundaries are content-defined, an insertion does not affect other sections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casechatter.llm.expressions import let

# Every character of a paragraph belongs to exactly one match.
_SENTENCE_PATTERN = r"[^.!?。]++[.!?。]*+ *+|[.!?。]++ *+"


def build_merkle_tree(text: str | Column) -> Column:
    """Build a struct with the ``root`` hash and ``sections`` of the full text, in linear time.

    Each section has a ``hash``, the index of its ``first_paragraph`` and its ``paragraphs``. Each paragraph
    has a ``hash`` and the hashes of its ``sentences``. Hashes are hex-encoded SHA-256. A null text is treated
    as empty, giving one section with one paragraph and no sentences.
    """
    paragraphs = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"), _build_paragraph_node
    )
    return let(
        let(paragraphs, _build_section_nodes),
        lambda sections: F.struct(
            _parent_hash(sections["hash"]).alias("root"), sections.alias("sections")
        ),
    )


def fingerprint_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the id and Merkle ``tree`` of each row, without a shuffle. Duplicate rows and null ids are kept."""
    return docs.select(id_col, build_merkle_tree(text_col).alias("tree"))


def dice_similarity(tree: Column, other: Column) -> Column:
    """Return the Dice coefficient over distinct leaves and roots: 1 only for equal texts, 0 if no leaf is shared."""

    def hash_set(node: Column) -> Column:
        return F.array_union(
            F.array(node["root"]),
            F.flatten(F.flatten(node["sections"]["paragraphs"])["sentences"]),
        )

    def dice(sets: Column) -> Column:
        return (
            2
            * F.size(F.array_intersect(sets[0], sets[1]))
            / (F.size(sets[0]) + F.size(sets[1]))
        )

    return F.when(tree["root"] == other["root"], 1.0).otherwise(
        let(F.array(hash_set(tree), hash_set(other)), dice)
    )


def locate_edits(
    pairs: DataFrame, old_col: str, new_col: str, id_col: str = "doc_id"
) -> DataFrame:
    """Diff the two trees in each row top-down and return the paragraphs that changed.

    Returns the id, the ``side`` (``old`` or ``new``), the ``section`` and ``paragraph`` indices in that side's
    text, and the indices of the paragraph's ``sentences`` missing from the other side's changed paragraphs.
    All indices are zero-based. Only subtrees with no match on the other side are expanded, so equal texts and
    paragraphs that only moved produce no rows. Null trees also produce none, and duplicate rows are reported once.
    """
    old, new = F.col(old_col), F.col(new_col)
    pair_key = F.struct(
        F.col(id_col).alias("id"), F.xxhash64(old["root"], new["root"]).alias("roots")
    ).alias("pair")
    stacked = F.stack(
        F.lit(2), F.lit("old"), old["sections"], F.lit("new"), new["sections"]
    ).alias("side", "sections")
    sides = pairs.filter(old["root"] != new["root"]).select(pair_key, stacked)

    sections = sides.select(
        "pair", "side", F.posexplode("sections").alias("section", "node")
    )
    sections = _flag_changed_nodes(sections, F.col("node.hash"), "section").filter(
        "changed"
    )
    paragraphs = sections.select(
        "*", F.posexplode("node.paragraphs").alias("place", "child")
    ).select(
        "pair",
        "side",
        "section",
        (F.col("node.first_paragraph") + F.col("place")).alias("paragraph"),
        "child",
    )
    paragraphs = _flag_changed_nodes(
        paragraphs, F.col("child.hash"), "paragraph"
    ).filter("changed")
    key_cols = ["pair", "side", "section", "paragraph"]
    sentences = paragraphs.select(
        *key_cols, F.posexplode_outer("child.sentences").alias("sentence", "leaf")
    )
    sentences = _flag_changed_nodes(sentences, F.col("leaf"), "paragraph", "sentence")
    changed = F.array_sort(
        F.collect_set(F.when(F.col("changed"), F.col("sentence")))
    ).alias("sentences")
    return (
        sentences.groupBy(*key_cols)
        .agg(changed)
        .select(F.col("pair.id").alias(id_col), *key_cols[1:], "sentences")
    )


def _parent_hash(child_hashes: Column) -> Column:
    return F.sha2(F.array_join(child_hashes, ""), 256)


def _build_paragraph_node(line: Column) -> Column:
    leaves = F.transform(
        F.regexp_extract_all(line, F.lit(_SENTENCE_PATTERN), 0),
        lambda sentence: F.sha2(sentence, 256),
    )
    return let(
        leaves,
        lambda hashes: F.struct(
            _parent_hash(hashes).alias("hash"), hashes.alias("sentences")
        ),
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def get_section_end(paragraph: Column, index: Column) -> Column:
        is_end = (
            (F.size(paragraph["sentences"]) == 0)
            | (paragraph["hash"] < "2")
            | (index == F.size(paragraphs) - 1)
        )
        return F.when(is_end, index + 1)

    def build_section(start: Column, end: Column) -> Column:
        return let(
            F.slice(paragraphs, start + 1, end - start),
            lambda nodes: F.struct(
                _parent_hash(nodes["hash"]).alias("hash"),
                start.alias("first_paragraph"),
                nodes.alias("paragraphs"),
            ),
        )

    return let(
        F.array_compact(F.transform(paragraphs, get_section_end)),
        lambda ends: F.transform(
            ends,
            lambda end, i: build_section(F.coalesce(F.get(ends, i - 1), F.lit(0)), end),
        ),
    )


def _flag_changed_nodes(
    nodes: DataFrame, node_hash: Column, *order_cols: str
) -> DataFrame:
    """Flag as ``changed`` the occurrences of a hash in excess of its count on the other side of the pair."""
    nodes = nodes.withColumn("hash", node_hash)
    hash_window = Window.partitionBy("pair", "hash")
    side_window = Window.partitionBy("pair", "hash", "side").orderBy(*order_cols)
    nodes = nodes.repartition("pair", "hash").withColumn(
        "occurrence", F.dense_rank().over(side_window)
    )
    old, new = (
        F.max(F.when(F.col("side") == side, F.col("occurrence")).otherwise(0))
        for side in ("old", "new")
    )
    return nodes.withColumn(
        "changed",
        F.col("occurrence") > F.least(old.over(hash_window), new.over(hash_window)),
    )
