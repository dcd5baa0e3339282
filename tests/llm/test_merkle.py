import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from casechatter.llm.merkle import (
    fingerprint_documents,
    dice_similarity,
    locate_edits,
    build_merkle_tree,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    table,
    add_colliding_columns,
)


def reference_root_hash(text: str | None) -> str:
    def digest(*parts: str) -> str:
        return sha256("".join(parts).encode()).hexdigest()

    sections = [[]]
    for line in (text or "").split("\n"):
        sentences = [
            sentence
            for sentence in re.findall(r"[^.!?。]*[.!?。]* *", line)
            if sentence
        ]
        assert "".join(sentences) == line
        sections[-1].append(digest(*map(digest, sentences)))
        if not line or sections[-1][-1][0] in "01":
            sections.append([])
    return digest(*(digest(*section) for section in sections if section))


def build_tree_pairs(spark, rows: list[tuple]):
    texts_df = table(spark, rows, "doc_id bigint, old string, new string")
    return texts_df.select(
        "doc_id",
        build_merkle_tree("old").alias("old"),
        build_merkle_tree("new").alias("new"),
    )


def test_root_hashes_match_reference_and_are_unique_per_text(spark):
    similar_texts = [
        "a. b",
        "a.  b",
        "a. b\n",
        "\na. b",
        "a.\nb",
        "a. b\r",
        "A. b",
        "...",
        "\n",
        "\n\n",
    ]
    rows = make_edge_case_rows() + list(enumerate(similar_texts))
    trees_df = fingerprint_documents(add_colliding_columns(table(spark, rows)))
    roots = trees_df.select("doc_id", "tree.root").collect()
    assert roots == [(doc_id, reference_root_hash(text)) for doc_id, text in rows]
    assert len({root for _, root in roots}) == len({text or "" for _, text in rows})
    assert fingerprint_documents(table(spark, [])).collect() == []


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark):
    trees_df = fingerprint_documents(
        spark.range(3).select(F.col("id").alias("doc_id"), F.hex("id").alias("text"))
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        trees_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_dice_similarity_is_fraction_of_shared_leaves(spark):
    rows = [
        (0, "a. b. c. ", "a. b. c. "),
        (1, "a. b. c. ", "a. b. x. "),
        (2, "a\nb", "b\na"),
    ]
    rows += [(3, "a", "b"), (4, None, "")]
    similarities = (
        build_tree_pairs(spark, [*rows, (5, "", "a")])
        .select(dice_similarity(F.col("old"), F.col("new")))
        .collect()
    )
    assert [row[0] for row in similarities] == pytest.approx([1, 2 / 4, 2 / 3, 0, 1, 0])


def test_locate_edits_reports_changed_paragraphs_and_sentences(spark):
    lines = generate_text(0, 40 * 300).split("\n")
    text = "\n".join(lines)
    sentences = lines[200].split(". ")
    edited_line = ". ".join([*sentences[:2], "other words", *sentences[3:]])
    rows = [
        (1, text, text),
        (2, text, "\n".join(["A new start", *lines[:200], edited_line, *lines[201:]])),
        (3, text, "\n".join([*lines[100:], *lines[:100]])),
        (4, "a\nb", "a\nb\nb"),
        (4, "a\nb", "a\nb\nb"),
        (None, None, "x. y"),
    ]
    edits_df = locate_edits(
        add_colliding_columns(build_tree_pairs(spark, rows)), "old", "new"
    )
    assert edits_df.drop("section").orderBy(
        "doc_id", "side", "paragraph"
    ).collect() == [
        (None, "new", 0, [0, 1]),
        (None, "old", 0, []),
        (2, "new", 0, [0]),
        (2, "new", 201, [2]),
        (2, "old", 200, [2]),
        (4, "new", 2, [0]),
    ]


def test_insertion_changes_at_most_two_sections(spark):
    text = generate_text(0, 40 * 300)
    old_hashes, new_hashes = (
        build_tree_pairs(spark, [(1, text, "More\n" + text)])
        .select("old.sections.hash", "new.sections.hash")
        .first()
    )
    assert len(old_hashes) > 20 and len(set(new_hashes) - set(old_hashes)) <= 2
