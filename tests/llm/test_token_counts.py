from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from casechatter.llm.encoding import resolve_tokenizer_path
from casechatter.llm.token_counts import LEAF_BYTES, apply_edits, count_tokens
from casechatter.storage.scratch import materialize
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    table,
    reference_token_ids,
    add_colliding_columns,
)

TOKENIZER = "byte_bpe_50k.json"
EDITS_FIELD = "edits array<struct<start: bigint, end: bigint, replacement: string>>"


def count_and_apply_edits(spark, rows: list[tuple]) -> list:
    path = resolve_tokenizer_path(TOKENIZER)
    return apply_edits(
        count_tokens(table(spark, rows, f"text string, {EDITS_FIELD}"), path), path
    ).collect()


def assert_token_counts_consistent(row, tokenizer_name: str = TOKENIZER) -> None:
    """Assert that the counts match the full text and each internal tree node is the sum of its children."""
    assert row.tokens == len(reference_token_ids(tokenizer_name, row.text))
    assert row.token_tree.chars[1] == len(row.text or "")
    for sums in row.token_tree:
        assert all(
            sums[node] == sums[2 * node] + sums[2 * node + 1]
            for node in range(1, len(sums) // 2)
        )


def test_counts_edge_case_rows_exactly_and_preserves_other_columns(spark):
    docs = add_colliding_columns(table(spark, make_edge_case_rows())).withColumn(
        "tokens", F.lit("stale")
    )
    counted_rows = count_tokens(docs, resolve_tokenizer_path(TOKENIZER)).collect()
    assert [(row.doc_id, row.text, row.tree) for row in counted_rows] == [
        (*row, "tree") for row in make_edge_case_rows()
    ]
    for row in counted_rows:
        assert_token_counts_consistent(row)


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_counts_stay_exact_over_successive_revisions(spark, name):
    rng = Random(0)
    path = resolve_tokenizer_path(name)
    snippets = [
        "",
        "",
        " ",
        "  ",
        "\n",
        "\u00a0",
        "'s",
        "x",
        "\u0301",
        "東京🙂",
        " 12 ",
        generate_text(1, 400),
    ]
    texts = [generate_text(n, rng.choice([0, 3, 60, 400])) for n in range(150)]
    counted_df = count_tokens(table(spark, enumerate(texts)), path)
    for _ in range(4):
        revisions = []
        for doc_id, text in enumerate(texts):
            leaf_boundary_offsets = [
                n + rng.choice([0, 1])
                for n, c in enumerate(text)
                if c == " " and n % LEAF_BYTES < 8
            ]
            offsets = sorted(
                rng.choices(
                    [0, len(text), *leaf_boundary_offsets, rng.randint(0, len(text))],
                    k=6,
                )
            )
            edits = [
                (start, end, rng.choice(snippets))
                for start, end in zip(offsets[::2], offsets[1::2])
            ]
            for start, end, replacement in reversed(edits):
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
            revisions.append((doc_id, edits))
        with_edits_df = counted_df.join(
            table(spark, revisions, f"doc_id bigint, {EDITS_FIELD}"), "doc_id"
        )
        counted_df = materialize(apply_edits(with_edits_df, path))
        for row in counted_df.collect():
            assert row.text == texts[row.doc_id]
            assert_token_counts_consistent(row, name)


def test_edit_in_long_text_reencodes_only_nearby_text(spark):
    (row,) = count_and_apply_edits(
        spark, [(generate_text(0, 100_000), [(250_000, 250_003, "new words")])]
    )
    assert_token_counts_consistent(row)
    assert 0 < row.reencoded_chars < 3 * LEAF_BYTES


def test_edge_case_edits_produce_expected_text(spark):
    cases = [
        ("abc def", None, "abc def"),
        ("abc def", [None, (None, 3, "x")], "abc def"),
        (None, [(4, 9, "new")], "new"),
        ("abc def", [(3, None, "!"), (4, 5, None)], "abc! ef"),
        ("abc def", [(99, 100, ">"), (-5, -1, "<")], "<abc def>"),
        ("abc def", [(2, 6, "2"), (0, 4, "1")], "12f"),
        ("abc def", [(3, 3, "2"), (3, 3, "1"), (3, 3, "1")], "abc211 def"),
        ("abc def", [(5, 2, "-")], "abc d-ef"),
        (generate_text(0, 900), [(0, 10**12, "")], ""),
    ]
    rows = count_and_apply_edits(spark, [case[:2] for case in cases])
    assert [row.text for row in rows] == [case[2] for case in cases]
    assert rows[0].reencoded_chars == 0
    for row in rows:
        assert_token_counts_consistent(row)
    assert count_and_apply_edits(spark, []) == []


def test_rejects_token_tree_that_does_not_match_text(spark):
    path = resolve_tokenizer_path(TOKENIZER)
    counted_df = count_tokens(
        table(spark, [("abc", [])], f"text string, {EDITS_FIELD}"), path
    )
    with pytest.raises(PythonException, match="does not belong"):
        apply_edits(counted_df.withColumn("text", F.lit("abcd")), path).collect()


def test_null_token_tree_falls_back_to_full_encoding(spark):
    schema = f"text string, token_tree struct<chars: array<int>, tokens: array<int>>, {EDITS_FIELD}"
    df = table(
        spark,
        [
            (generate_text(0, 900), None, None),
            ("ab cd", None, [(0, 1, "x")]),
            (None, None, None),
        ],
        schema,
    )
    edited_rows = apply_edits(df, resolve_tokenizer_path(TOKENIZER)).collect()
    assert [row.text for row in edited_rows] == [generate_text(0, 900), "xb cd", ""]
    for row in edited_rows:
        assert_token_counts_consistent(row)
