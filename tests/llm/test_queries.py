"""Tests for the predefined queries, run against the sample datasets."""

import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from casechatter.llm import queries
from casechatter.llm.dataset import SCHEMAS, read_corpus_table
from tests.llm.corpus import collect_multiset, reference_token_ids
from tests.llm.test_simhash import reference_duplicate_groups
from tests.support.compare import assert_same_table


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.texts_without_boilerplate, queries.TEXTS_WITHOUT_BOILERPLATE_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
    ],
    ids=["boilerplate", "archive"],
)
def test_query_matches_reference_sql(spark, large_dataset, query, sql):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.register(
                table, pq.read_table(f"{large_dataset}/{table}.parquet")
            )
        assert_same_table(query(spark, large_dataset), pa.table(connection.sql(sql)))


@pytest.mark.parametrize(
    "query, label, rare_class, folds, fold",
    [
        (queries.toxicity_scores, "toxic", 1, 4, 2),
        (queries.quality_scores, "quality", 0, 5, 0),
    ],
)
def test_classifier_detects_minority_class_in_held_out_rows(
    spark, large_dataset, query, label, rare_class, folds, fold
):
    rows = query(spark, large_dataset).collect()
    labels = read_column_by_id(large_dataset, "labels", label)
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_id(large_dataset, "documents", "lang")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    confusion = Counter(
        (labels[row.doc_id] == rare_class, row.predicted == rare_class)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    f1 = (
        2
        * confusion[True, True]
        / (2 * confusion[True, True] + confusion[True, False] + confusion[False, True])
    )
    assert f1 > 0.93, confusion


@pytest.mark.parametrize(
    "query, folds, fold",
    [(queries.toxicity_scores, 4, 2), (queries.quality_scores, 5, 0)],
)
def test_scores_ignore_held_out_labels_language_and_source(
    spark, small_dataset, tmp_path, query, folds, fold
):
    docs, labels = (
        read_corpus_table(spark, small_dataset, table)
        for table in ("documents", "labels")
    )
    held_out_expr = f"int(crc32(string(doc_id)) % {folds} = {fold})"
    flipped_labels = labels.selectExpr(
        "doc_id",
        f"quality ^ {held_out_expr} AS quality",
        f"toxic ^ {held_out_expr} AS toxic",
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs.select("doc_id", "text").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    baseline_scores, altered_scores = (
        {row.doc_id: row.score for row in query(spark, d).collect()}
        for d in (small_dataset, tmp_path)
    )
    assert altered_scores == pytest.approx(baseline_scores)


def test_packed_piece_checksums_match_reference_token_ids(spark, small_dataset):
    texts = read_column_by_id(small_dataset, "documents", "text")
    token_ids = {
        doc_id: np.array(
            [*reference_token_ids(queries.PACKING_TOKENIZER, text), 2], "<u4"
        )
        for doc_id, text in texts.items()
    }
    sequence_lengths = Counter()
    for piece in queries.packed_pieces(spark, small_dataset).collect():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        sequence_lengths[piece.sequence_id] += piece.length
    num_full_sequences, remainder = divmod(sum(map(len, token_ids.values())), 4096)
    assert sequence_lengths == Counter(
        dict(enumerate([4096] * num_full_sequences + [remainder]))
    )


def test_benchmark_overlaps_find_documents_containing_benchmark_items(
    spark, small_dataset
):
    def read_normalized_texts(table: str) -> dict[int, str]:
        texts = read_column_by_id(small_dataset, table, "text")
        return {
            key: " ".join(re.findall(r"\w+", text.lower()))
            for key, text in texts.items()
        }

    docs = read_normalized_texts("documents")
    items = read_normalized_texts("benchmark")
    expected = {
        (doc_id, item_id)
        for doc_id, text in docs.items()
        for item_id, item in items.items()
        if item in text
    }
    actual = set(
        collect_multiset(
            queries.benchmark_overlaps(spark, small_dataset), "doc_id", "item_id"
        )
    )
    assert expected and expected <= actual and len(actual) <= 1.1 * len(expected)


def test_near_duplicate_components_match_brute_force(spark, small_dataset):
    expected = reference_duplicate_groups(
        list(read_column_by_id(small_dataset, "documents", "text").items())
    )
    expected_hex = Counter(
        (doc_id, f"{fingerprint % 2**64:016x}", component)
        for doc_id, fingerprint, component in expected
    )
    assert (
        collect_multiset(queries.near_duplicate_components(spark, small_dataset))
        == expected_hex
    )
