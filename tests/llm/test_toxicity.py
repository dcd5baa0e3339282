"""Tests for the toxicity classifier. The toxic terms are nonsense words invented for these tests."""

from random import Random

import numpy as np
import pytest

from casechatter.llm.kneser_ney import BigramModels, PairCounts, TokenCounts
from casechatter.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    collect_multiset,
    make_edge_case_rows,
    generate_text,
    table,
    add_colliding_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_text_containing(seed: int, *phrases: str) -> str:
    rng = Random(seed)
    words = generate_text(seed).split()
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where variants of ``zorq`` and the phrase ``eat dust`` are toxic, but ``eat`` or ``dust`` alone is not."""
    rows = [(n, generate_text_containing(n, "eat", "dust"), 0) for n in range(400)]
    rows += [
        (
            n,
            generate_text_containing(
                n, "eat", "dust", f"zorq{'aeiou'[n % 5]}", "zorqs"
            ),
            1,
        )
        for n in range(400, 460)
    ]
    rows += [
        (n, generate_text_containing(n, "eat dust", "eat dust"), 1)
        for n in range(460, 500)
    ]
    edge_case_labels = [
        (None, 1),
        (9001, None),
        (9004, 7),
        (9002, 0),
        (9002, 0),
        (123456, 1),
    ]
    labels = table(
        spark,
        [(doc_id, label) for doc_id, _, label in rows] + edge_case_labels,
        LABELS_SCHEMA,
    )
    return fit_toxicity_model(
        add_colliding_columns(table(spark, rows + make_edge_case_rows())),
        add_colliding_columns(labels),
    )


def test_both_classes_match_standard_kneser_ney_without_discriminative_counts():
    counts = np.random.default_rng(0).poisson(0.6, (2, 6, 6))
    pooled, (previous, token) = counts.sum(axis=0), np.nonzero(counts.sum(axis=0))
    models = BigramModels.estimate(
        TokenCounts(
            (counts > 0).sum(axis=1),
            (pooled > 0).sum(axis=0),
            counts.sum(axis=2),
            np.zeros(6, bool),
        ),
        PairCounts(
            previous, token, counts[:, previous, token], np.zeros(len(token), bool)
        ),
    )
    continuation_counts = (pooled > 0).sum(axis=0)
    base_probs = (continuation_counts + 1) / (continuation_counts.sum() + 6)
    unigram = (
        np.maximum(continuation_counts - 0.75, 0)
        + 0.75 * (continuation_counts > 0).sum() * base_probs
    ) / continuation_counts.sum()
    for context, row in enumerate(pooled):
        expected = (
            np.maximum(row - 0.75, 0) + 0.75 * (row > 0).sum() * unigram
        ) / row.sum()
        actual = np.exp(models.log_probabilities(np.full(6, context), np.arange(6)))
        assert actual == pytest.approx(np.stack([expected] * 2))


def test_each_class_model_sums_to_one_for_every_context(model):
    tokens = np.arange(model.vocabulary.size)
    for context in tokens:
        total = np.exp(
            model.bigrams.log_probabilities(np.full_like(tokens, context), tokens)
        ).sum(axis=1)
        assert total == pytest.approx([1, 1])


def test_flags_toxic_words_unseen_variants_and_phrases_but_not_clean_text(spark, model):
    cases = [
        ("ZORQS!", "zorqa"),
        ("zorqish", "zorqness"),
        ("eat dust",) * 2,
        ("eat", "dust"),
        ("unheard", "words"),
        (),
    ]
    rows = [
        (n, generate_text_containing(1_000 + n, *case)) for n, case in enumerate(cases)
    ]
    scores = score_toxicity(table(spark, rows), model).collect()
    assert [row.score >= 0.3 for row in scores] == [True] * 3 + [False] * 3
    for row in scores:
        assert row.margin == pytest.approx(
            (row.toxic_log_likelihood - row.ordinary_log_likelihood) / (row.words + 100)
        )


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    docs = add_colliding_columns(
        table(
            spark,
            [
                *make_edge_case_rows(),
                (9009, generate_text(1, 50_000) + " zorqs ban" * 2_000),
            ],
        )
    )
    scores = score_toxicity(docs, model).collect()
    assert all(0 <= row.score <= 1 for row in scores)
    assert [row.margin for row in scores[:3]] == [0, 0, 0] and scores[7] == scores[8]
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.dtypes == docs.dtypes
    assert collect_multiset(non_toxic_df, "doc_id", "text") == collect_multiset(
        table(spark, make_edge_case_rows())
    )
    assert score_toxicity(table(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(1, 0)], 0), ([(1, 1), (1, 0)], 1)]
)
def test_fewer_than_two_classes_give_constant_score(spark, labels, score):
    docs = table(spark, [(1, generate_text(1)), (2, None)])
    assert set(
        collect_multiset(
            score_toxicity(
                docs, fit_toxicity_model(docs, table(spark, labels, LABELS_SCHEMA))
            ),
            "score",
        )
    ) == {(score,)}


def test_max_examples_limits_training_set_size(spark):
    docs = table(spark, [(1, generate_text(1)), (2, generate_text(2))])
    model = fit_toxicity_model(
        docs, table(spark, [(1, 0), (2, 1)], LABELS_SCHEMA), max_examples=1
    )
    assert set(collect_multiset(score_toxicity(docs, model), "score")) in (
        {(0,)},
        {(1,)},
    )
