import math

import numpy as np
import pytest

from casechatter.llm.quality import (
    STATISTICS,
    compute_document_statistics,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpus import (
    collect_multiset,
    make_edge_case_rows,
    generate_text,
    table,
    add_colliding_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
POINTS_SCHEMA = "doc_id bigint, statistics array<double>"


def test_document_statistics_match_hand_computed_values(spark):
    docs = table(spark, enumerate(["Go go go go\n42 times! #", "", None, " \n"]))
    (_, values), *empty_rows = compute_document_statistics(docs).collect()
    log_features = {"words": 7, "word_length": 17 / 7, "words_per_line": 7 / 2}
    ratios = {
        "capitals": 1 / 17,
        "digits": 2 / 17,
        "punctuation": 1 / 17,
        "symbols": 1 / 17,
        "short_words": 6 / 7,
    }
    ratios |= {
        "words_without_letters": 2 / 7,
        "distinct_words": 5 / 7,
        "distinct_word_pairs": 6 / 7,
        "stutters": 2 / 7,
    }
    expected = {n: math.log1p(v) for n, v in log_features.items()} | {
        n: math.asin(math.sqrt(v)) for n, v in ratios.items()
    }
    assert dict(zip(STATISTICS, values)) == pytest.approx(expected)
    assert not any(any(row.statistics) for row in empty_rows)


def test_scores_match_regularized_gaussian_posteriors(spark):
    rng = np.random.default_rng(0)
    num_features = len(STATISTICS)
    labels = (rng.random(400) < 0.7).astype(int)
    points = (
        rng.normal(size=(400, num_features))
        @ rng.normal(size=(num_features, num_features))
        * np.where(labels, 1, 2)[:, None]
        + 5
    )
    statistics = table(spark, enumerate(points.tolist()), POINTS_SCHEMA)
    model = fit_quality_model(
        statistics,
        table(spark, enumerate(labels.tolist()), LABELS_SCHEMA),
        pooling=0.2,
        shrinkage=0.1,
    )
    scores = np.array([row.score for row in score_quality(statistics, model).collect()])

    points_by_class = [points[labels == label] for label in (0, 1)]
    pooled_cov = sum(
        len(class_points) / 400 * np.cov(class_points.T, bias=True)
        for class_points in points_by_class
    )
    densities = []
    for class_points in points_by_class:
        covariance = 0.9 * (
            0.8 * np.cov(class_points.T, bias=True) + 0.2 * pooled_cov
        ) + np.diag(0.1 * pooled_cov.diagonal() + 1e-4)
        centred = points - class_points.mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        densities.append(
            len(class_points)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    assert scores == pytest.approx(densities[1] / sum(densities))
    assert ((scores > 0.5) == labels).mean() > 0.85


def test_detects_low_quality_text_despite_edge_case_rows_and_labels(spark):
    # The low-quality text is synthetic.
    corruptions = [
        lambda text: text.replace(" ", " | "),
        lambda text: "".join(f"{word} " * 9 for word in text.split()),
    ]
    texts = [
        corruptions[n % 2](generate_text(n)) if n % 3 == 0 else generate_text(n, 40 + n)
        for n in range(120)
    ]
    statistics = compute_document_statistics(
        add_colliding_columns(table(spark, [*enumerate(texts), *make_edge_case_rows()]))
    )
    labels = [(n, int(n % 3 > 0)) for n in range(90)] + [
        (0, 0),
        (0, 1),
        (None, 1),
        (9001, None),
        (9002, 5),
    ]
    model = fit_quality_model(
        statistics, add_colliding_columns(table(spark, labels, LABELS_SCHEMA))
    )
    scores = [row.score for row in score_quality(statistics, model).collect()]
    assert [score >= 0.3 for score in scores[90:120]] == [
        n % 3 > 0 for n in range(90, 120)
    ]
    assert len(scores) == 120 + len(make_edge_case_rows()) and all(
        0 <= score <= 1 for score in scores
    )


def test_invalid_statistics_are_excluded_from_training_and_score_null(spark):
    num_features = len(STATISTICS)
    valid_rows = list(
        enumerate(np.random.default_rng(0).normal(size=(40, num_features)).tolist())
    )
    invalid_vectors = [
        None,
        [],
        [1.0] * (num_features + 1),
        *(
            [1.0] * (num_features - 1) + [value]
            for value in (None, math.nan, -math.inf)
        ),
    ]
    valid_df = table(spark, valid_rows, POINTS_SCHEMA)
    mixed_df = table(
        spark, [*enumerate(invalid_vectors, 40), *valid_rows], POINTS_SCHEMA
    ).coalesce(1)
    labels = table(spark, [(n, n % 2) for n in range(50)], LABELS_SCHEMA)
    expected = dict(
        score_quality(valid_df, fit_quality_model(valid_df, labels)).collect()
    ) | dict.fromkeys(range(40, 46))
    assert dict(
        score_quality(mixed_df, fit_quality_model(mixed_df, labels)).collect()
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 0)], 0), ([(1, 1)], 1), ([(1, 0), (2, 1)], 0.5)]
)
def test_insufficient_training_data_gives_constant_score(spark, labels, score):
    statistics = compute_document_statistics(
        table(spark, [(1, "same"), (2, "same"), (3, None)])
    )
    model = fit_quality_model(statistics, table(spark, labels, LABELS_SCHEMA))
    assert set(collect_multiset(score_quality(statistics, model), "score")) == {
        (score,)
    }
    assert (
        score_quality(compute_document_statistics(table(spark, [])), model).collect()
        == []
    )
