"""Quality scoring with regularised quadratic discriminant analysis of document statistics (Friedman, 1989).

High-quality documents cluster tightly in feature space, while low-quality ones deviate in every direction.
Two Gaussians with separate covariances can model this; a linear decision boundary cannot.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casechatter.llm.batches import ship_library, make_text_udf
from casechatter.llm.words import TokenizedTexts, tokenize_raw

_CHARACTER_CLASSES = {
    "capitals": r"\p{Lu}",
    "digits": r"\pN",
    "punctuation": r"[.,;:!?]",
    "symbols": r"[^\pL\pM\pN.,;:!?]",
}
STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    *_CHARACTER_CLASSES,
    "short_words",
    "words_without_letters",
    "distinct_words",
    "distinct_word_pairs",
    "stutters",
)
_NUM_STATISTICS = len(STATISTICS)
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian weighted by its class prior. ``whitener`` is the inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> ClassDensity:
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(cholesky.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square(
            np.einsum("ij,kj->ik", features - self.mean, self.whitener)
        ).sum(axis=1)
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier with one class density per label present in the training data."""

    classes: dict[int, ClassDensity]

    def scores(self, features: np.ndarray) -> np.ndarray:
        if len(self.classes) < 2:
            return np.full(len(features), next(iter(self.classes), 0.5), float)
        log_odds = self.classes[1].log_density(features) - self.classes[0].log_density(
            features
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def compute_document_statistics(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id and the ``statistics`` of its full text, in ``STATISTICS`` order.

    Sizes are log-transformed and proportions are arcsine-square-root-transformed to stabilise their
    variances. All values are 0 for a null, empty or blank text. Duplicate rows and null ids are kept.
    """
    statistics_udf = make_text_udf(
        docs.sparkSession, _compute_batch_statistics, "array<double>"
    )
    return docs.select(id_col, statistics_udf(text_col).alias("statistics"))


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    pooling: float = 0.05,
    shrinkage: float = 0.05,
    id_col: str = "doc_id",
) -> QualityModel:
    """Fit the model on all labelled rows, collecting only sums and cross-products to the driver.

    Each class covariance is shrunk by ``pooling`` towards the pooled covariance, then by ``shrinkage`` towards
    the pooled diagonal. Labels other than 0 and 1, null ids and invalid statistics are ignored, and an id with
    both labels gets label 0. With only one class, every score equals that label; with none, every score is 0.5.
    """
    valid_labels = labels.select(
        id_col, F.col(label_col).try_cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    valid_statistics = statistics.select(id_col, "statistics").filter(
        _has_valid_statistics()
    )
    examples = valid_statistics.join(valid_labels.groupBy(id_col).min("label"), id_col)
    # Prepend 1 so the first row of the summed outer products holds the count and the feature sums.
    features = examples.select(
        F.col("min(label)").alias("label"),
        F.array_prepend("statistics", 1.0).alias("point"),
    )
    exploded = features.select(
        "label", "point", F.posexplode("point").alias("row", "value")
    )
    products = F.array(
        *(
            F.sum(F.col("value") * F.col("point")[column])
            for column in range(_NUM_STATISTICS + 1)
        )
    )
    sums: dict[int, np.ndarray] = {}
    for label, row, values in exploded.groupBy("label", "row").agg(products).collect():
        sums.setdefault(label, np.zeros((_NUM_STATISTICS + 1, _NUM_STATISTICS + 1)))[
            row
        ] = values

    num_examples = sum(matrix[0, 0] for matrix in sums.values())
    priors = {label: matrix[0, 0] / num_examples for label, matrix in sums.items()}
    means = {label: matrix[0, 1:] / matrix[0, 0] for label, matrix in sums.items()}
    covs = {
        label: sums[label][1:, 1:] / sums[label][0, 0] - np.outer(mean, mean)
        for label, mean in means.items()
    }
    pooled_cov = sum(priors[label] * covs[label] for label in sums)

    def regularise(covariance: np.ndarray) -> np.ndarray:
        blended = (1 - pooling) * covariance + pooling * pooled_cov
        return (1 - shrinkage) * blended + np.diag(
            shrinkage * pooled_cov.diagonal() + _MIN_VARIANCE
        )

    densities = {
        label: ClassDensity.of(priors[label], means[label], regularise(covs[label]))
        for label in sums
    }
    return QualityModel(densities)


def score_quality(
    statistics: DataFrame, model: QualityModel, id_col: str = "doc_id"
) -> DataFrame:
    """Return the id and ``score`` (the probability of label 1) for each row of ``compute_document_statistics``.

    Texts with no words are scored like any other, and equal statistics get equal scores. The score is null unless
    there is exactly one finite value per entry in ``STATISTICS``, which may not hold after an outer join.
    """
    ship_library(statistics.sparkSession)

    @F.arrow_udf("double")
    def score(vectors: pa.Array) -> pa.Array:
        return pa.array(
            model.scores(vectors.flatten().to_numpy().reshape(-1, _NUM_STATISTICS))
        )

    features = F.when(_has_valid_statistics(), F.col("statistics")).otherwise(
        F.array_repeat(F.lit(0.0), _NUM_STATISTICS)
    )
    return statistics.select(
        id_col, F.when(_has_valid_statistics(), score(features)).alias("score")
    )


def _has_valid_statistics() -> Column:
    return (F.size("statistics") == _NUM_STATISTICS) & F.forall(
        "statistics", lambda value: F.abs(value) < np.inf
    )


def _compute_batch_statistics(texts: pa.Array) -> pa.ListArray:
    words = tokenize_raw(texts)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.sum_by_text(
            vocab_values.to_numpy(zero_copy_only=False)[words.codes]
        )

    def arcsine_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(numerator / np.maximum(denominator, 1)))

    word_lengths = pc.utf8_length(words.vocabulary)
    num_words = words.counts
    num_chars = sum_per_text(word_lengths)
    prev_codes = words.previous(words.codes, -1)
    bigram_codes = (
        pa.array((prev_codes.astype(np.int64) << 32) | words.codes)
        .dictionary_encode()
        .indices.to_numpy()
    )
    columns = {
        "words": np.log1p(num_words),
        "word_length": np.log1p(num_chars / np.maximum(num_words, 1)),
        "words_per_line": np.log1p(
            num_words / (pc.count_substring(texts, "\n").to_numpy() + 1)
        ),
        "short_words": arcsine_ratio(
            sum_per_text(pc.less_equal(word_lengths, 3)), num_words
        ),
        "words_without_letters": arcsine_ratio(
            num_words
            - sum_per_text(pc.match_substring_regex(words.vocabulary, r"\pL")),
            num_words,
        ),
        "distinct_words": arcsine_ratio(
            _count_distinct_per_text(words, words.codes), num_words
        ),
        "distinct_word_pairs": arcsine_ratio(
            _count_distinct_per_text(words, bigram_codes), num_words
        ),
        "stutters": arcsine_ratio(
            words.sum_by_text(prev_codes == words.codes), num_words
        ),
    }
    for name, pattern in _CHARACTER_CLASSES.items():
        columns[name] = arcsine_ratio(
            sum_per_text(pc.count_substring_regex(words.vocabulary, pattern)), num_chars
        )
    values = np.column_stack([columns[name] for name in STATISTICS]).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, _NUM_STATISTICS, dtype=np.int32), values
    )


def _count_distinct_per_text(words: TokenizedTexts, codes: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort((words.text_numbers << 32) | codes)
    return words.sum_by_text(np.diff(sorted_keys, prepend=-1) != 0)
