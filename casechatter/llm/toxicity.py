"""Toxicity scoring with class-conditional Kneser-Ney language models.

A text's *margin* is its per-word log-likelihood ratio between the toxic and the ordinary (non-toxic) model.
A logistic function fitted to the margins of the labelled examples maps it to a score. The vocabulary
consists of common words and discriminative word stems. Rarer words map to their longest matching stem, so
unseen inflections still contribute.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casechatter.llm.batches import map_text_batches, make_text_udf
from casechatter.llm.kneser_ney import BigramModels, PairCounts, TokenCounts
from casechatter.llm.words import TokenizedTexts, tokenize_normalized
from casechatter.session import settings
from casechatter.storage.scratch import materialized

MAX_EXAMPLES = 50_000
THRESHOLD = 0.3

_CLASSES = ("ordinary", "toxic")
# A stem or bigram is discriminative ("telling") if its class rate ratio and G-test statistic reach these thresholds.
_TELLING_RATIO, _TELLING_G = 8, 20
# Minimum relative frequencies: within one class for a stem or bigram, and across both for a non-discriminative
# word. These cap a model at 200,000 bigrams, 200,000 stems of each length and 10,000 other words.
_ENTRY_SHARE, _COMMON_SHARE = 1e-5, 1e-4
_LEAST_PAIR_COUNT, _LEAST_COMMON_COUNT = 5, 20
_STEM_LENGTHS = range(2, 13)
_STEM_MERGE_TOLERANCE = 0.1
# Smooth the margin with this many extra neutral words, so a single outlier word cannot dominate a short text.
_MARGIN_SMOOTHING_WORDS = 100
# Margins well above this scale are compressed logarithmically before the logistic function is applied.
_MARGIN_SCALE = 0.01
# Every training step materializes or collects its result, so shuffle files can be removed without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


@dataclass(frozen=True)
class Vocabulary:
    """Word prefixes, where a trailing space marks a whole word. The unknown and start-of-text tokens follow them."""

    stems: pa.Array
    telling: np.ndarray

    @property
    def size(self) -> int:
        return len(self.stems) + 2

    def pairs(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous and current token id for each word occurrence."""
        unknown_id = len(self.stems)
        text_start_id = len(self.stems) + 1
        terminated_words = pc.binary_join_element_wise(words.vocabulary, " ", "")
        code_to_token_id = np.full(len(terminated_words), unknown_id)
        for length in _STEM_LENGTHS:
            stem_indices = (
                pc.index_in(
                    pc.utf8_slice_codeunits(terminated_words, 0, length), self.stems
                )
                .fill_null(-1)
                .to_numpy()
            )
            code_to_token_id = np.where(
                stem_indices >= 0, stem_indices, code_to_token_id
            )
        token_ids = code_to_token_id[words.codes]
        return words.previous(token_ids, text_start_id), token_ids


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    bigrams: BigramModels
    slope: float = 0.0
    intercept: float = -np.inf

    def log_likelihoods(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``words`` count and its ``ordinary`` and ``toxic`` log-likelihoods."""
        words = tokenize_normalized(texts)
        sums = map(
            words.sum_by_text,
            self.bigrams.log_probabilities(*self.vocabulary.pairs(words)),
        )
        return pa.StructArray.from_arrays([words.counts, *sums], ["words", *_CLASSES])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit both language models on the full texts of at most ``max_examples`` labelled ids, sampled by hash.

    Null ids and labels other than 0 and 1 are ignored; an id with both labels is treated as toxic. If only
    one class is present, the model predicts that label for every text. With no labels, it predicts 0.
    """
    valid_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("int").alias("label")
    )
    valid_labels = valid_labels.filter(
        F.col("id").isNotNull() & F.col("label").isin(0, 1)
    )
    sampled_labels = (
        valid_labels.groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labelled_texts = (
        texts.join(F.broadcast(sampled_labels), "id").drop("id").hint("rebalance")
    )
    with settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF), materialized(
        labelled_texts
    ) as examples:
        vocabulary = _select_vocabulary(examples)
        model = ToxicityModel(vocabulary, _estimate_bigrams(examples, vocabulary))
        return _calibrate_model(model, examples)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``score`` (0 to 1), ``margin``, ``words`` count and both log-likelihoods.

    Runs in a single pass with no shuffle. A null text or a text with no words has margin 0. Texts are not
    truncated, identical texts get identical scores, and duplicate rows and null ids are preserved.
    """
    log_likelihoods = _compute_log_likelihoods(docs.sparkSession, model, text_col)
    margin = _compute_margin(F.col("fit"))
    return docs.select(F.col(id_col).alias("id"), log_likelihoods.alias("fit")).select(
        F.col("id").alias(id_col),
        _margin_to_score(model, margin).alias("score"),
        margin.alias("margin"),
        "fit.words",
        *(F.col("fit")[name].alias(f"{name}_log_likelihood") for name in _CLASSES),
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows, with all their columns, whose ``score_toxicity`` score is below ``threshold``."""
    return docs.filter(
        _margin_to_score(
            model,
            _compute_margin(
                _compute_log_likelihoods(docs.sparkSession, model, text_col)
            ),
        )
        < threshold
    )


def _compute_log_likelihoods(
    spark: SparkSession, model: ToxicityModel, text_col: str
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    schema = "words bigint, ordinary double, toxic double"
    return make_text_udf(
        spark, lambda texts: broadcast_model.value.log_likelihoods(texts), schema
    )(text_col)


def _compute_margin(log_likelihoods: Column) -> Column:
    return (log_likelihoods["toxic"] - log_likelihoods["ordinary"]) / (
        log_likelihoods["words"] + _MARGIN_SMOOTHING_WORDS
    )


def _asinh_scale(margin: Column) -> Column:
    return F.asinh(margin / _MARGIN_SCALE)


def _margin_to_score(model: ToxicityModel, margin: Column) -> Column:
    return 1 / (1 + F.exp(-(model.slope * _asinh_scale(margin) + model.intercept)))


def _sum_by_class(value: str | Column) -> list[Column]:
    value = F.col(value) if isinstance(value, str) else value
    return [
        F.sum(F.when(F.col("label") == label, value).otherwise(0)).alias(name)
        for label, name in enumerate(_CLASSES)
    ]


def _is_discriminative(totals: list[Column]) -> Column:
    """Check whether a row's class counts, relative to the class ``totals``, pass the rate ratio and G-test thresholds."""
    ordinary, toxic = counts = [F.col(name) for name in _CLASSES]
    rates = [F.try_divide(count, total) for count, total in zip(counts, totals)]
    pooled_rate = F.try_divide(ordinary + toxic, totals[0] + totals[1])
    g_statistic = 2 * sum(
        F.when(count > 0, count * F.log(rate / pooled_rate)).otherwise(0)
        for count, rate in zip(counts, rates)
    )
    return (g_statistic >= _TELLING_G) & (
        F.greatest(*rates) >= _TELLING_RATIO * F.least(*rates)
    )


def _qualifies_for_entry(totals: list[int]) -> Column:
    frequent_in_ordinary, frequent_in_toxic = (
        F.col(name) > total * _ENTRY_SHARE for name, total in zip(_CLASSES, totals)
    )
    return frequent_in_ordinary | frequent_in_toxic


def _select_vocabulary(examples: DataFrame) -> Vocabulary:
    """Select the discriminative stems and common words.

    Each word is counted once per distinct preceding word, so duplicate texts cannot make it discriminative.
    """

    def extract_word_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = tokenize_normalized(batch["text"])
            yield pa.record_batch(
                {
                    "word": words.vocabulary.take(words.codes),
                    "previous": words.previous(words.hashes().astype(np.int32), 0),
                    "label": batch["label"].take(words.text_numbers),
                }
            )

    bigrams = map_text_batches(
        examples, extract_word_bigrams, "word string, previous int, label int"
    ).distinct()
    with materialized(
        bigrams.groupBy("word").agg(*_sum_by_class(F.lit(1)))
    ) as word_counts:
        totals = [
            total or 0 for total in word_counts.agg(*map(F.sum, _CLASSES)).first()
        ]
        terminated_word = F.concat("word", F.lit(" "))
        lengths = F.sequence(
            F.lit(_STEM_LENGTHS[0]),
            F.least(F.length(terminated_word), F.lit(_STEM_LENGTHS[-1])),
        )
        stems = word_counts.withColumn("length", F.explode(lengths)).groupBy(
            F.left(terminated_word, "length").alias("stem")
        )
        stems = stems.agg(*(F.sum(name).alias(name) for name in _CLASSES))
        stems = stems.withColumn(
            "telling",
            _qualifies_for_entry(totals)
            & _is_discriminative([F.lit(total) for total in totals]),
        )
        min_count = max(_LEAST_COMMON_COUNT, sum(totals) * _COMMON_SHARE)
        is_common_word = F.col("stem").endswith(" ") & (
            F.col("ordinary") + F.col("toxic") >= min_count
        )
        toxic_fraction = F.col("toxic") / (F.col("ordinary") + F.col("toxic"))
        return _merge_redundant_stems(
            stems.filter(F.col("telling") | is_common_word)
            .select("stem", "telling", toxic_fraction)
            .collect()
        )


def _merge_redundant_stems(candidates: list[tuple[str, bool, float]]) -> Vocabulary:
    """Drop discriminative stems whose toxic fraction is close to a shorter stem's, so inflections pool their counts."""
    discriminative_stems: dict[str, float] = {}
    for stem, _, toxic_fraction in sorted(
        candidate for candidate in candidates if candidate[1]
    ):
        prefix_fractions = [
            discriminative_stems[stem[:length]]
            for length in range(len(stem))
            if stem[:length] in discriminative_stems
        ]
        if (
            not prefix_fractions
            or abs(toxic_fraction - prefix_fractions[-1]) > _STEM_MERGE_TOLERANCE
        ):
            discriminative_stems[stem] = toxic_fraction
    stems = [
        *discriminative_stems,
        *sorted(
            stem for stem, is_discriminative, _ in candidates if not is_discriminative
        ),
    ]
    return Vocabulary(
        pa.array(stems, pa.string()),
        np.arange(len(stems) + 2) < len(discriminative_stems),
    )


def _estimate_bigrams(examples: DataFrame, vocabulary: Vocabulary) -> BigramModels:
    vocab_size = vocabulary.size

    def count_token_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = tokenize_normalized(batch["text"])
            multi_index = (
                *vocabulary.pairs(words),
                batch["label"].to_numpy()[words.text_numbers],
            )
            keys, counts = np.unique(
                np.ravel_multi_index(multi_index, (vocab_size, vocab_size, 2)),
                return_counts=True,
            )
            previous, token, label = np.unravel_index(keys, (vocab_size, vocab_size, 2))
            yield pa.record_batch(
                {"previous": previous, "token": token, "label": label, "n": counts}
            )

    def collect_counts_by_token(df: DataFrame) -> np.ndarray:
        token_ids, *columns = (column.to_numpy() for column in df.toArrow().columns)
        return np.stack(
            [np.bincount(token_ids, column, vocab_size) for column in columns]
        )

    partial_counts = map_text_batches(
        examples,
        count_token_bigrams,
        "previous bigint, token bigint, label bigint, n bigint",
    )
    with materialized(
        partial_counts.groupBy("previous", "token").agg(*_sum_by_class("n"))
    ) as bigram_counts:
        continuation_aggs = [F.count_if(F.col(name) > 0) for name in _CLASSES]
        continuation_counts = collect_counts_by_token(
            bigram_counts.groupBy("token").agg(*continuation_aggs, F.count("*"))
        )
        context_counts = collect_counts_by_token(
            bigram_counts.groupBy("previous").agg(*map(F.sum, _CLASSES))
        )
        context_totals = [
            F.sum(name).over(Window.partitionBy("previous")) for name in _CLASSES
        ]
        frequent_bigrams = bigram_counts.withColumn(
            "telling", _is_discriminative(context_totals)
        ).filter(
            _qualifies_for_entry(context_counts.sum(axis=1).tolist())
            & (F.col("ordinary") + F.col("toxic") >= _LEAST_PAIR_COUNT)
        )
        frequent_bigrams = frequent_bigrams.toArrow().sort_by(
            [("previous", "ascending"), ("token", "ascending")]
        )
    previous, token, ordinary, toxic, is_discriminative = (
        column.to_numpy() for column in frequent_bigrams.columns
    )
    return BigramModels.estimate(
        TokenCounts(
            continuation_counts[:2],
            continuation_counts[2],
            context_counts,
            vocabulary.telling,
        ),
        PairCounts(previous, token, np.stack([ordinary, toxic]), is_discriminative),
    )


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit Platt scaling with Newton's method on a histogram of the examples' margins."""
    margin = _compute_margin(
        _compute_log_likelihoods(examples.sparkSession, model, "text")
    )
    histogram = (
        examples.select(F.round(_asinh_scale(margin), 2).alias("bin"), "label")
        .groupBy("bin", "label")
        .count()
    )
    x, label, count = np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    num_ordinary = count[label == 0].sum()
    num_toxic = count[label == 1].sum()
    if not (num_ordinary and num_toxic):
        return replace(model, intercept=np.inf if num_toxic else -np.inf)
    target = np.where(
        label == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_ordinary + 2)
    )
    features = np.stack([x, np.ones_like(x)])
    weights = np.zeros(2)
    for _ in range(100):
        predicted = (1 + np.tanh(weights @ features / 2)) / 2
        hessian = (
            features * count * predicted * (1 - predicted)
        ) @ features.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features @ (count * (target - predicted)))
        weights += step / max(1, np.abs(step).max())
    return replace(model, slope=float(weights[0]), intercept=float(weights[1]))
