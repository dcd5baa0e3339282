"""Latent Dirichlet allocation with online variational Bayes, optimised for large corpora of short documents.

MLlib infers topic mixtures one document at a time, which is mostly overhead for short documents. Here each task
runs vectorised numpy inference on a block of documents, and Spark sums the term counts per topic. The updates and
random draws match MLlib's online ``LDA``, so the same partitioning and seed produce the same model.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casechatter.storage.shipping import ship_library

DOC_CONCENTRATION = 0.05
LEARNING_OFFSET = 1e-3
LEARNING_DECAY = 0.51
# The last few documents in a batch take hundreds of iterations to converge, so use fewer, larger batches.
LARGE_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 250_000}

# A mixture has converged once its mean absolute change per topic in one iteration is at most this.
_TOLERANCE = 1e-3
# Approximate number of terms per inference block, chosen so the block's arrays fit in the CPU cache.
_BLOCK_TERMS = 4_000
_EPSILON = 1e-100
# A fitted MLlib model samples its initial mixture with this seed, regardless of the training seed.
_ASSIGNMENT_SEED = 1_421_925_485


def with_hashed_terms(docs: DataFrame, features: int) -> DataFrame:
    """Add a ``terms`` column with each element of ``words`` hashed to an index below ``features``."""
    hashed_df = HashingTF(
        inputCol="words", outputCol="terms", numFeatures=features
    ).transform(docs)
    terms = F.unwrap_udt("terms")["indices"]
    counts = F.unwrap_udt("terms")["values"]
    repeated_terms = F.flatten(
        F.zip_with(
            terms, counts, lambda term, count: F.array_repeat(term, count.cast("int"))
        )
    )
    return hashed_df.withColumn(
        "terms",
        F.when(F.size(terms) == F.size("words"), terms).otherwise(repeated_terms),
    )


def fit_topics(
    docs: DataFrame, topics: int, passes: int, features: int, seed: int
) -> np.ndarray:
    """Fit LDA on the ``terms`` column and return the weight matrix, with a row per topic and a column per term.

    Each pass samples the documents with replacement at fraction 1.0. A task emits at most one row per feature.
    """
    spark = docs.sparkSession
    ship_library(spark)
    rng = spark._jvm.java.util.Random(seed)
    weights = _sample_initial_values(
        spark, [rng.nextLong()], topics * features
    ).reshape(topics, features)
    docs = docs.select(F.monotonically_increasing_id().alias("row"), "terms").persist()
    try:
        num_partitions, num_updates = docs.rdd.getNumPartitions(), 0
        for _ in range(passes):
            sample_df = docs.sample(True, 1.0, rng.nextLong())
            if sample_df.isEmpty():
                continue
            base_seed = rng.nextLong()
            initial_mixtures = _sample_initial_values(
                spark, range(base_seed, base_seed + num_partitions), topics
            )
            num_updates += 1
            learning_rate = (LEARNING_OFFSET + num_updates) ** -LEARNING_DECAY
            weights = (1 - learning_rate) * weights + learning_rate * (
                _compute_expected_counts(sample_df, weights, initial_mixtures)
                + 1 / topics
            )
    finally:
        docs.unpersist()
    return weights


def predict_dominant_topic(spark: SparkSession, weights: np.ndarray) -> Column:
    """Return the highest-weighted topic for each row's ``terms``, or null if the row has no terms."""
    ship_library(spark)
    broadcast_probs = spark.sparkContext.broadcast(_compute_term_probabilities(weights))
    (initial_mixture,) = _sample_initial_values(spark, [_ASSIGNMENT_SEED], len(weights))

    def assign_topics(docs: pa.Array) -> pa.Array:
        dominant_topics = np.full(len(docs), -1, np.int32)
        for doc_indices, terms in _bucket_by_length(
            docs, broadcast_probs.value.shape[1] - 1
        ):
            dominant_topics[doc_indices] = _infer_topic_mixtures(
                terms, broadcast_probs.value, initial_mixture
            ).argmax(axis=0)
        return pa.array(dominant_topics, mask=dominant_topics < 0)

    return F.arrow_udf(assign_topics, "int")("terms")


def _compute_expected_counts(
    sample_df: DataFrame, weights: np.ndarray, initial_mixtures: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each term in each topic. Documents sampled repeatedly are inferred once."""
    broadcast_probs = sample_df.sparkSession.sparkContext.broadcast(
        _compute_term_probabilities(weights)
    )

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        term_probs = broadcast_probs.value
        initial_mixture = initial_mixtures[TaskContext.get().partitionId()]
        sums = np.zeros_like(term_probs)
        for batch in batches:
            _, first_indices, sample_counts = np.unique(
                batch["row"].to_numpy(), return_index=True, return_counts=True
            )
            for doc_indices, terms in _bucket_by_length(
                batch["terms"].take(first_indices), term_probs.shape[1] - 1
            ):
                topic_weights = [
                    _exp_digamma(topic)
                    for topic in _infer_topic_mixtures(
                        terms, term_probs, initial_mixture
                    )
                ]
                scale = sample_counts[doc_indices] / sum(
                    (
                        probs[terms] * weight
                        for probs, weight in zip(term_probs, topic_weights)
                    ),
                    _EPSILON,
                )
                for total, weight in zip(sums, topic_weights):
                    total += np.bincount(
                        terms.ravel(), (scale * weight).ravel(), len(total)
                    )
        nonzero_terms = np.flatnonzero(sums[:, :-1].any(axis=0))
        yield pa.record_batch(
            [nonzero_terms, *(sums * term_probs).take(nonzero_terms, axis=1)],
            ["term", *topic_columns],
        )

    topic_columns = [f"topic_{topic}" for topic in range(len(weights))]
    partial_counts = sample_df.mapInArrow(
        compute_partition_counts,
        ", ".join(["term bigint", *(f"{name} double" for name in topic_columns)]),
    )
    try:
        totals = partial_counts.groupBy("term").sum(*topic_columns).toArrow()
    finally:
        broadcast_probs.destroy()
    counts = np.zeros_like(weights)
    counts[:, totals["term"].to_numpy()] = [
        column.to_numpy() for column in totals.columns[1:]
    ]
    return counts


def _bucket_by_length(
    docs: pa.Array, pad_value: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket non-empty documents by length and yield their indices and padded terms, one column per document."""
    lengths = docs.value_lengths().to_numpy()
    terms = np.append(docs.flatten().to_numpy(), pad_value)
    offsets = np.cumsum(lengths) - lengths
    buckets = np.ceil(3 * np.log2(lengths + 1))
    for bucket in np.unique(buckets[lengths > 0]):
        doc_indices = np.flatnonzero(buckets == bucket)
        positions = np.arange(lengths[doc_indices].max())[:, None]
        yield doc_indices, terms[
            np.where(
                positions < lengths[doc_indices], offsets[doc_indices] + positions, -1
            )
        ]


def _infer_topic_mixtures(
    terms: np.ndarray, term_probs: np.ndarray, initial_mixture: np.ndarray
) -> np.ndarray:
    """Infer a topic mixture per column of ``terms``, refilling the block with pending documents as others converge."""
    doc_length, num_docs = terms.shape
    block_size = max(_BLOCK_TERMS // max(doc_length, 6), 16)
    mixtures = np.repeat(initial_mixture[:, None], num_docs, axis=1)
    block, pending = np.split(np.arange(num_docs), [block_size])
    while len(block):
        block_probs = term_probs.take(terms.take(block, axis=1), axis=1)
        mixture = mixtures.take(block, axis=1)
        is_active = np.ones(len(block), bool)
        while np.count_nonzero(is_active) > 0.6 * len(block):
            topic_weights = _exp_digamma(mixture)
            likelihoods = np.einsum("kwt,kt->wt", block_probs, topic_weights) + _EPSILON
            topic_weights *= np.einsum("kwt,wt->kt", block_probs, 1 / likelihoods)
            topic_weights += DOC_CONCENTRATION
            mixture -= topic_weights
            change = np.abs(mixture, out=mixture).sum(axis=0)
            mixture = topic_weights
            (converged,) = (
                is_active & (change <= _TOLERANCE * len(initial_mixture))
            ).nonzero()
            if len(converged):
                mixtures[:, block[converged]], is_active[converged] = (
                    mixture[:, converged],
                    False,
                )
        mixtures[:, block[is_active]] = mixture[:, is_active]
        next_docs, pending = np.split(
            pending, [block_size - np.count_nonzero(is_active)]
        )
        block = np.concatenate([block[is_active], next_docs])
    return mixtures


def _compute_term_probabilities(weights: np.ndarray) -> np.ndarray:
    """Return each term's geometric mean probability per topic, with a trailing column of zeros for padding."""
    return np.pad(
        _exp_digamma(weights) / _exp_digamma(weights.sum(axis=1, keepdims=True)),
        [(0, 0), (0, 1)],
    )


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` to about ten digits.

    Evaluates a continued fraction at ``x + 6`` and corrects it with the six reciprocals from the digamma
    recurrence, summed in pairs.
    """
    pair_denominator = x + 5
    pair_denominator *= x
    result = -2 / pair_denominator
    buffer = np.empty_like(x)
    for step in (4, 2):
        pair_denominator += step
        result += np.divide(-2, pair_denominator, out=buffer)
    result *= np.add(x, 2.5, out=buffer)
    np.exp(result, out=result)
    shifted = np.add(x, 5.5, out=pair_denominator)
    fraction = shifted
    for numerator in (2153427637 / 2774113776, 74381 / 186480, 37 / 240, 1 / 24):
        fraction = np.divide(numerator, fraction, out=buffer)
        fraction += shifted
    return np.multiply(result, fraction, out=result)


def _sample_initial_values(
    spark: SparkSession, seeds: Iterable[int], size: int
) -> np.ndarray:
    """Sample one row of ``size`` initial values per seed, using the same random generator as MLlib."""
    mersenne_twister = spark._jvm.org.apache.commons.math3.random.MersenneTwister
    gamma = spark._jvm.breeze.stats.distributions.Gamma
    rand_basis = spark._jvm.breeze.stats.distributions.RandBasis
    seed_array = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    samples = []
    for seed in seeds:
        seed_array[0], seed_array[1] = struct.unpack(">ii", (seed % 2**64).to_bytes(8))
        samples.append(
            np.fromstring(
                gamma(100.0, 0.01, rand_basis(mersenne_twister(seed_array)))
                .sample(size)
                .mkString(" "),
                sep=" ",
            )
        )
    return np.array(samples)
