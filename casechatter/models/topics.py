"""Topic modelling of tweet text with latent Dirichlet allocation (LDA).

On a multilingual feed, plain LDA just separates the languages, whose shares per country are uninformative.
The vocabulary is therefore restricted to words that countries use at similar rates and that are not frequent
enough to be stop words, so no per-language stop word list is needed. The full vocabulary is kept in a table
that is joined to the tweets. The model uses feature hashing, so its size is independent of the vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casechatter.functions.dates import partition_date, week_start
from casechatter.functions.text import extract_distinct_tokens, has_country
from casechatter.models.lda import (
    LARGE_ARROW_BATCH_CONF,
    fit_topics,
    predict_dominant_topic,
    with_hashed_terms,
)
from casechatter.operators.joins import salted_join
from casechatter.operators.ranking import collect_in_rank_order, top_k
from casechatter.session import settings
from casechatter.storage.scratch import RollingCheckpoint, materialize

WORDS_PER_LABEL = 5
NUM_HASH_FEATURES = 1 << 16

MIN_TWEETS_PER_WORD = 10
MAX_SHARE_OF_TWEETS = 0.1
# Maximum distance between a word's country distribution and that of all tweets; see ``select_topic_vocabulary``.
MAX_COUNTRY_SKEW = 0.5

_COUNTRY_WEEK_COLUMNS = ["country", "week_start"]
# Fitting is CPU-intensive per row, so even a partition of a few kilobytes justifies its own task.
_SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"
}


def compute_topic_shares(
    tweets: DataFrame,
    topics: int = 12,
    passes: int = 15,
    features: int = NUM_HASH_FEATURES,
    seed: int = 1,
) -> DataFrame:
    """Return each ``topic`` with its ``top_words``, number of ``tweets`` and ``share`` per country and week.

    The model is fitted on all tweets, including those without a country. Each of the ``passes`` samples them
    with replacement at fraction 1.0, as MLlib does. A tweet is assigned its dominant topic, or a null topic
    if it has no vocabulary words. Shares sum to 1 per country and week. Increase ``features`` for a larger
    vocabulary to reduce hash collisions.
    """
    docs = tweets.select(
        "country",
        week_start(partition_date()).alias("week_start"),
        extract_distinct_tokens().alias("words"),
    )
    with RollingCheckpoint() as checkpoint, settings(
        tweets.sparkSession, _SMALL_PARTITION_CONF | LARGE_ARROW_BATCH_CONF
    ):
        docs = checkpoint.store(docs.withColumn("row", F.monotonically_increasing_id()))
        doc_words = docs.select(
            "row", *_COUNTRY_WEEK_COLUMNS, F.explode("words").alias("word")
        )
        doc_words = salted_join(
            doc_words, select_topic_vocabulary(docs), ["word"], "row", "semi"
        )
        # Add a null word per tweet so that tweets with no vocabulary words are not dropped.
        doc_words = doc_words.unionByName(docs.drop("words"), allowMissingColumns=True)
        docs = checkpoint.store(
            doc_words.groupBy("row", *_COUNTRY_WEEK_COLUMNS).agg(
                F.collect_list("word").alias("words")
            )
        )
        assignments = materialize(_with_topics(docs, topics, passes, features, seed))

    topic_counts = (
        assignments.filter(has_country())
        .groupBy(*_COUNTRY_WEEK_COLUMNS, "topic")
        .agg(F.count("*").alias("tweets"))
    )
    share = F.col("tweets") / F.sum("tweets").over(
        Window.partitionBy(*_COUNTRY_WEEK_COLUMNS)
    )
    labelled_df = topic_counts.join(
        materialize(_build_topic_labels(assignments)), "topic", "left"
    )
    return labelled_df.select(
        *_COUNTRY_WEEK_COLUMNS, "topic", "top_words", "tweets", share.alias("share")
    )


def select_topic_vocabulary(docs: DataFrame) -> DataFrame:
    """Return each ``word`` in ``words`` that is not too rare, too frequent or specific to a language or country.

    A word's skew is the squared distance between its country distribution and that of all tweets,
    divided by the squared norm of the latter. It is estimated from pairs of distinct tweets that have a
    country, so that sampling noise does not make rare words look skewed.
    """
    country_counts = materialize(
        docs.filter(has_country())
        .groupBy("country")
        .agg(F.count("*").alias("country_tweets"))
    )
    located_total, sum_of_squares = country_counts.agg(
        F.sum("country_tweets"), F.sum(F.pow("country_tweets", 2))
    ).first()
    corpus_sq_norm = F.lit(sum_of_squares / located_total**2 if located_total else None)

    occurrences = F.when(
        F.col("country_tweets").isNotNull(), F.col("count").cast("double")
    )
    word_stats = (
        docs.select("country", F.explode("words").alias("word"))
        .groupBy("word", "country")
        .count()
        .join(country_counts, "country", "left")
        .groupBy("word")
        .agg(
            F.sum("count").alias("tweets"),
            F.sum(occurrences).alias("located"),
            F.sum(occurrences * (occurrences - 1)).alias("same_country_pairs"),
            F.sum(occurrences * F.col("country_tweets") / located_total).alias(
                "agreement"
            ),
        )
    )
    located_count = F.col("located")
    word_sq_norm = F.try_divide(
        "same_country_pairs", located_count * (located_count - 1)
    )
    skew = F.zeroifnull(
        (word_sq_norm - 2 * F.col("agreement") / located_count + corpus_sq_norm)
        / corpus_sq_norm
    )
    is_in_frequency_range = F.col("tweets").between(
        MIN_TWEETS_PER_WORD, MAX_SHARE_OF_TWEETS * docs.count()
    )
    return materialize(
        word_stats.filter(is_in_frequency_range & (skew <= MAX_COUNTRY_SKEW)).select(
            "word"
        )
    )


def _with_topics(
    docs: DataFrame, topics: int, passes: int, features: int, seed: int
) -> DataFrame:
    has_words = F.size("words") > 0
    if docs.filter(has_words).isEmpty():
        return docs.withColumn("topic", F.lit(None).cast("int"))
    hashed_df = with_hashed_terms(docs, features)
    weights = fit_topics(hashed_df.filter(has_words), topics, passes, features, seed)
    return hashed_df.select(
        *docs.columns, predict_dominant_topic(docs.sparkSession, weights).alias("topic")
    )


def _build_topic_labels(assignments: DataFrame) -> DataFrame:
    """Return each ``topic`` with the most frequent words in its tweets joined into a ``top_words`` string."""
    word_counts = (
        assignments.select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    top_words = top_k(
        word_counts, ["topic"], [F.col("count").desc(), "word"], WORDS_PER_LABEL
    )
    return top_words.groupBy("topic").agg(
        F.array_join(collect_in_rank_order("word"), " ").alias("top_words")
    )
