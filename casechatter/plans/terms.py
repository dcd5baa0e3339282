"""Most frequent words and hashtags per country.

Terms are counted with a map-side partial hash aggregation and ranked with a window whose limit is
also applied before the shuffle. The vocabulary is never collected on a single node, and all countries
and days are processed in the same few stages.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casechatter.functions.dates import partition_date, week_start
from casechatter.functions.text import (
    has_country,
    has_country_code,
    is_eligible_tweet,
    parse_hashtags,
    words,
)
from casechatter.operators.ranking import collect_in_rank_order, top_k
from casechatter.storage.scratch import materialize

DEFAULT_TOP_K = 10


def count_terms(
    tweets: DataFrame,
    group_keys: Mapping[str, Column],
    terms_by_kind: Mapping[str, Column],
) -> DataFrame:
    """Count ``occurrences`` per ``group_keys``, ``kind`` and ``term``, for several kinds of term in one pass.

    ``terms_by_kind`` maps each kind's name to an array column of the tweet's terms of that kind.
    """
    return (
        _explode_terms(tweets, group_keys, terms_by_kind)
        .groupBy(*group_keys, "kind", "term")
        .agg(F.count("*").alias("occurrences"))
    )


def rank_top_terms(
    counts: DataFrame,
    group_cols: Sequence[str],
    term_col: str = "term",
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return each group's top ``k`` terms by ``occurrences``, breaking ties in code point order."""
    return top_k(counts, group_cols, [F.col("occurrences").desc(), term_col], k)


def build_daily_summary(
    tweets: DataFrame, k: int = DEFAULT_TOP_K, with_words: bool = True
) -> DataFrame:
    """Return the ``tweets`` count, ``top_words`` and ``top_hashtags`` per ``country`` and ``day`` (as a string).

    Each tweet also emits one placeholder term of kind 'tweets', so a single scan computes all three.
    """
    terms_by_kind = (
        {"top_words": words(), "top_hashtags": parse_hashtags()}
        if with_words
        else {"top_hashtags": parse_hashtags()}
    )
    counts = count_terms(
        tweets.filter(is_eligible_tweet() & F.col("country").isNotNull()),
        {"country": F.col("country"), "day": partition_date()},
        {"tweets": F.array(F.lit("")), **terms_by_kind},
    )
    ranked = rank_top_terms(counts, ["country", "day", "kind"], k=k)
    return ranked.groupBy("country", F.col("day").cast("string").alias("day")).agg(
        F.max(F.when(F.col("kind") == "tweets", F.col("occurrences"))).alias("tweets"),
        *[
            collect_in_rank_order("term", keep=F.col("kind") == kind).alias(kind)
            for kind in terms_by_kind
        ],
    )


def weekly_top_terms(tweets: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Rank each country's top words and hashtags per week, recounting because daily top-k lists cannot be merged."""
    counts = count_terms(
        tweets.filter(is_eligible_tweet() & has_country()),
        {"country": F.col("country"), "week_start": week_start(partition_date())},
        {"word": words(), "hashtag": parse_hashtags()},
    )
    ranked = rank_top_terms(counts, ["country", "week_start", "kind"], k=k)
    return ranked.select(
        "country", "week_start", "kind", "rank_no", "term", "occurrences"
    )


def word_frequencies(tweets: DataFrame) -> DataFrame:
    """Count each word's ``occurrences`` and the number of ``tweets`` that contain it, per country."""
    tokenized = tweets.filter(
        is_eligible_tweet() & F.col("country").isNotNull()
    ).select("country", words().alias("words"))
    terms_by_kind = {"any": F.col("words"), "first": F.array_distinct("words")}
    tokens = _explode_terms(tokenized, {"country": F.col("country")}, terms_by_kind)
    return tokens.groupBy("country", F.col("term").alias("word")).agg(
        F.count_if(F.col("kind") == "any").alias("occurrences"),
        F.count_if(F.col("kind") == "first").alias("tweets"),
    )


def rank_words_by_tf_idf(tweets: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each country's top ``k`` words by TF-IDF ``score``, treating each country as one document."""
    tokens = tweets.filter(is_eligible_tweet() & has_country_code()).select(
        "country", F.explode(words()).alias("word")
    )
    counts = materialize(
        tokens.groupBy("country", "word").agg(F.count("*").alias("occurrences"))
    )
    num_countries = counts.select("country").distinct().count()
    scored = (
        counts.withColumn(
            "country_count", F.count("*").over(Window.partitionBy("word"))
        )
        .filter(F.col("country_count") < num_countries)
        .withColumn(
            "score",
            _tf_idf(F.col("occurrences"), F.col("country_count"), num_countries),
        )
    )
    ranked = top_k(scored, ["country"], [F.col("score").desc(), "word"], k)
    return ranked.select(
        "country", "rank_no", "word", "occurrences", "country_count", "score"
    )


def _explode_terms(
    tweets: DataFrame,
    group_keys: Mapping[str, Column],
    terms_by_kind: Mapping[str, Column],
) -> DataFrame:
    term_arrays = tweets.select(
        *[
            column.alias(name)
            for name, column in {**group_keys, **terms_by_kind}.items()
        ]
    )
    unpivoted = term_arrays.unpivot(
        list(group_keys), list(terms_by_kind), "kind", "terms"
    )
    return unpivoted.select(*group_keys, "kind", F.explode("terms").alias("term"))


def _tf_idf(term_freq: Column, doc_freq: Column, num_docs: int) -> Column:
    """Compute ``term_freq * ln(num_docs / doc_freq)`` so that mathematically equal scores give identical doubles.

    3 ln 2 and ln 8 can differ in the last bit, which would let rounding error break a tie. When the
    ratio is a perfect power, its exponent is therefore moved into the integer factor.
    """
    score = term_freq * F.ln(num_docs / doc_freq)
    for doc_count in range(1, num_docs):
        root, exponent = _to_root_and_exponent(Fraction(num_docs, doc_count))
        if exponent > 1:
            canonical_score = (term_freq * exponent) * F.ln(
                F.lit(root.numerator / root.denominator)
            )
            score = F.when(doc_freq == doc_count, canonical_score).otherwise(score)
    return score


def _to_root_and_exponent(ratio: Fraction) -> tuple[Fraction, int]:
    """Return the rational root and largest integer exponent such that ``root**exponent == ratio``."""
    for exponent in range(int(math.log2(ratio.numerator)), 1, -1):
        root = Fraction(
            round(ratio.numerator ** (1 / exponent)),
            round(ratio.denominator ** (1 / exponent)),
        )
        if root**exponent == ratio:
            return root, exponent
    return ratio, 1
