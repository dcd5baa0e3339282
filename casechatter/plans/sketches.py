"""Approximate aggregations using mergeable sketches, where exact results would shuffle the entire vocabulary.

Each task emits one fixed-size sketch per group, so shuffle size does not grow with tweet volume.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casechatter.functions.dates import partition_date, week_start
from casechatter.functions.text import has_country, is_eligible_tweet, words

# 2^13 HyperLogLog registers: a standard error of 1.2% in at most 8 KB.
REGISTER_BITS = 13
FOLLOWER_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch that tracks m of n input items has a count error of at most this factor times n / m.
_FREQUENT_ITEMS_ERROR = 3.5


def build_daily_word_sketches(tweets: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the words for each ``country`` and partition date (``day``)."""
    eligible = tweets.filter(is_eligible_tweet() & has_country()).select(
        "country", partition_date().alias("day"), "tweet"
    )
    tokens = eligible.select("country", "day", F.explode(words()).alias("word"))
    return tokens.groupBy("country", "day").agg(
        F.hll_sketch_agg("word", REGISTER_BITS).alias("sketch")
    )


def estimate_weekly_vocabulary(sketches: DataFrame) -> DataFrame:
    """Estimate ``distinct_words`` per country and week by merging the daily sketches."""
    by_country_week = sketches.groupBy(
        "country", week_start(F.col("day")).alias("week_start")
    )
    return by_country_week.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_words")
    )


def find_weekly_heavy_hitters(tweets: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the words that make up at least ``min_share`` of each week's words, with estimated counts.

    The error in a word's share is at most ``min_share / 8``. Filtering at ``0.75 * min_share``
    therefore keeps every heavy hitter and excludes every word below ``min_share / 2``.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (min_share / 8))
    max_results = math.ceil(2 / min_share)
    eligible = tweets.filter(is_eligible_tweet()).select(
        week_start(partition_date()).alias("week_start"), "tweet"
    )
    weekly_top_words = (
        eligible.select("week_start", F.explode(words()).alias("word"))
        .groupBy("week_start")
        .agg(
            F.call_function(
                "approx_top_k", "word", F.lit(max_results), F.lit(max_items_tracked)
            ).alias("heavy"),
            F.count("*").alias("total_words"),
        )
    )
    estimates = weekly_top_words.select(
        "week_start", F.inline("heavy").alias("word", "occurrences"), "total_words"
    )
    return estimates.filter(
        F.col("occurrences") >= 0.75 * min_share * F.col("total_words")
    )


def estimate_follower_quantiles(
    tweets: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median and upper quantiles of follower counts per country and week, within ``rank_error``."""
    quantiles = F.percentile_approx(
        "followers", list(FOLLOWER_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    weekly_quantiles = (
        tweets.filter(has_country() & (F.col("followers") >= 0))
        .groupBy("country", week_start(partition_date()).alias("week_start"))
        .agg(F.count("*").alias("tweets"), quantiles.alias("quantiles"))
    )
    quantile_exprs = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(FOLLOWER_QUANTILES)
    ]
    return weekly_quantiles.select("country", "week_start", "tweets", *quantile_exprs)
