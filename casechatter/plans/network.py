"""Hashtag co-occurrence analysis: pairs, frequent itemsets, communities and PageRank."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casechatter.functions.text import is_eligible_tweet, parse_hashtags
from casechatter.operators.graph import connected_components, page_rank
from casechatter.operators.itemsets import (
    build_baskets,
    find_frequent_itemsets,
    count_items,
    count_pairs,
    prune_long_baskets,
)
from casechatter.storage.scratch import materialize


def compute_tag_cooccurrence(
    tweets: DataFrame, min_cooccurrences: int = 2
) -> DataFrame:
    """Return co-occurring tag pairs with their joint and individual tweet counts and Jaccard similarity."""
    baskets = _collect_tag_baskets(tweets)
    tag_counts = materialize(
        count_items(baskets).filter(F.col("weight") >= min_cooccurrences)
    )
    return (
        count_pairs(prune_long_baskets(baskets, tag_counts))
        .toDF("hashtag_a", "hashtag_b", "together")
        .filter(F.col("together") >= min_cooccurrences)
        .join(tag_counts.toDF("hashtag_a", "tweets_a"), "hashtag_a")
        .join(tag_counts.toDF("hashtag_b", "tweets_b"), "hashtag_b")
        .select("hashtag_a", "hashtag_b", "together", "tweets_a", "tweets_b")
        .withColumn(
            "jaccard",
            F.col("together")
            / (F.col("tweets_a") + F.col("tweets_b") - F.col("together")),
        )
    )


def find_tag_communities(tweets: DataFrame, min_jaccard: float = 0.1) -> DataFrame:
    """Find campaigns as connected components of the tag similarity graph, each labelled by its smallest tag."""
    similar_pairs = compute_tag_cooccurrence(tweets).filter(
        F.col("jaccard") >= min_jaccard
    )
    components = connected_components(
        similar_pairs.select("hashtag_a", "hashtag_b").toDF("src", "dst")
    )
    return components.toDF("hashtag", "community", "community_size")


def compute_tag_pagerank(tweets: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each tag's PageRank in the co-occurrence graph, weighting edges by the number of shared tweets."""
    return page_rank(_collect_tag_baskets(tweets), iterations).withColumnRenamed(
        "item", "hashtag"
    )


def find_frequent_tag_sets(
    tweets: DataFrame,
    min_tweets: int = 3,
    min_support: Fraction = Fraction(1, 10_000),
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` tags; ``support`` is their fraction of all tagged tweets."""
    baskets = _collect_tag_baskets(tweets)
    tagged_tweet_count = baskets.agg(F.sum("weight")).first()[0] or 0
    itemsets = find_frequent_itemsets(
        baskets, max(min_tweets, math.ceil(tagged_tweet_count * min_support)), max_size
    )
    return itemsets.select(
        F.array_join("items", ", ").alias("hashtags"),
        F.size("items").alias("set_size"),
        F.col("weight").alias("tweets"),
        F.try_divide("weight", F.lit(tagged_tweet_count)).alias("support"),
    )


def _collect_tag_baskets(tweets: DataFrame) -> DataFrame:
    return build_baskets(tweets.filter(is_eligible_tweet()), parse_hashtags())
