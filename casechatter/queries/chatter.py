"""Queries on the tweet table: summaries, words, hashtags and the hashtag co-occurrence graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casechatter.jobs.tweets import (
    count_rows_per_day,
    write_word_sketches,
    run_tweet_summary,
)
from casechatter.jobs.views import register_top_hashtags
from casechatter.plans import hashtags, network, quality, sketches, terms
from casechatter.queries.inputs import tweets, cast_tweet_count_to_int
from casechatter.storage.lake import Lake
from casechatter.storage.tables import TWEET_SUMMARY, WORD_SKETCHES


def daily_tweet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily summary job and return the tweet count and top ten words and hashtags per country and day."""
    lake = Lake.temporary(spark)
    run_tweet_summary(
        lake, count_rows_per_day(tweets(spark, data_dir)), tweets(spark, data_dir)
    )
    return cast_tweet_count_to_int(lake.read(TWEET_SUMMARY))


def top_hashtags_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard view of the top ten hashtags per country and day."""
    summary_df = terms.build_daily_summary(tweets(spark, data_dir), with_words=False)
    summary_df.createOrReplaceTempView("dataset_tweet_summary")
    return register_top_hashtags(spark, "dataset_tweet_summary")


def daily_tweet_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, filtered-out and duplicate tweets."""
    return quality.compute_tweet_volume(tweets(spark, data_dir))


def late_tweet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving tweets, whose partition date is later than their event date."""
    return quality.compute_delivery_delays(tweets(spark, data_dir))


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of every word per country."""
    return terms.word_frequencies(tweets(spark, data_dir))


def weekly_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten words and hashtags per country and week."""
    return terms.weekly_top_terms(tweets(spark, data_dir))


def distinctive_country_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each country's top ten words by TF-IDF."""
    return terms.rank_words_by_tf_idf(tweets(spark, data_dir))


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's ten fastest-growing hashtags relative to the previous week."""
    return hashtags.find_trending_tags(tweets(spark, data_dir))


def hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute follower-weighted hashtag reach over deduplicated tweets."""
    return hashtags.compute_tag_reach(tweets(spark, data_dir))


def top_hashtag_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days that a hashtag spends in a country's top ten."""
    return hashtags.find_top_tag_streaks(tweets(spark, data_dir))


def hashtag_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each international hashtag's country of origin and the time it took to reach a fifth country."""
    spread_df = hashtags.compute_tag_spread(tweets(spark, data_dir), milestone=5)
    return spread_df.withColumnRenamed("seconds_to_milestone", "seconds_to_fifth")


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring hashtag pairs and their association strength."""
    return network.compute_tag_cooccurrence(tweets(spark, data_dir))


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hashtags into communities: connected components of strongly co-occurring pairs."""
    return network.find_tag_communities(tweets(spark, data_dir))


def hashtag_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's PageRank in the co-occurrence graph."""
    return network.compute_tag_pagerank(tweets(spark, data_dir))


def frequent_hashtag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four hashtags."""
    return network.find_frequent_tag_sets(tweets(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count per country and week from stored daily sketches."""
    lake = Lake.temporary(spark)
    write_word_sketches(
        lake, count_rows_per_day(tweets(spark, data_dir)), tweets(spark, data_dir)
    )
    return sketches.estimate_weekly_vocabulary(lake.read(WORD_SKETCHES))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each week's most frequent words worldwide (heavy hitters) using a fixed-size sketch."""
    return sketches.find_weekly_heavy_hitters(tweets(spark, data_dir))


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of follower counts per country and week."""
    return sketches.estimate_follower_quantiles(tweets(spark, data_dir))
