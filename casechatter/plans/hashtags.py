"""Per-hashtag metrics: trends, streaks, reach and geographic spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casechatter.functions.dates import partition_date
from casechatter.functions.text import (
    parse_distinct_hashtags,
    has_country_code,
    is_eligible_tweet,
    parse_hashtags,
)
from casechatter.operators.ranking import top_k
from casechatter.operators.series import date_range_window, add_consecutive_run_id
from casechatter.plans.terms import DEFAULT_TOP_K, rank_top_terms


def explode_hashtags(
    tweets: DataFrame, *columns: Column | str, once_per_tweet: bool = True
) -> DataFrame:
    """Return one row per ``hashtag`` of each eligible tweet, along with the given tweet columns."""
    eligible_tweets = tweets.filter(is_eligible_tweet()).select(*columns, "hashtags")
    return eligible_tweets.withColumn(
        "hashtag",
        F.explode(parse_distinct_hashtags() if once_per_tweet else parse_hashtags()),
    ).drop("hashtags")


def count_daily_tags(tweets: DataFrame) -> DataFrame:
    """Count ``occurrences`` by two-letter ``country`` code, partition ``day`` and ``hashtag``."""
    occurrences = explode_hashtags(
        tweets.filter(has_country_code()),
        "country",
        partition_date().alias("day"),
        once_per_tweet=False,
    )
    return occurrences.groupBy("country", "day", "hashtag").agg(
        F.count("*").alias("occurrences")
    )


def rank_daily_top_tags(counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` tags per country and day from the output of ``count_daily_tags``."""
    ranked = rank_top_terms(counts, ["country", "day"], "hashtag", k)
    return ranked.select("country", "day", "rank_no", "hashtag", "occurrences")


def find_top_tag_streaks(
    tweets: DataFrame, k: int = DEFAULT_TOP_K, min_days: int = 2
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days on which a tag is in a country's top ``k``."""
    top_tags = add_consecutive_run_id(
        rank_daily_top_tags(count_daily_tags(tweets), k), ["country", "hashtag"]
    )
    streaks = top_tags.groupBy("country", "hashtag", "run_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").cast("int").alias("day_count"),
        F.min("rank_no").alias("best_rank"),
    )
    return streaks.filter(F.col("day_count") >= min_days).drop("run_id")


def find_trending_tags(
    tweets: DataFrame, k: int = DEFAULT_TOP_K, prior_days: int = 7
) -> DataFrame:
    """Return each day's top ``k`` tags by growth relative to their daily mean over the previous ``prior_days``.

    Daily counts use add-one smoothing, so a tag that goes from zero to two tweets does not rank first.
    """
    daily_counts = (
        explode_hashtags(tweets, partition_date().alias("day"))
        .groupBy("day", "hashtag")
        .agg(F.count("*").alias("tweets"))
    )
    prior_total = F.sum("tweets").over(date_range_window(["hashtag"], -prior_days, -1))
    with_baseline = daily_counts.withColumn("prior_tweets", F.zeroifnull(prior_total))
    smoothed_current = F.col("tweets") + 1
    smoothed_prior = F.col("prior_tweets") + prior_days
    # A scale of 25 distinguishes any two such ratios; doubles lack the precision from about 10^8 tweets.
    exact_ratio = smoothed_current.cast("decimal(38, 25)") / smoothed_prior.cast(
        "decimal(13, 0)"
    )
    ranked = top_k(
        with_baseline,
        ["day"],
        [exact_ratio.desc(), F.col("tweets").desc(), "hashtag"],
        k,
    )
    score = prior_days * smoothed_current / smoothed_prior
    return ranked.select(
        "day", "rank_no", "hashtag", "tweets", "prior_tweets", score.alias("score")
    )


def compute_tag_reach(tweets: DataFrame) -> DataFrame:
    """Count each tag's distinct ``tweets``, with the sum (``reach``) and maximum of their authors' follower counts."""
    occurrences = explode_hashtags(
        tweets.filter(F.col("tweet_id").isNotNull()),
        "tweet_id",
        "followers",
        once_per_tweet=False,
    )
    deduplicated = occurrences.groupBy("hashtag", "tweet_id").agg(
        F.greatest(F.max("followers"), F.lit(0)).alias("audience")
    )
    return deduplicated.groupBy("hashtag").agg(
        F.count("*").alias("tweets"),
        F.sum("audience").alias("reach"),
        F.max("audience").alias("largest_audience"),
    )


def compute_tag_spread(tweets: DataFrame, milestone: int = 5) -> DataFrame:
    """Return each tag's origin and time to reach ``milestone`` countries, omitting tags seen in fewer."""
    valid_tweets = tweets.filter(has_country_code() & F.col("tweet_time").isNotNull())
    occurrences = explode_hashtags(
        valid_tweets, "country", "tweet_time", once_per_tweet=False
    )
    first_seen = occurrences.groupBy("hashtag", "country").agg(
        F.min("tweet_time").alias("arrival")
    )
    window = Window.partitionBy("hashtag").orderBy("arrival", "country")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    milestone_time = F.lead("arrival", milestone - 1).over(window)
    spread = first_seen.select(
        "hashtag",
        F.col("country").alias("origin"),
        F.col("arrival").alias("first_time"),
        F.count("*").over(unbounded_window).alias("country_count"),
        F.try_subtract(milestone_time, "arrival").alias("seconds_to_milestone"),
        F.row_number().over(window).alias("position"),
    )
    return spread.filter(
        (F.col("position") == 1) & (F.col("country_count") >= milestone)
    ).drop("position")
