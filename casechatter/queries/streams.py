"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casechatter.functions.dates import report_date
from casechatter.plans.cases import COUNT_COLUMNS
from casechatter.queries.inputs import (
    read_country_lookup,
    restored_inbox,
    cast_tweet_count_to_int,
)
from casechatter.sources.dataset import read_table, stream_table
from casechatter.storage.lake import Lake
from casechatter.streaming import cases, files, tweets


def stream_tweet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the tweet files into the typed table, processing each line exactly once."""
    lake = Lake.temporary(spark)
    with restored_inbox(read_table(spark, data_dir, "tweet_lines")) as input_folder:
        files.ingest_tweets(lake, input_folder)
    return lake.read(files.LANDED_TWEETS)


def stream_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update country totals as report files of any layout arrive."""
    lake = Lake.temporary(spark)
    with restored_inbox(read_table(spark, data_dir, "report_lines")) as input_folder:
        files.track_report_totals(
            lake, input_folder, read_country_lookup(spark, data_dir)
        )
    return lake.read(files.LIVE_REPORT_TOTALS).select(
        "country", report_date().alias("day"), *COUNT_COLUMNS, "file_count"
    )


def stream_hourly_tweet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count tweets per country and event-time hour."""
    lake = Lake.temporary(spark)
    tweets.track_hourly_counts(lake, stream_table(spark, data_dir, "tweets"))
    return lake.read(tweets.HOURLY_COUNTS).drop("time_range")


def stream_daily_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the top ten hashtags per country and day."""
    lake = Lake.temporary(spark)
    tweets.track_top_tags(lake, stream_table(spark, data_dir, "tweets"))
    return lake.read(tweets.LIVE_TOP_TAGS)


def stream_tweet_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered tweets by tweet ID."""
    lake = Lake.temporary(spark)
    tweets.track_unique_tweets(lake, stream_table(spark, data_dir, "tweets"))
    columns = (
        "tweet_id",
        "day",
        "tweet_time",
        "tweet",
        "country",
        "followers",
        "hashtags",
        "deliveries",
    )
    return tweets.unique_tweets(lake).select(*columns)


def stream_hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each hashtag's usage into bursts of continuous activity."""
    lake = Lake.temporary(spark)
    tweets.track_tag_activity(lake, stream_table(spark, data_dir, "tweets"))
    return tweets.find_tag_bursts(lake.read(tweets.TAG_ACTIVITY))


def stream_country_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update totals and day-over-day increases per country, handling late-arriving rows."""
    lake = Lake.temporary(spark)
    cases.track_country_changes(lake, stream_table(spark, data_dir, "place_stats"))
    return lake.read(cases.LIVE_COUNTRY_CHANGES).drop("month")


def stream_case_tweet_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the join of the case and tweet streams."""
    lake = Lake.temporary(spark)
    stats_stream = stream_table(spark, data_dir, "place_stats")
    cases.track_cases_with_tweets(
        lake, stats_stream, stream_table(spark, data_dir, "tweets")
    )
    return cast_tweet_count_to_int(lake.read(cases.LIVE_JOIN).drop("month"))
