"""Queries on the raw tweet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casechatter.jobs.feed import FeedTable, parse_feed, quarantine_lines
from casechatter.plans.recovery import recover_broken_tweets
from casechatter.queries.inputs import list_archived_days, restored_inbox
from casechatter.sources.archive import restore_files
from casechatter.sources.dataset import read_table
from casechatter.sources.inbox import TweetInbox, folder_day
from casechatter.storage.lake import Lake
from casechatter.storage.scratch import create_scratch_folder
from casechatter.storage.tables import PARSED_TWEETS, QUARANTINED_LINES


def tweet_folder_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each daily partition in the catalog, then query the table for its file and line counts."""
    input_folder = restore_files(
        _read_tweet_lines(spark, data_dir), create_scratch_folder(spark, "inbox")
    )
    feed_table = FeedTable(Lake.temporary(spark), input_folder)
    feed_table.register()
    return feed_table.inventory()


def tweet_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the tweet files for all dates and return the typed table."""
    lake = Lake.temporary(spark)
    with restored_inbox(_read_tweet_lines(spark, data_dir)) as input_folder:
        parse_feed(lake, TweetInbox(spark, input_folder).days(), input_folder)
    return lake.read(PARSED_TWEETS)


def tweet_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table of invalid or malformed lines with their rejection reasons."""
    lake = Lake.temporary(spark)
    lines_df = _read_tweet_lines(spark, data_dir)
    quarantine_lines(
        lake, list_archived_days(lines_df, folder_day(F.col("file_path"))), lines_df
    )
    return lake.read(QUARANTINED_LINES).drop("day")


def broken_tweet_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover tweets split by embedded newlines, which the standard parser drops."""
    return recover_broken_tweets(_read_tweet_lines(spark, data_dir))


def _read_tweet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweet_lines")
