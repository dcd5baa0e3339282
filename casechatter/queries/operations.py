"""Queries that run the scheduled jobs end to end, update the run ledger and maintain tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casechatter.functions.dates import report_date
from casechatter.jobs.ledger import Job, Ledger
from casechatter.jobs.places import upsert_places
from casechatter.jobs.schedule import NEVER, JobAttempt, Schedule, raise_on_failures
from casechatter.jobs.tweets import compact_tweets, describe_compacted_tweets
from casechatter.plans.cases import COUNT_COLUMNS
from casechatter.queries.inputs import (
    FIRST_DAY,
    LAST_DAY,
    read_country_lookup,
    place_stats,
    restored_inbox,
    tweets,
    cast_tweet_count_to_int,
)
from casechatter.sources.dataset import read_table
from casechatter.sources.inbox import parse_file_date, folder_day
from casechatter.storage.lake import Lake
from casechatter.storage.tables import (
    COUNTRY_TOTALS,
    CURRENT_PLACES,
    RUN_LEDGER,
    TWEET_SUMMARY,
    WEEKLY_JOIN,
)

# Default run date for the scheduled daily run.
SCHEDULE_TODAY = date(2021, 1, 8)
# Date (a Wednesday) of the weekly run that covers the last week of the analysis period.
LAST_RUN_DATE = LAST_DAY + timedelta(days=1)


def scheduled_day_run(
    spark: SparkSession, data_dir: str, today: date = SCHEDULE_TODAY
) -> DataFrame:
    """Run both daily jobs on the previous day's files and full outer join their outputs on country and day."""
    lake = Lake.temporary(spark)
    with _open_schedule(lake, data_dir, only=today - timedelta(days=1)) as scheduler:
        raise_on_failures(scheduler.run_day(today=today))
    joined_df = _read_country_totals(lake).join(
        _read_tweet_summary(lake), ["country", "day"], "full"
    )
    return joined_df.select(
        "country", "day", *COUNT_COLUMNS, "tweets", "top_words", "top_hashtags"
    )


def date_range_backfill(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_DAY,
    end: date = LAST_RUN_DATE,
) -> DataFrame:
    """Backfill the date range (all eight weeks by default) from the raw files and return the weekly table."""
    lake = Lake.temporary(spark)
    with _open_schedule(lake, data_dir) as scheduler:
        raise_on_failures(scheduler.backfill(start, end))
    return cast_tweet_count_to_int(lake.read(WEEKLY_JOIN))


def resume_unfinished_days(
    spark: SparkSession, data_dir: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Resume the daily runs not marked as completed in the run log and return their output per country."""
    lake = Lake.temporary(spark)
    Ledger(lake).add_updates(read_table(spark, data_dir, "run_updates"))
    with _open_schedule(lake, data_dir) as scheduler:
        attempts = scheduler.resume(start, end)
    raise_on_failures(attempts)

    cases_df = _read_country_totals(lake).select(
        "day", F.lit(Job.REPORTS.value).alias("etl"), "country", "confirmed"
    )
    tweet_counts_df = _read_tweet_summary(lake).select(
        "day", F.lit(Job.TWEETS.value).alias("etl"), "country", "tweets"
    )
    output_df = cases_df.unionByName(tweet_counts_df, allowMissingColumns=True)
    return (
        _attempts_to_df(spark, attempts)
        .join(output_df, ["day", "etl"])
        .withColumnRenamed("day", "job_date")
    )


def ledger_driven_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart from only the run log and the completed runs' output, and return the weekly table rows written."""
    lake = Lake.temporary(spark)
    Ledger(lake).add_updates(read_table(spark, data_dir, "run_updates"))
    with _open_schedule(lake, data_dir) as scheduler:
        scheduler.rebuild()
        attempts = scheduler.restart()
    raise_on_failures(attempts)

    weekly_attempts_df = _attempts_to_df(spark, attempts).filter(
        F.col("etl") == Job.WEEKLY.value
    )
    rewritten_df = cast_tweet_count_to_int(lake.read(WEEKLY_JOIN)).join(
        weekly_attempts_df, "day"
    )
    return rewritten_df.select(
        "run_date", "prior_status", "country", "day", "tweets", *COUNT_COLUMNS
    )


def run_ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the run log into the ledger and return the current record for each date and job."""
    lake = Lake.temporary(spark)
    Ledger(lake).merge(read_table(spark, data_dir, "run_updates"))
    return lake.read(RUN_LEDGER)


def place_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the append-only place stats into a table with one current row per place and report date."""
    lake = Lake.temporary(spark)
    upsert_places(lake, "place_stats", place_stats(spark, data_dir))
    return lake.read(CURRENT_PLACES)


def tweet_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the tweet table's files and return statistics for each day written."""
    lake = Lake.temporary(spark)
    compact_tweets(lake, tweets(spark, data_dir))
    return describe_compacted_tweets(lake)


@contextmanager
def _open_schedule(
    lake: Lake, data_dir: str, only: date | None = None
) -> Iterator[Schedule]:
    """Yield a scheduler over the archived report and tweet files, filtered to one date if ``only`` is set."""
    report_lines_df, tweet_lines_df = (
        read_table(lake.spark, data_dir, table)
        for table in ("report_lines", "tweet_lines")
    )
    if only:
        report_lines_df = report_lines_df.filter(
            parse_file_date(F.col("file_path")) == only
        )
        tweet_lines_df = tweet_lines_df.filter(folder_day(F.col("file_path")) == only)
    with restored_inbox(report_lines_df) as report_folder, restored_inbox(
        tweet_lines_df
    ) as tweet_folder:
        yield Schedule(
            lake, report_folder, tweet_folder, read_country_lookup(lake.spark, data_dir)
        )


def _attempts_to_df(spark: SparkSession, attempts: list[JobAttempt]) -> DataFrame:
    rows = [
        {"day": day, "etl": attempt.job, "prior_status": attempt.prior_status}
        for attempt in attempts
        for day in attempt.written_days
    ]
    schema = pa.schema(
        {"day": pa.date32(), "etl": pa.int32(), "prior_status": pa.string()}
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).fillna(
        NEVER, "prior_status"
    )


def _read_country_totals(lake: Lake) -> DataFrame:
    return lake.read(COUNTRY_TOTALS).withColumn("day", report_date())


def _read_tweet_summary(lake: Lake) -> DataFrame:
    return cast_tweet_count_to_int(lake.read(TWEET_SUMMARY)).withColumn(
        "day", F.col("day").cast("date")
    )
