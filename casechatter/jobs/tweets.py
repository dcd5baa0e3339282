"""Jobs that process a table of individual tweets partitioned by year, month and day."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casechatter.functions.dates import (
    PARTITION_DATE_COLUMNS,
    DateOrDates,
    normalize_dates,
    partition_date,
    build_date_filter,
)
from casechatter.jobs.ledger import Job, Ledger
from casechatter.plans.sketches import build_daily_word_sketches
from casechatter.plans.terms import build_daily_summary
from casechatter.session import settings
from casechatter.sources.dataset import resolve_source
from casechatter.storage.lake import Lake
from casechatter.storage.tables import COMPACT_TWEETS, TWEET_SUMMARY, WORD_SKETCHES

ROWS_PER_FILE = 100_000

# Target number of files per compaction task. At most one of them is partially filled.
_FILES_PER_TASK = 4
# Sketches a task holds in memory (80 MB at most) before falling back to sort-based aggregation.
_SKETCHES_PER_TASK = 10_000


def run_tweet_summary(
    lake: Lake, days: DateOrDates, source: str | DataFrame
) -> list[date]:
    """Run ``write_tweet_summary``, record the run in the ledger and return the days that had tweets to count.

    The remaining days are recorded as failed, so they remain due.
    """
    days = normalize_dates(days)
    with Ledger(lake).run(Job.TWEETS, days) as run:
        run.completed_days = write_tweet_summary(lake, days, source)
    return run.completed_days


def write_tweet_summary(
    lake: Lake, days: DateOrDates, source: str | DataFrame
) -> list[date]:
    """Write each country's tweet count, top words and top hashtags for ``days`` to ``tweet_summary``.

    Only those days' partitions of ``source`` are read, and a rerun overwrites their rows. Returns the
    days for which rows were written.
    """
    days, summary_table = normalize_dates(days), lake.table(TWEET_SUMMARY)
    summary_table.replace_days(
        build_daily_summary(_read_tweets(lake, days, source)), days
    )
    return normalize_dates(
        date.fromisoformat(row.day)
        for row in summary_table.read_days(days).select("day").distinct().collect()
    )


def write_word_sketches(lake: Lake, days: DateOrDates, source: str | DataFrame) -> None:
    """Write one mergeable word sketch per country and day to ``word_sketches``."""
    days = normalize_dates(days)
    with settings(
        lake.spark,
        {
            "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": _SKETCHES_PER_TASK
        },
    ):
        lake.table(WORD_SKETCHES).replace_days(
            build_daily_word_sketches(_read_tweets(lake, days, source)), days
        )


def compact_tweets(
    lake: Lake,
    source: str | DataFrame,
    days: DateOrDates | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Compact ``days`` (default: all) of ``source`` into ``compact_tweets`` and validate the row counts.

    Each day is salted across a number of tasks proportional to its size. Each task writes files of
    ``rows_per_file`` rows and at most one partial file, so a day never has more than twice the
    minimum number of files. A rerun overwrites the days it writes.
    """
    tweets = (
        resolve_source(lake.spark, source)
        if days is None
        else _read_tweets(lake, days, source)
    )
    expected_counts = count_rows_per_day(tweets)
    tasks_by_day = {
        day: math.ceil(row_count / (rows_per_file * _FILES_PER_TASK))
        for day, row_count in expected_counts.items()
    }
    num_tasks = F.element_at(
        F.create_map(
            *[F.lit(item) for entry in tasks_by_day.items() for item in entry]
        ),
        partition_date(),
    )
    # Hashing keeps the salt deterministic across task retries; the input partition id spreads duplicate rows.
    salt = (
        F.pmod(F.hash("tweet_id", "tweet_time", F.spark_partition_id()), num_tasks)
        if tasks_by_day
        else F.lit(0)
    )
    num_partitions = max(sum(tasks_by_day.values()), 1)
    repartitioned_df = tweets.withColumn("share", salt).repartition(
        num_partitions, *PARTITION_DATE_COLUMNS, "share"
    )

    table = lake.table(COMPACT_TWEETS)
    written_days = normalize_dates(expected_counts if days is None else days)
    with settings(lake.spark, {"spark.sql.files.maxRecordsPerFile": rows_per_file}):
        table.replace_days(repartitioned_df, written_days, already_sized=True)
    if (
        written_counts := count_rows_per_day(table.read_days(written_days))
    ) != expected_counts:
        mismatched_days = sorted(
            day
            for day in written_days
            if written_counts.get(day) != expected_counts.get(day)
        )
        raise RuntimeError(
            f"Compaction wrote other row counts than it read on {', '.join(map(str, mismatched_days))}"
        )


def describe_compacted_tweets(lake: Lake) -> DataFrame:
    """Return the row, distinct id, text character and file counts for each day of ``compact_tweets``."""
    compacted_df = lake.read(COMPACT_TWEETS)
    row_stats = compacted_df.groupBy(*PARTITION_DATE_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("tweet_id").alias("distinct_ids"),
        F.sum(F.zeroifnull(F.length("tweet"))).alias("text_chars"),
    )
    file_counts = compacted_df.groupBy(*PARTITION_DATE_COLUMNS).agg(
        F.count_distinct("_metadata.file_path").alias("file_count")
    )
    return row_stats.join(file_counts, list(PARTITION_DATE_COLUMNS)).select(
        partition_date().alias("day"),
        "row_count",
        "distinct_ids",
        "text_chars",
        "file_count",
    )


def count_rows_per_day(tweets: DataFrame) -> dict[date, int]:
    """Return the number of rows in each date partition."""
    counts = tweets.groupBy(*PARTITION_DATE_COLUMNS).count()
    return dict(counts.select(partition_date(), "count").collect())


def _read_tweets(lake: Lake, days: DateOrDates, source: str | DataFrame) -> DataFrame:
    return resolve_source(lake.spark, source).filter(
        build_date_filter(days, PARTITION_DATE_COLUMNS)
    )
