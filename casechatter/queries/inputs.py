"""Shared dataset readers, helpers and default dates for the queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casechatter.plans.countries import CountryList
from casechatter.sources.archive import restore_files
from casechatter.sources.dataset import read_table
from casechatter.storage.scratch import temporary_folder

# Inclusive bounds of the eight-week analysis period.
FIRST_DAY = date(2020, 11, 25)
LAST_DAY = date(2021, 1, 19)
# Default run date (a Wednesday) for the weekly job and dashboard queries; its week spans a year boundary.
RUN_DATE = date(2021, 1, 6)
# Models are trained on data up to and including this date and evaluated on the following week.
LAST_TRAINING_DAY = date(2021, 1, 12)


def place_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "place_stats")


def tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweets")


def read_country_lookup(spark: SparkSession, data_dir: str) -> CountryList:
    return CountryList(
        read_table(spark, data_dir, "countries"),
        read_table(spark, data_dir, "country_overrides"),
    )


@contextmanager
def restored_inbox(archive: DataFrame) -> Iterator[str]:
    """Restore archived files to a temporary input folder in shared scratch storage and yield its path."""
    with temporary_folder(archive.sparkSession, "inbox") as folder:
        yield restore_files(archive, folder)


def list_archived_days(archive: DataFrame, file_date_col: Column) -> list[date]:
    """Return the distinct non-null dates of the archived files."""
    days_df = archive.select("file_path").distinct().select(file_date_col.alias("day"))
    return [row.day for row in days_df.distinct().collect() if row.day]


def cast_tweet_count_to_int(df: DataFrame) -> DataFrame:
    """Cast ``tweets`` from the stored bigint to the int that the dashboards expect."""
    return df.withColumn("tweets", F.col("tweets").cast("int"))
