"""Queries that relate cases to tweets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casechatter.functions.dates import days_before
from casechatter.jobs.views import register_cases_with_tweets
from casechatter.jobs.weekly import export_week, join_week
from casechatter.plans import attention
from casechatter.queries.inputs import (
    RUN_DATE,
    place_stats,
    tweets,
    cast_tweet_count_to_int,
)
from casechatter.storage.database import Database
from casechatter.storage.lake import Lake
from casechatter.storage.scratch import is_local_mode
from casechatter.storage.tables import WEEKLY_JOIN

EXPORT_URL_CONF_KEY = "spark.casechatter.export.url"
EXPORT_TABLE = "weekly_cases_and_tweets"


def weekly_case_tweet_join(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return case totals and tweet counts per country for the seven days before the run date."""
    return cast_tweet_count_to_int(
        _run_weekly_pipeline(spark, data_dir, run_date)
        .read(WEEKLY_JOIN)
        .drop("run_date")
    )


def weekly_database_export(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Append the weekly join's rows to the database table and return the table's contents.

    The JDBC URL is read from the session's ``spark.casechatter.export.url``. If it is unset, a local
    session exports to an in-memory Derby database that is visible only to its own process.
    """
    jdbc_url = spark.conf.get(EXPORT_URL_CONF_KEY, None)
    if not jdbc_url and not is_local_mode(spark):
        raise RuntimeError(
            f"Set {EXPORT_URL_CONF_KEY} to a database that all executors can reach"
        )
    lake = _run_weekly_pipeline(spark, data_dir, run_date)
    database = Database(jdbc_url or f"jdbc:derby:memory:{lake.database};create=true")
    export_week(lake, run_date, database, EXPORT_TABLE)
    return cast_tweet_count_to_int(database.read(spark, EXPORT_TABLE))


def top_countries_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten countries by confirmed cases, with their death and tweet counts."""
    joined = register_cases_with_tweets(
        spark, place_stats(spark, data_dir), tweets(spark, data_dir)
    )
    return cast_tweet_count_to_int(attention.top_countries(joined))


def top_countries_chart(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the daily top ten countries for the week before the run date, as chart series."""
    week_dates = days_before(run_date)
    joined = attention.cases_with_tweets(
        place_stats(spark, data_dir), tweets(spark, data_dir), week_dates
    )
    return attention.chart_lines(attention.top_countries(joined), week_dates)


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unmatched countries and tweets that the inner join of cases and tweets drops."""
    return attention.join_coverage(
        place_stats(spark, data_dir), tweets(spark, data_dir)
    )


def weekly_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tweets per thousand new cases by country and week."""
    return attention.weekly_attention(
        place_stats(spark, data_dir), tweets(spark, data_dir)
    )


def case_tweet_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between new cases and tweet volume at lags of up to a week."""
    return attention.lag_correlation(
        place_stats(spark, data_dir), tweets(spark, data_dir)
    )


def hashtags_in_rising_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashtags that are used more often in weeks when a country's new cases are rising."""
    return attention.tags_in_rising_weeks(
        place_stats(spark, data_dir), tweets(spark, data_dir)
    )


def _run_weekly_pipeline(spark: SparkSession, data_dir: str, run_date: date) -> Lake:
    lake = Lake.temporary(spark)
    join_week(lake, run_date, place_stats(spark, data_dir), tweets(spark, data_dir))
    return lake
