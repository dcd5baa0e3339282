"""Streaming jobs that maintain live tables from location-level case stats, optionally joined with tweets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casechatter.functions.dates import (
    REPORT_DATE_COLUMNS,
    partition_date,
    format_month,
    report_date,
    with_month_and_day,
)
from casechatter.functions.text import has_country, is_eligible_tweet
from casechatter.plans.cases import (
    COUNT_COLUMNS,
    compute_country_totals,
    build_sum_aggregates,
    add_daily_increases,
)
from casechatter.storage.lake import Lake, TableSpec
from casechatter.storage.tables import TOTAL_FIELDS
from casechatter.streaming.runner import merge_aggregates, run_stream

_COUNTRY_DAY_KEY = ("country", *REPORT_DATE_COLUMNS)

LIVE_COUNTRY_TOTALS = TableSpec(
    "live_country_totals",
    f"country string, {TOTAL_FIELDS}, month string, day string",
    partition_by=("month",),
    dated_by=REPORT_DATE_COLUMNS,
)
LIVE_COUNTRY_CHANGES = TableSpec(
    "live_country_changes",
    "country string, day date, confirmed bigint, new_cases bigint, deaths bigint, new_deaths bigint, month string",
    partition_by=("month",),
)
LIVE_JOIN_SIDES = TableSpec(
    "live_join_sides",
    f"country string, tweets bigint, report_rows bigint, {TOTAL_FIELDS}, month string, day string",
    partition_by=("month",),
    dated_by=REPORT_DATE_COLUMNS,
)
LIVE_JOIN = TableSpec(
    "live_join",
    f"country string, day date, tweets bigint, {TOTAL_FIELDS}, month string",
    partition_by=("month",),
)


def track_country_changes(
    lake: Lake, stats_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain per-country totals and daily increases in ``live_country_changes``.

    A late-arriving row also changes the next report's increase, however much later that report is. Every
    month from the earliest affected one onwards is therefore recomputed from the per-country daily totals.
    """
    totals_table = lake.table(LIVE_COUNTRY_TOTALS)
    changes_table = lake.table(LIVE_COUNTRY_CHANGES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if affected_months := merge_aggregates(
            totals_table,
            batch_id,
            batch_df,
            _COUNTRY_DAY_KEY,
            build_sum_aggregates(*COUNT_COLUMNS),
        ):
            changes_df = add_daily_increases(
                compute_country_totals(totals_table.read())
            ).withColumn("month", format_month(F.col("day")))
            changes_table.overwrite_partitions(
                changes_df.filter(F.col("month") >= affected_months[0])
            )

    return run_stream(
        lake,
        changes_table.spec.name,
        stats_df.select(*_COUNTRY_DAY_KEY, *COUNT_COLUMNS),
        process_batch,
        every,
    )


def track_cases_with_tweets(
    lake: Lake, stats_df: DataFrame, tweets: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the join of case totals and tweet counts in ``live_join``. Either side may arrive first.

    The streams are unioned and aggregated by country and day, which avoids the row-level state of a
    stream-stream join. A country and day appears in the output once both sides have contributed to it.
    """
    sides_table = lake.table(LIVE_JOIN_SIDES)
    joined_table = lake.table(LIVE_JOIN)
    case_rows_df = stats_df.select(
        *_COUNTRY_DAY_KEY, *COUNT_COLUMNS, F.lit(1).alias("report_rows")
    )
    eligible_df = tweets.filter(is_eligible_tweet() & has_country()).select(
        "country", partition_date().alias("date")
    )
    tweet_rows_df = with_month_and_day(eligible_df, F.col("date")).select(
        *_COUNTRY_DAY_KEY, F.lit(1).alias("tweets")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_months = merge_aggregates(
            sides_table,
            batch_id,
            batch_df,
            _COUNTRY_DAY_KEY,
            build_sum_aggregates("tweets", "report_rows", *COUNT_COLUMNS),
        )
        matched_df = sides_table.read().filter(
            F.col("month").isin(affected_months)
            & (F.col("tweets") > 0)
            & (F.col("report_rows") > 0)
        )
        joined_table.overwrite_partitions(matched_df.withColumn("day", report_date()))

    return run_stream(
        lake,
        joined_table.spec.name,
        case_rows_df.unionByName(tweet_rows_df, allowMissingColumns=True),
        process_batch,
        every,
    )
