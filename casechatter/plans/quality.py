"""Data quality checks on the loaded tables: late-arriving, stale, inconsistent and filtered records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casechatter.functions.dates import (
    PARTITION_DATE_COLUMNS,
    REPORT_DATE_COLUMNS,
    epoch_day,
    partition_date,
    report_date,
    parse_update_timestamp,
)
from casechatter.functions.text import is_eligible_tweet
from casechatter.plans.cases import build_sum_aggregates
from casechatter.plans.maps import has_valid_coordinates
from casechatter.plans.places import (
    PLACE_KEY,
    to_versioned_rows,
    latest_version_agg,
    has_coordinates,
)

RATIO_TOLERANCE = 0.01


def compute_delivery_delays(tweets: DataFrame) -> DataFrame:
    """Count tweets by partition date and delivery delay in UTC days, with each delay's ``share`` of that date."""
    sent_day = epoch_day(F.col("tweet_time")).alias("sent")
    counts = tweets.groupBy(*PARTITION_DATE_COLUMNS, sent_day).agg(
        F.count("*").alias("tweets")
    )
    delays = counts.select(
        partition_date().alias("day"),
        (F.unix_date(partition_date()) - F.col("sent")).alias("days_late"),
        "tweets",
    )
    return delays.withColumn(
        "share", F.col("tweets") / F.sum("tweets").over(Window.partitionBy("day"))
    )


def compute_tweet_volume(tweets: DataFrame) -> DataFrame:
    """Count delivered, malformed, untagged, eligible and distinct eligible tweets per country and partition date.

    An eligible tweet without an ID cannot be deduplicated, so it counts as distinct.
    """
    distinct_id_count = F.count_distinct(F.when(is_eligible_tweet(), F.col("tweet_id")))
    null_id_count = F.count_if(is_eligible_tweet() & F.col("tweet_id").isNull())
    return tweets.groupBy("country", partition_date().alias("day")).agg(
        F.count("*").alias("delivered"),
        F.count_if(F.col("hashtags").isNull()).alias("unreadable"),
        F.count_if(F.col("hashtags").isNotNull() & ~is_eligible_tweet()).alias(
            "filtered"
        ),
        F.count_if(is_eligible_tweet()).alias("kept"),
        (distinct_id_count + null_id_count).alias("distinct_kept"),
    )


def count_stale_reports(stats: DataFrame, max_age_days: int = 2) -> DataFrame:
    """Count the rows last updated more than ``max_age_days`` before their report date, per country and date."""
    updated_at = parse_update_timestamp(F.col("last_update")).alias("updated")
    reports = stats.select(
        "country", report_date().alias("day"), "confirmed", updated_at
    )
    is_stale = F.datediff("day", F.col("updated").cast("date")) > max_age_days
    return reports.groupBy("country", "day").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("updated").isNull()).alias("unreadable_rows"),
        F.count_if(is_stale).alias("stale_rows"),
        F.coalesce(F.sum(F.when(is_stale, F.col("confirmed"))), F.lit(0)).alias(
            "stale_confirmed"
        ),
        F.max("updated").alias("newest_update"),
    )


def find_duplicate_inflated_totals(stats: DataFrame) -> DataFrame:
    """Find the countries and dates whose case totals are inflated by duplicate rows for a place.

    ``summed_confirmed`` is the total a dashboard shows for places with coordinates, and
    ``current_confirmed`` is the total after deduplicating to each place's latest version.
    """
    place_totals = (
        to_versioned_rows(stats.filter(has_coordinates()))
        .groupBy(*PLACE_KEY, "day")
        .agg(
            latest_version_agg().getField("confirmed").alias("current"),
            *build_sum_aggregates("confirmed", "versions"),
        )
    )
    country_totals = place_totals.groupBy("country", "day").agg(
        F.count("*").alias("places"),
        F.sum(F.col("versions") - 1).alias("surplus_rows"),
        F.sum("confirmed").alias("summed_confirmed"),
        F.sum("current").alias("current_confirmed"),
    )
    return country_totals.filter(F.col("surplus_rows") > 0)


def build_consistency_rules() -> dict[str, Column]:
    """Map each rule name to a predicate that is true for rows that violate the rule."""
    confirmed, deaths, recovered = (
        F.col(count_col).cast("bigint")
        for count_col in ("confirmed", "deaths", "recovered")
    )
    ratio_error = F.abs(
        F.col("case_fatality_ratio") - F.try_divide(100.0 * deaths, confirmed)
    )
    has_one_coordinate = F.col("latitude").isNull() != F.col("longitude").isNull()
    return {
        "negative_count": F.least(confirmed, deaths, recovered) < 0,
        "outcomes_exceed_cases": F.zeroifnull(deaths) + F.zeroifnull(recovered)
        > confirmed,
        "active_mismatch": F.col("active") != confirmed - deaths - recovered,
        "ratio_mismatch": (confirmed > 0) & (ratio_error > RATIO_TOLERANCE),
        "bad_position": has_one_coordinate
        | (has_coordinates() & ~has_valid_coordinates()),
    }


def count_rule_violations(stats: DataFrame) -> DataFrame:
    """Count violating rows per country and rule, with their first and last report dates."""
    rules = build_consistency_rules()
    violation_exprs = [
        F.count_if(is_violated).alias(rule_name)
        for rule_name, is_violated in rules.items()
    ]
    daily_violations = stats.groupBy("country", *REPORT_DATE_COLUMNS).agg(
        *violation_exprs
    )
    return (
        daily_violations.unpivot(
            ["country", *REPORT_DATE_COLUMNS], list(rules), "rule", "violations"
        )
        .filter(F.col("violations") > 0)
        .groupBy("country", "rule")
        .agg(
            F.sum("violations").alias("violations"),
            F.min(report_date()).alias("first_day"),
            F.max(report_date()).alias("last_day"),
        )
    )
