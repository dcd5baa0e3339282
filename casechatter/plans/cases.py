"""Case metrics per country.

``stats`` is any table of cumulative counts with ``country``, ``month``, ``day`` and the count columns,
such as the cleaned reports or the country totals. Every plan first aggregates by country and date,
which benefits from partial aggregation before the shuffle. Windows then process one row per date,
even when the input is heavily skewed towards one country.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casechatter.functions.dates import REPORT_DATE_COLUMNS, report_date, week_start
from casechatter.functions.numbers import non_negative_delta, is_finite
from casechatter.operators.series import (
    date_ordered_window,
    date_range_window,
    date_sequence,
)
from casechatter.storage.scratch import materialize

COUNT_COLUMNS = ("confirmed", "deaths", "recovered")
INCIDENCE_RATE_SCALE = 100_000.0


def build_sum_aggregates(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its name. An all-null group sums to null."""
    return [F.sum(column).alias(column) for column in columns]


def compute_country_totals(stats: DataFrame) -> DataFrame:
    """Sum the counts by ``country`` and report date, returning the date as ``day``."""
    totals = stats.groupBy("country", *REPORT_DATE_COLUMNS).agg(
        *build_sum_aggregates(*COUNT_COLUMNS)
    )
    return totals.select("country", report_date().alias("day"), *COUNT_COLUMNS)


def add_daily_increases(totals: DataFrame) -> DataFrame:
    """Add ``new_cases`` and ``new_deaths`` since the country's previous report, regardless of date gaps."""
    window = date_ordered_window(["country"])
    return totals.withColumns(
        {
            "new_cases": non_negative_delta(
                F.col("confirmed"), F.lag("confirmed").over(window)
            ),
            "new_deaths": non_negative_delta(
                F.col("deaths"), F.lag("deaths").over(window)
            ),
        }
    )


def compute_global_totals(stats: DataFrame) -> DataFrame:
    """Compute daily totals and increases across all countries.

    Increases are computed per country first, so one country's downward correction cannot offset another's increase.
    """
    by_day = add_daily_increases(compute_country_totals(stats)).groupBy("day")
    totals = by_day.agg(
        F.count("*").alias("country_count"),
        *build_sum_aggregates("confirmed", "new_cases", "deaths", "new_deaths"),
    )
    return totals.withColumn(
        "fatality_percent", F.try_divide(100.0 * F.col("deaths"), "confirmed")
    )


def compute_rolling_averages(stats: DataFrame, days: int = 7) -> DataFrame:
    """Average daily new cases and deaths over the ``days`` calendar days ending on each report date."""
    window = date_range_window(["country"], 1 - days, 0)
    return add_daily_increases(compute_country_totals(stats)).select(
        "country",
        "day",
        F.count("*").over(window).cast("int").alias("days_reported"),
        (F.sum("new_cases").over(window) / days).alias("avg_new_cases"),
        (F.sum("new_deaths").over(window) / days).alias("avg_new_deaths"),
    )


def compute_weekly_growth(stats: DataFrame) -> DataFrame:
    """Compute each week's ``closing`` total, ``new_cases`` and week-over-week ratio of new cases (``growth``)."""
    weekly = (
        compute_country_totals(stats)
        .filter(F.col("confirmed").isNotNull())
        .groupBy("country", week_start(F.col("day")).alias("week_start"))
        .agg(F.max_by("confirmed", "day").alias("closing"))
    )
    window = Window.partitionBy("country").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(window)) == 7
    )
    increase = non_negative_delta(F.col("closing"), F.lag("closing").over(window))
    weekly = weekly.withColumn("new_cases", F.when(is_consecutive_week, increase))
    return weekly.withColumn(
        "growth", F.try_divide("new_cases", F.lag("new_cases").over(window))
    )


def find_missing_days(stats: DataFrame, start: date, end: date) -> DataFrame:
    """Return each country's missing dates from ``start`` to ``end``, with the previous and next report dates.

    Explodes the gaps between consecutive reports to avoid cross joining a calendar with the countries.
    """
    report_dates = (
        stats.select("country", *REPORT_DATE_COLUMNS)
        .distinct()
        .select("country", report_date().alias("day"))
    )
    window = date_ordered_window(["country"])
    adjacent_dates = report_dates.withColumns(
        {"previous": F.lag("day").over(window), "next": F.lead("day").over(window)}
    )
    gap_before = F.struct(
        F.col("previous").alias("last_reported"), F.col("day").alias("next_reported")
    )
    gap_after = F.struct(
        F.col("day").alias("last_reported"), F.col("next").alias("next_reported")
    )
    row_gaps = F.when(
        F.col("previous").isNull(), F.array(gap_before, gap_after)
    ).otherwise(F.array(gap_after))
    gap_start = F.greatest(F.date_add("last_reported", 1), F.lit(start))
    gap_end = F.least(F.date_sub("next_reported", 1), F.lit(end))
    gaps = adjacent_dates.select("country", F.inline(row_gaps))
    return gaps.select(
        "country",
        F.explode(date_sequence(gap_start, gap_end)).alias("day"),
        "last_reported",
        "next_reported",
    )


def month_end_rollup(stats: DataFrame) -> DataFrame:
    """Roll up month-end counts at the state, country and world ``level``.

    Counts are cumulative, so only each country's last report of the month is summed.
    """
    reports = stats.select("country", *REPORT_DATE_COLUMNS).distinct()
    last_reports = materialize(
        reports.groupBy("country", "month").agg(F.max("day").alias("day"))
    )
    level = (
        F.when(F.grouping("country") == 1, "world")
        .when(F.grouping("state") == 1, "country")
        .otherwise("state")
    )
    return (
        stats.join(last_reports, ["country", *REPORT_DATE_COLUMNS], "semi")
        .groupBy("month", "country", "state")
        .agg(*build_sum_aggregates(*COUNT_COLUMNS), F.count("*").alias("row_count"))
        .groupingSets(
            [["month", "country", "state"], ["month", "country"], ["month"]],
            "month",
            "country",
            "state",
        )
        .agg(level.alias("level"), *build_sum_aggregates(*COUNT_COLUMNS, "row_count"))
        .select("month", "level", "country", "state", *COUNT_COLUMNS, "row_count")
    )


def compute_incidence_rate(stats: DataFrame) -> DataFrame:
    """Compute cases per 100,000 people by country and day.

    Reports do not include population, so it is derived from each place's case count and rate.
    Weighting by population prevents small places with high rates from skewing the result.
    """
    rate = F.col("incidence_rate")
    valid_stats = stats.filter((F.col("confirmed") > 0) & (rate > 0) & is_finite(rate))
    implied_population = F.col("confirmed") * INCIDENCE_RATE_SCALE / rate
    totals = valid_stats.groupBy("country", *REPORT_DATE_COLUMNS).agg(
        F.count("*").alias("usable_rows"),
        *build_sum_aggregates("confirmed"),
        F.sum(implied_population).alias("population"),
    )
    return totals.select(
        "country",
        report_date().alias("day"),
        "usable_rows",
        "confirmed",
        "population",
        (INCIDENCE_RATE_SCALE * F.col("confirmed") / F.col("population")).alias(
            "incidence"
        ),
    )
