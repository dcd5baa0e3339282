"""Forecast each place's confirmed cases one week ahead.

Daily deltas are noisy: places skip reports, revise totals downwards and report backlogs in bulk. Each
delta is therefore clipped to a plausible range around the place's median. The last week's mean gives
the level, and half of the week-over-week change (on a log scale) is carried forward as the trend.
Everything is computed with column expressions on one row per place.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casechatter.functions.dates import (
    REPORT_DATE_COLUMNS,
    date_range,
    days_before,
    build_date_filter,
)
from casechatter.operators.series import median_of_sorted
from casechatter.plans.places import (
    PLACE_KEY,
    pivot_counts_by_day,
    get_daily_place_counts,
)

DAYS_PER_WEEK = 7
# Daily deltas are capped at factor * median delta + margin; any excess is treated as a reporting backlog.
BACKLOG_FACTOR, BACKLOG_MARGIN = 4, 3
# Week-over-week growth is clipped to [0.5, 2], then damped by this exponent.
MAX_GROWTH, TREND_DAMPING = 2.0, 0.5


def forecast_cases(stats: DataFrame, cutoff: date) -> DataFrame:
    """Return seven rows of ``day``, ``last_count`` and ``forecast`` for each place with a count on ``cutoff``.

    Rows after the cutoff are never read. A place without history is forecast to stay at its last count.
    """
    counts = F.col("counts")
    history_df = pivot_counts_by_day(
        stats, [*days_before(cutoff, 2 * DAYS_PER_WEEK), cutoff]
    ).filter(counts[2 * DAYS_PER_WEEK].isNotNull())
    daily_deltas = F.zip_with(
        F.slice(counts, 2, 2 * DAYS_PER_WEEK),
        F.slice(counts, 1, 2 * DAYS_PER_WEEK),
        lambda current, previous: current - previous,
    )
    upper_bound = (
        BACKLOG_FACTOR * F.greatest(median_of_sorted(F.col("sorted_rises")), F.lit(0))
        + BACKLOG_MARGIN
    )
    weekly_means = (
        history_df.select(
            *PLACE_KEY,
            counts[2 * DAYS_PER_WEEK].cast("int").alias("last_count"),
            daily_deltas.alias("rises"),
        )
        .withColumn("sorted_rises", F.sort_array(F.array_compact("rises")))
        .withColumn("ceiling", upper_bound)
        .withColumns(
            {
                "earlier": _clipped_mean(first=1),
                "recent": _clipped_mean(first=DAYS_PER_WEEK + 1),
            }
        )
    )
    weekly_growth = _clip(
        F.coalesce((F.col("recent") + 1) / (F.col("earlier") + 1), F.lit(1.0)),
        1 / MAX_GROWTH,
        MAX_GROWTH,
    )
    fitted_df = weekly_means.select(
        *PLACE_KEY,
        "last_count",
        F.coalesce("recent", "earlier", F.lit(0.0)).alias("level"),
        F.pow(weekly_growth, TREND_DAMPING / DAYS_PER_WEEK).alias("daily_growth"),
        F.explode(F.sequence(F.lit(1), F.lit(DAYS_PER_WEEK))).alias("ahead"),
    )
    # The level is centred on the middle of the last week, three days before the cutoff.
    cumulative_cases = F.aggregate(
        F.sequence(F.lit(1), "ahead"),
        F.col("last_count").cast("double"),
        lambda acc, step: acc
        + F.col("level") * F.pow("daily_growth", step + DAYS_PER_WEEK // 2),
    )
    return fitted_df.select(
        *PLACE_KEY,
        F.date_add(F.lit(cutoff), "ahead").alias("day"),
        "last_count",
        cumulative_cases.alias("forecast"),
    )


def evaluate_forecasts(
    forecasts: DataFrame, stats: DataFrame, cutoff: date
) -> DataFrame:
    """Compute the mean absolute error over the week after ``cutoff`` for the model and a no-change baseline."""
    holdout_dates = date_range(
        cutoff + timedelta(days=1), cutoff + timedelta(days=DAYS_PER_WEEK)
    )
    actual = F.col("confirmed").cast("double")
    return forecasts.join(
        get_daily_place_counts(
            stats.filter(build_date_filter(holdout_dates, REPORT_DATE_COLUMNS))
        ),
        [*PLACE_KEY, "day"],
    ).agg(
        F.count("*").alias("held_out_rows"),
        F.avg(F.abs(actual - F.col("forecast"))).alias("model_score"),
        F.avg(F.abs(actual - F.col("last_count"))).alias("baseline_score"),
    )


def _clipped_mean(first: int) -> Column:
    """Return the mean of one week of ``rises``, each clipped to [0, ``ceiling``], or null if all are null."""
    non_null_deltas = F.array_compact(F.slice("rises", first, DAYS_PER_WEEK))
    total = F.aggregate(
        non_null_deltas,
        F.lit(0.0),
        lambda acc, delta: acc + _clip(delta, 0.0, F.col("ceiling")),
    )
    return F.try_divide(total, F.size(non_null_deltas))


def _clip(value: Column, lower: float, upper: float | Column) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
