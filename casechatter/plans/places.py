"""Case metrics per place.

Reports have no place ID, so a place is keyed by country, state and coordinates. Reruns and
revisions produce several rows per place and date, which are deduplicated by taking the maximum count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casechatter.functions.dates import (
    REPORT_DATE_COLUMNS,
    days_before,
    build_date_filter,
    report_date,
    is_reported_on_or_before,
    parse_update_timestamp,
)
from casechatter.functions.numbers import non_negative_delta, zero_if_negligible
from casechatter.operators.series import (
    date_ordered_window,
    date_range_window,
    day_over_day_change,
    date_sequence,
    lead_by_days,
    median_of_sorted,
)
from casechatter.plans.cases import COUNT_COLUMNS, build_sum_aggregates

PLACE_KEY = ("country", "state", "latitude", "longitude")

_WEEKDAYS = list(range(7))


def has_coordinates() -> Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def get_daily_place_counts(
    stats: DataFrame, partition_by: Column | None = None
) -> DataFrame:
    """Return one row per place and report date (``day``) with a non-null ``confirmed`` count.

    ``partition_by`` must be an expression over the place key. Using it is much cheaper than repartitioning the result.
    """
    return _max_counts_per_day(
        stats.filter(F.col("confirmed").isNotNull()),
        "confirmed",
        partition_by=partition_by,
    )


def pivot_counts_by_day(stats: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return one row per place with a ``counts`` array ordered like ``days``, with nulls for missing counts.

    For a fixed set of dates this needs one shuffle, whereas a window over daily rows needs two.
    """
    filtered = stats.filter(
        build_date_filter(days, REPORT_DATE_COLUMNS) & has_coordinates()
    ).withColumn("day", report_date())
    daily_max_exprs = [
        F.max(F.when(F.col("day") == day, F.col("confirmed").cast("bigint")))
        for day in days
    ]
    return filtered.groupBy(*PLACE_KEY).agg(F.array(*daily_max_exprs).alias("counts"))


def compute_daily_changes(stats: DataFrame) -> DataFrame:
    """Compute each count's ``difference`` from the place's previous count, including downward corrections."""
    # A window cannot reuse a partitioning on float columns, so both the data and the window are partitioned by the
    # place hash. lag() needs no numeric day column, so ordering by the date offsets the row width the hash adds to the sort.
    place_hash = F.hash(*PLACE_KEY)
    place_window = date_ordered_window([place_hash, *PLACE_KEY]).orderBy("day")
    confirmed = F.col("confirmed").cast("bigint")
    previous_confirmed = F.lag("confirmed").over(place_window)
    return get_daily_place_counts(stats, partition_by=place_hash).withColumns(
        {
            "previous_day": F.lag("day").over(place_window),
            "difference": confirmed - previous_confirmed,
            "new_cases": non_negative_delta(confirmed, previous_confirmed),
        }
    )


def gap_filled_totals(stats: DataFrame) -> DataFrame:
    """Compute daily country totals, forward-filling the last count of any place that misses a report.

    To avoid expanding each place to one row per calendar day, deltas are summed per country and
    date, and the total is the cumulative sum of those deltas.
    """
    country_deltas = (
        compute_daily_changes(stats)
        .groupBy("country", "day")
        .agg(
            F.sum(F.coalesce("difference", "confirmed")).alias("change"),
            F.count_if(F.col("previous_day").isNull()).alias("new_places"),
            F.count("*").alias("reporting"),
        )
    )
    max_report_date = (
        stats.select(*REPORT_DATE_COLUMNS).distinct().agg(F.max(report_date())).scalar()
    )
    country_window = date_ordered_window(["country"])
    cumulative_window = country_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals = country_deltas.select(
        "country",
        F.col("day").alias("reported_on"),
        F.date_sub(F.lead("day").over(country_window), 1).alias("held_until"),
        F.sum("change").over(cumulative_window).alias("confirmed"),
        F.sum("new_places").over(cumulative_window).alias("places"),
        "reporting",
    ).withColumn("held_until", F.coalesce("held_until", max_report_date))
    reporting_places = F.when(
        F.col("day") == F.col("reported_on"), F.col("reporting")
    ).otherwise(0)
    return intervals.withColumn(
        "day", F.explode(date_sequence(F.col("reported_on"), F.col("held_until")))
    ).select(
        "country",
        "day",
        "confirmed",
        "places",
        (F.col("places") - reporting_places).alias("carried_places"),
    )


def get_latest_snapshot(stats: DataFrame, as_of: date) -> DataFrame:
    """Return each place's latest counts on or before ``as_of``, taken from a single row, and their age in days."""
    eligible = stats.filter(
        is_reported_on_or_before(as_of)
        & has_coordinates()
        & F.col("confirmed").isNotNull()
    )
    latest = eligible.groupBy(*PLACE_KEY).agg(
        F.max(F.struct(report_date().alias("day"), *COUNT_COLUMNS)).alias("row")
    )
    return latest.select(*PLACE_KEY, "row.*").withColumns(
        {
            "active": F.col("confirmed").cast("bigint")
            - F.col("deaths")
            - F.col("recovered"),
            "days_behind": F.datediff(F.lit(as_of), "day"),
        }
    )


def to_versioned_rows(stats: DataFrame) -> DataFrame:
    """Convert each row to one version of its place and date, in the schema that ``current_versions`` expects."""
    return stats.select(
        *PLACE_KEY,
        report_date().alias("day"),
        parse_update_timestamp(F.col("last_update")).alias("updated_at"),
        *COUNT_COLUMNS,
        F.lit(1).cast("bigint").alias("versions"),
    )


def latest_version_agg() -> Column:
    """Return an aggregate that selects the most recently updated version, breaking ties by highest counts."""
    return F.max(F.struct("updated_at", *COUNT_COLUMNS))


def current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version for each place and date, with the total number of ``versions``."""
    latest = versions.groupBy(*PLACE_KEY, "day").agg(
        latest_version_agg().alias("row"), *build_sum_aggregates("versions")
    )
    return latest.select(*PLACE_KEY, "day", "row.*", "versions")


def detect_spikes(
    stats: DataFrame,
    min_increase: int = 50,
    factor: float = 5,
    baseline_days: int = 14,
    min_history: int = 7,
) -> DataFrame:
    """Find the days on which a place's ``increase`` exceeds ``factor`` times its trailing median."""
    increases = get_daily_place_counts(stats).withColumn(
        "increase", day_over_day_change("confirmed", PLACE_KEY)
    )
    history = F.collect_list("increase").over(
        date_range_window(PLACE_KEY, -baseline_days, -1)
    )
    return (
        increases.withColumn("history", history)
        .filter(
            (F.col("increase") >= min_increase) & (F.size("history") >= min_history)
        )
        .select(
            *PLACE_KEY,
            "day",
            "increase",
            median_of_sorted(F.sort_array("history")).alias("baseline"),
        )
        .filter(F.col("increase") > factor * F.col("baseline"))
    )


def compute_doubling_times(
    stats: DataFrame, end: date, days: int = 14, min_points: int = 5
) -> DataFrame:
    """Compute each place's exponential ``growth_rate`` and doubling time over the ``days`` days ending on ``end``.

    The rate is the least-squares slope of the log count against the date, using positive counts only.
    """
    recent = stats.filter(
        build_date_filter(
            days_before(end + timedelta(days=1), days), REPORT_DATE_COLUMNS
        )
        & (F.col("confirmed") > 0)
    )
    slope = F.regr_slope(F.ln("confirmed"), F.datediff("day", F.lit(end)))
    fits = (
        get_daily_place_counts(recent)
        .groupBy(*PLACE_KEY)
        .agg(F.count("*").cast("int").alias("points"), slope.alias("slope"))
    )
    return (
        fits.filter(F.col("points") >= min_points)
        .select(
            *PLACE_KEY,
            "points",
            zero_if_negligible(F.col("slope")).alias("growth_rate"),
        )
        .withColumn(
            "doubling_days",
            F.when(F.col("growth_rate") > 0, math.log(2) / F.col("growth_rate")),
        )
    )


def compute_lagged_deaths_per_case(
    stats: DataFrame, lags: Sequence[int] = (0, 7, 14), min_pairs: int = 10
) -> DataFrame:
    """Compute the zero-intercept regression slope of new deaths on lagged new cases, per country and lag."""

    def daily_increase(count_col: str) -> Column:
        change = day_over_day_change(count_col, PLACE_KEY)
        return F.when(change < 0, 0).otherwise(change).cast("double")

    increases = _max_counts_per_day(stats, "confirmed", "deaths").withColumns(
        {"x": daily_increase("confirmed"), "y": daily_increase("deaths")}
    )
    deaths_by_lag = [
        F.struct(
            F.lit(lag).alias("lag_days"), lead_by_days("y", PLACE_KEY, lag).alias("y")
        )
        for lag in lags
    ]
    pairs = increases.select(
        "country", "x", F.array(*deaths_by_lag).alias("later")
    ).select("country", "x", F.inline("later"))
    x, y = F.col("x"), F.col("y")
    return (
        pairs.filter(x.isNotNull() & y.isNotNull())
        .groupBy("country", "lag_days")
        .agg(
            F.count("*").alias("pairs"),
            F.try_divide(F.sum(x * y), F.sum(x * x)).alias("deaths_per_case"),
        )
        .filter(F.col("pairs") >= min_pairs)
    )


def _max_counts_per_day(
    stats: DataFrame, *count_cols: str, partition_by: Column | None = None
) -> DataFrame:
    df = stats.filter(has_coordinates()).withColumn("day", report_date())
    if partition_by is not None:
        return _max_counts_via_weekly_buckets(df, count_cols, partition_by)
    return df.groupBy(*PLACE_KEY, "day").agg(
        *[F.max(count_col).alias(count_col) for count_col in count_cols]
    )


def _max_counts_via_weekly_buckets(
    df: DataFrame, count_cols: Sequence[str], partition_by: Column
) -> DataFrame:
    """Return the maximum ``count_cols`` per place and ``day``, partitioned by ``partition_by``, without all-null days.

    The place key is much wider than a count, so both shuffles use one row per place and week. The partition count is
    pinned to the session's setting: coalescing by the size of the weekly rows would give a task too many daily rows to sort.
    """

    def max_by_weekday(count_col: str) -> Column:
        return F.array(
            *[
                F.max(F.when(F.col("weekday") == weekday, F.col(count_col)))
                for weekday in _WEEKDAYS
            ]
        ).alias(count_col)

    df = df.withColumn("weekday", F.zeroifnull(F.weekday("day")))
    weekly = df.groupBy(*PLACE_KEY, F.date_sub("day", "weekday").alias("monday")).agg(
        *map(max_by_weekday, count_cols)
    )
    num_partitions = (
        df.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()
    )
    daily = weekly.repartition(num_partitions, partition_by).withColumn(
        "weekday", F.explode(F.lit(_WEEKDAYS))
    )
    daily_count_exprs = [
        F.get(count_col, "weekday").alias(count_col) for count_col in count_cols
    ]
    return daily.select(
        *PLACE_KEY, F.date_add("monday", "weekday").alias("day"), *daily_count_exprs
    ).dropna("all", subset=count_cols)
