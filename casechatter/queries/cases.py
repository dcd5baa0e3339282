"""Queries on the loaded case data, aggregated by country, place and map grid cell."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from casechatter.jobs.views import register_coordinate_stats, register_country_stats
from casechatter.plans import cases, maps, places, quality
from casechatter.queries.inputs import FIRST_DAY, LAST_DAY, RUN_DATE, place_stats
from casechatter.sources.dataset import read_table

SNAPSHOT_DAY = RUN_DATE - timedelta(days=1)


def country_stats_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard view of totals, increases, active cases and fatality ratio per country."""
    return register_country_stats(
        spark, _register_stats_view(place_stats(spark, data_dir))
    )


def coordinate_stats_view(
    spark: SparkSession, data_dir: str, today: date = RUN_DATE
) -> DataFrame:
    """Return the dashboard map view of the previous day's totals per country and coordinate."""
    return register_coordinate_stats(
        spark, _register_stats_view(place_stats(spark, data_dir)), today=today
    )


def world_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global totals and daily increases."""
    return cases.compute_global_totals(place_stats(spark, data_dir))


def rolling_week_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling averages of new cases and deaths per country to smooth out day-of-week effects."""
    return cases.compute_rolling_averages(place_stats(spark, data_dir))


def weekly_case_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week growth in new cases per country."""
    return cases.compute_weekly_growth(place_stats(spark, data_dir))


def missing_report_days(
    spark: SparkSession, data_dir: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Find the report dates that have not been loaded for each country."""
    return cases.find_missing_days(place_stats(spark, data_dir), start, end)


def month_end_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up month-end totals at the state, country and global levels."""
    return cases.month_end_rollup(place_stats(spark, data_dir))


def country_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cases per 100,000 people for each country and day."""
    return cases.compute_incidence_rate(place_stats(spark, data_dir))


def place_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day changes per place, including corrections masked by country-level aggregation."""
    return places.compute_daily_changes(place_stats(spark, data_dir))


def gap_filled_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute country totals, forward-filling each place so that missing reports do not lower them."""
    return places.gap_filled_totals(place_stats(spark, data_dir))


def latest_place_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return the latest record for each place as of the given date, so the map has no gaps."""
    return places.get_latest_snapshot(place_stats(spark, data_dir), as_of)


def case_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a place's new cases spike far above its baseline."""
    return places.detect_spikes(place_stats(spark, data_dir))


def case_doubling_time(
    spark: SparkSession, data_dir: str, end: date = LAST_DAY
) -> DataFrame:
    """Compute each place's growth rate and doubling time over the last two weeks."""
    return places.compute_doubling_times(place_stats(spark, data_dir), end)


def deaths_lag_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate deaths per new case at lags of zero, one and two weeks."""
    return places.compute_lagged_deaths_per_case(place_stats(spark, data_dir))


def map_grid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily heat map totals per grid cell at three zoom levels."""
    return maps.compute_grid_totals(place_stats(spark, data_dir))


def outbreak_clusters(
    spark: SparkSession, data_dir: str, end: date = LAST_DAY
) -> DataFrame:
    """Find clusters of adjacent grid cells with rapid case growth in the last week."""
    return maps.outbreak_clusters(place_stats(spark, data_dir), end)


def stale_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify countries that repeatedly republish stale data."""
    return quality.count_stale_reports(place_stats(spark, data_dir))


def report_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that violate cross-field consistency rules, per country and rule."""
    return quality.count_rule_violations(place_stats(spark, data_dir))


def rerun_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate rows from reruns and revisions inflate each country's case counts."""
    return quality.find_duplicate_inflated_totals(place_stats(spark, data_dir))


def _register_stats_view(stats_df: DataFrame) -> str:
    stats_df.createOrReplaceTempView("dataset_place_stats")
    return "dataset_place_stats"


def place_neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each place with its nearest neighbour to flag bad coordinates and suggest missing countries."""
    return maps.check_nearest_neighbour_country(
        place_stats(spark, data_dir), read_table(spark, data_dir, "countries")
    )
