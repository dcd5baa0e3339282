"""Named SQL views for dashboards and notebooks.

Views over catalog tables are persisted in the catalog; views over temporary views are also temporary.
Functions that register a single view also return it as a DataFrame.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from casechatter.plans.attention import cases_with_tweets
from casechatter.sources.dataset import resolve_source
from casechatter.storage.lake import Lake
from casechatter.storage.tables import CLEANED_REPORTS, COUNTRY_TOTALS, TWEET_SUMMARY

_COUNTRY_STATS_SQL = """
SELECT date, country,
       confirmed, greatest(confirmed - lag(confirmed) OVER series, 0) AS new_cases,
       deaths, greatest(deaths - lag(deaths) OVER series, 0) AS new_deaths,
       recovered, greatest(recovered - lag(recovered) OVER series, 0) AS new_recovered,
       confirmed - recovered - deaths AS active,
       coalesce(try_cast(try_divide(deaths, confirmed) * 100 AS decimal(5, 2)), 0.00) AS case_fatality_ratio
FROM (SELECT concat({month}, '-', {day}) AS date, country,
             sum(confirmed) AS confirmed, sum(deaths) AS deaths, sum(recovered) AS recovered
      FROM {source}
      GROUP BY country, {month}, {day})
WINDOW series AS (PARTITION BY country ORDER BY date)
"""

# Month and day are compared separately, so that the filter prunes partitions and row groups.
_COORDINATE_STATS_SQL = """
SELECT country, string({yesterday}) AS date, latitude, longitude,
       sum(confirmed) AS confirmed, sum(deaths) AS deaths, sum(recovered) AS recovered,
       sum(confirmed) - sum(deaths) - sum(recovered) AS active
FROM {source}
WHERE {month} = left(string({yesterday}), 7) AND {day} = right(string({yesterday}), 2)
  AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY country, latitude, longitude
"""

_TOP_HASHTAGS_SQL = """
SELECT country, day AS date, hashtag, position + 1 AS rank_no
FROM {source} LATERAL VIEW posexplode(top_hashtags) AS position, hashtag
WHERE length(country) = 2
"""


def register_country_stats(
    spark: SparkSession, source: str, name: str = "country_stats"
) -> DataFrame:
    """Register a view of totals, increases since the previous report, active cases and fatality ratio per country and date."""
    return _register_view(
        spark, name, source, _COUNTRY_STATS_SQL, **_resolve_date_columns(spark, source)
    )


def register_coordinate_stats(
    spark: SparkSession,
    source: str,
    name: str = "coordinate_stats",
    today: date | None = None,
) -> DataFrame:
    """Register a view of yesterday's totals per country and coordinate. ``today`` defaults to the date at query time."""
    yesterday = (
        f"DATE '{today - timedelta(days=1)}'"
        if today
        else "date_sub(current_date(), 1)"
    )
    return _register_view(
        spark,
        name,
        source,
        _COORDINATE_STATS_SQL,
        yesterday=yesterday,
        **_resolve_date_columns(spark, source),
    )


def register_top_hashtags(
    spark: SparkSession, summary_table: str, name: str = "top_hashtags"
) -> DataFrame:
    """Register a view that explodes the top hashtags into ranked rows, for two-letter country codes only."""
    return _register_view(spark, name, summary_table, _TOP_HASHTAGS_SQL)


def register_cases_with_tweets(
    spark: SparkSession,
    cases: str | DataFrame,
    tweets: str | DataFrame,
    name: str = "cases_with_tweets",
) -> DataFrame:
    """Register the join of cases and tweets across all days as a temporary view for interactive SQL."""
    cases_with_tweets(
        resolve_source(spark, cases), resolve_source(spark, tweets)
    ).createOrReplaceTempView(name)
    return spark.table(name)


def register_dashboard_views(lake: Lake, today: date | None = None) -> None:
    """Register the three dashboard views over the lake's tables in the lake's database."""
    register_country_stats(
        lake.spark, lake.table(COUNTRY_TOTALS).name, lake.name_of("country_stats")
    )
    register_coordinate_stats(
        lake.spark,
        lake.table(CLEANED_REPORTS).name,
        lake.name_of("coordinate_stats"),
        today,
    )
    register_top_hashtags(
        lake.spark, lake.table(TWEET_SUMMARY).name, lake.name_of("top_hashtags")
    )


def _resolve_date_columns(spark: SparkSession, source: str) -> dict[str, str]:
    prefix = "report_" if "report_month" in spark.table(source).columns else ""
    return {"month": f"{prefix}month", "day": f"{prefix}day"}


def _register_view(
    spark: SparkSession, name: str, source: str, template: str, **template_args: str
) -> DataFrame:
    view_type = (
        "TEMPORARY VIEW" if spark.catalog.getTable(source).isTemporary else "VIEW"
    )
    spark.sql(
        f"CREATE OR REPLACE {view_type} {name} AS {template.format(source=source, **template_args)}"
    )
    return spark.table(name)
