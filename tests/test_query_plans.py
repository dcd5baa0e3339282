"""Tests for the physical plan properties that the queries need in order to scale."""

import io
import re
from contextlib import redirect_stdout
from datetime import date

import pytest

from casechatter.functions.dates import days_before
from casechatter.jobs.views import register_dashboard_views
from casechatter.plans.feed import parse_lines
from casechatter.plans.places import gap_filled_totals
from casechatter.plans.reports import clean_reports, parse_report_cells
from casechatter.plans.terms import build_daily_summary
from casechatter.queries.directory import discover_queries
from casechatter.queries.inputs import read_country_lookup, tweets
from casechatter.session import settings
from casechatter.sources import dataset
from casechatter.storage.tables import COUNTRY_TOTALS
from tests.support.rows import make_dataset_df, jan, make_place_stats_row

# Maximum number of shuffles allowed for each side-effect-free query.
EXPECTED_SHUFFLE_COUNTS = {
    "coordinate_stats_view": 1,
    "country_incidence": 1,
    "latest_place_snapshot": 1,
    "stale_report_audit": 1,
    "word_frequencies": 1,
    "approx_top_words": 1,
    "approx_follower_quantiles": 1,
    "country_stats_view": 2,
    "rolling_week_average": 2,
    "missing_report_days": 2,
    "place_daily_changes": 2,
    "case_spike_alerts": 2,
    "map_grid_totals": 2,
    "weekly_top_terms": 2,
    "hashtag_reach": 2,
    "hashtag_spread": 2,
    "trending_hashtags": 3,
    "top_hashtags_view": 3,
    "deaths_lag_regression": 3,
    "top_countries_per_day": 3,
}


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_plan_nodes(node_name: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_query_avoids_unscalable_operators_and_extra_shuffles(
    spark, small_dataset, name
):
    plan = get_query_plan(discover_queries()[name](spark, small_dataset))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)
    assert 1 <= count_plan_nodes("Exchange", plan) <= EXPECTED_SHUFFLE_COUNTS[name]


def test_daily_summary_scans_once_and_applies_top_n_limit_before_shuffle(
    spark, small_dataset
):
    plan = get_query_plan(build_daily_summary(tweets(spark, small_dataset)))
    assert count_plan_nodes("Scan", plan) == 1
    assert count_plan_nodes("WindowGroupLimit", plan) == 2
    assert "followers" not in plan


def test_country_stats_view_computes_all_deltas_in_one_window(spark, small_dataset):
    assert (
        count_plan_nodes(
            "Window",
            get_query_plan(
                discover_queries()["country_stats_view"](spark, small_dataset)
            ),
        )
        == 1
    )


def test_forward_fill_shuffles_weekly_rows_not_daily_rows_or_duplicates(spark):
    daily_rows = [
        make_place_stats_row(jan(day), day, state=str(place))
        for place in range(100)
        for day in range(4, 32)
    ]
    duplicate_key_rows = [
        make_place_stats_row(jan(4), count) for count in range(len(daily_rows))
    ]
    totals_df = gap_filled_totals(
        make_dataset_df(spark, "place_stats", daily_rows + duplicate_key_rows).coalesce(
            2
        )
    )
    assert len(totals_df.collect()) == 28
    shuffle_row_counts = [
        float(row_count)
        for row_count in re.findall(
            r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_query_plan(totals_df)
        )
    ]
    assert 0 < sum(shuffle_row_counts) < len(daily_rows) / 2


def test_coordinate_stats_view_prunes_partitions_to_yesterday(lake):
    register_dashboard_views(lake, today=date(2021, 1, 1))
    plan = get_query_plan(lake.spark.table(lake.name_of("coordinate_stats")))
    assert re.search(r"PartitionFilters: .*month#\d+ = 2020-12", plan)
    assert re.search(r"PartitionFilters: .*day#\d+ = 31", plan)


def test_report_load_shuffles_lines_once_and_respects_broadcast_threshold(
    spark, small_dataset
):
    cells_df = parse_report_cells(
        dataset.read_table(spark, small_dataset, "report_lines")
    )
    plan = get_query_plan(
        clean_reports(cells_df, read_country_lookup(spark, small_dataset))
    )
    assert count_plan_nodes("BroadcastHashJoin", plan) == 3
    assert len(re.findall(r"hashpartitioning\(.*file_path", plan)) == 1
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        assert "Broadcast" not in get_query_plan(
            clean_reports(cells_df, read_country_lookup(spark, small_dataset))
        )


def test_record_regex_is_evaluated_once_per_line(spark, small_dataset):
    records_df = parse_lines(
        dataset.read_table(spark, small_dataset, "tweet_lines")
    ).where("country = 'RA'")
    assert get_query_plan(records_df).count("regexp_replace(line_text") == 1


def test_table_read_has_no_shuffle_regardless_of_size(
    spark, small_dataset, large_dataset
):
    assert [
        count_plan_nodes("Exchange", get_query_plan(tweets(spark, dataset_dir)))
        for dataset_dir in (small_dataset, large_dataset)
    ] == [0, 0]
