"""Tests for table-to-table jobs: summary, compaction, upsert and views."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from casechatter.functions.dates import date_range, utc_today
from casechatter.jobs import views
from casechatter.jobs.places import upsert_places
from casechatter.jobs.tweets import (
    compact_tweets,
    describe_compacted_tweets,
    run_tweet_summary,
)
from casechatter.sources.dataset import read_table
from casechatter.storage.lake import Table
from casechatter.storage.tables import (
    COMPACT_TWEETS,
    CURRENT_PLACES,
    TWEET_SUMMARY,
    UNLOCATED_ROWS,
)
from tests.support.compare import assert_same_rows, fetch_sql_rows
from tests.support.rows import (
    make_dataset_df,
    collect_sorted_rows,
    make_place_stats_row,
    tweet,
)

FIRST, SECOND = date(2021, 1, 1), date(2021, 1, 2)


def test_summary_ranks_terms_by_count_then_code_point(spark, lake):
    rows = [
        tweet(FIRST, tweet="z Z 😷 ～ a b c d e f g h", hashtags="'B', 'a', 'b'"),
        tweet(FIRST, tweet="skipped", hashtags="None"),
        tweet(FIRST, tweet=None, hashtags="", country=""),
        tweet(FIRST, country=None),
    ]
    run_tweet_summary(lake, FIRST, make_dataset_df(spark, "tweets", rows))
    assert collect_sorted_rows(lake.read(TWEET_SUMMARY)) == [
        ("", "2021-01-01", 1, [], []),
        ("RA", "2021-01-01", 1, [*"zabcdefgh～"], ["b", "a"]),
    ]


def test_summary_reads_and_overwrites_only_the_requested_partition(spark, lake):
    source_table = lake.table(COMPACT_TWEETS)
    source_table.append(make_dataset_df(spark, "tweets", [tweet(FIRST), tweet(SECOND)]))
    run_tweet_summary(lake, [FIRST, SECOND], source_table.name)
    source_table.append(make_dataset_df(spark, "tweets", [tweet(FIRST)]))
    for file in Path(source_table.folder.bare_path).glob("*/*/day=02/*.parquet"):
        file.write_text("unreadable on purpose")
    run_tweet_summary(lake, FIRST, source_table.name)
    assert collect_sorted_rows(lake.read(TWEET_SUMMARY), "day", "tweets") == [
        ("2021-01-01", 2),
        ("2021-01-02", 1),
    ]


def test_compaction_preserves_rows_and_respects_rows_per_file(spark, lake):
    rows = [tweet(FIRST, tweet_id=tweet_id) for tweet_id in range(150)] + [
        tweet(FIRST, tweet_id=None)
    ] * 75
    source_df = make_dataset_df(
        spark, "tweets", [*rows, tweet(SECOND, tweet=None, country=None)]
    )
    for _ in range(2):
        compact_tweets(lake, source_df, rows_per_file=10)
    assert collect_sorted_rows(
        lake.read(COMPACT_TWEETS), *source_df.columns
    ) == collect_sorted_rows(source_df)

    file_row_counts = defaultdict(list)
    for file in Path(lake.table(COMPACT_TWEETS).folder.bare_path).glob(
        "year=2021/month=01/*/*.parquet"
    ):
        file_row_counts[file.parent.name].append(pq.ParquetFile(file).metadata.num_rows)
    assert file_row_counts["day=02"] == [1]
    assert (
        max(file_row_counts["day=01"]) == 10
        and 23 <= len(file_row_counts["day=01"]) <= 46
    )
    assert collect_sorted_rows(
        describe_compacted_tweets(lake), "day", "file_count"
    ) == [(FIRST, len(file_row_counts["day=01"])), (SECOND, 1)]


def test_compaction_stats_match_source_data(spark, lake, awkward_dataset):
    compact_tweets(lake, read_table(spark, awkward_dataset, "tweets"))
    reference_sql = "SELECT day, count(*), count(DISTINCT tweet_id), sum(length(tweet)), 1 FROM all_tweets GROUP BY day"
    assert_same_rows(
        describe_compacted_tweets(lake).collect(),
        fetch_sql_rows(awkward_dataset, reference_sql),
    )


def test_compaction_fails_on_row_count_mismatch(spark, lake, monkeypatch):
    monkeypatch.setattr(
        Table,
        "replace_days",
        lambda table, rows, days, already_sized: table.append(rows.limit(1)),
    )
    with pytest.raises(RuntimeError, match="2021-01-01"):
        compact_tweets(lake, make_dataset_df(spark, "tweets", [tweet(FIRST)] * 2))


def test_upsert_handles_out_of_order_and_replayed_batches(spark, lake):
    batches = {
        "revised": [
            make_place_stats_row(FIRST, 5, last_update="1/3/21 0:00"),
            make_place_stats_row(FIRST, 1, latitude=None),
        ],
        "first": [
            make_place_stats_row(FIRST, 9, last_update="2021-01-02 04:00:00"),
            make_place_stats_row(FIRST, 99),
            make_place_stats_row(SECOND, None),
        ],
    }
    for batch_name in ("revised", "first", "revised"):
        upsert_places(
            lake, batch_name, make_dataset_df(spark, "place_stats", batches[batch_name])
        )
    assert collect_sorted_rows(
        lake.read(CURRENT_PLACES), "day", "updated_at", "confirmed", "versions"
    ) == [
        (FIRST, datetime(2021, 1, 3), 5, 3),
        (SECOND, None, None, 1),
    ]
    assert collect_sorted_rows(lake.read(UNLOCATED_ROWS), "confirmed") == [(1,)]


def test_country_stats_view_clamps_negative_deltas_and_zeroes_invalid_ratios(spark):
    cases_and_deaths = [
        (0, 1),
        (800, 1),
        (700, None),
        (None, 3),
        (900, 9000),
        (1000, 125),
    ]
    rows = [
        make_place_stats_row(FIRST + timedelta(days=2 * i), cases, deaths=deaths)
        for i, (cases, deaths) in enumerate(cases_and_deaths)
    ]
    make_dataset_df(spark, "place_stats", rows).createOrReplaceTempView("figures")
    view_df = views.register_country_stats(spark, "figures", "figures_per_country")
    assert [
        tuple(row)
        for row in view_df.orderBy("date")
        .select("new_cases", "case_fatality_ratio")
        .collect()
    ] == [
        (0, Decimal("0.00")),
        (800, Decimal("0.13")),
        (0, Decimal("0.00")),
        (0, Decimal("0.00")),
        (0, Decimal("0.00")),
        (100, Decimal("12.50")),
    ]


def test_coordinate_stats_view_defaults_to_yesterday(spark):
    yesterday = utc_today() - timedelta(days=1)
    rows = [
        make_place_stats_row(yesterday, 5, latitude=signed_zero, deaths=1, recovered=1)
        for signed_zero in (0.0, -0.0)
    ] + [make_place_stats_row(FIRST, 9)]
    make_dataset_df(spark, "place_stats", rows).createOrReplaceTempView("figures")
    views.register_coordinate_stats(spark, "figures", "figures_per_coordinate")
    assert collect_sorted_rows(
        spark.sql("SELECT date, confirmed, active FROM figures_per_coordinate")
    ) == [(str(yesterday), 10, 6)]
