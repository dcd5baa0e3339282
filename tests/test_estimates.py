"""Test the sketch-based approximate queries against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from casechatter.queries import chatter
from tests.support.compare import fetch_sql_rows

WORD_USES = "(SELECT country, week_start, unnest(words) AS word FROM counted)"


@pytest.fixture(params=["awkward_dataset", "large_dataset"])
def dataset(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_words_is_within_five_percent(spark, dataset):
    query = f"SELECT country, week_start, count(DISTINCT word) FROM {WORD_USES} WHERE country <> '' GROUP BY ALL"
    exact_counts = {
        (country, week): count
        for country, week, count in fetch_sql_rows(dataset, query)
    }
    estimates = chatter.approx_distinct_words(spark, dataset).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact_counts)
    for country, week, estimate in estimates:
        assert estimate == pytest.approx(exact_counts[country, week], rel=0.05, abs=2)


def test_approx_top_words_includes_all_heavy_hitters_and_no_infrequent_words(
    spark, dataset
):
    exact_counts, weekly_totals = Counter(), Counter()
    for week, word, count in fetch_sql_rows(
        dataset, f"SELECT week_start, word, count(*) FROM {WORD_USES} GROUP BY ALL"
    ):
        exact_counts[week, word] = count
        weekly_totals[week] += count

    estimates = chatter.approx_top_words(spark, dataset).collect()
    heavy_hitters = {
        (week, word)
        for (week, word), count in exact_counts.items()
        if count >= 0.002 * weekly_totals[week]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in estimates}
    for week, word, estimate, total in estimates:
        assert total == weekly_totals[week]
        assert exact_counts[week, word] >= 0.001 * total
        assert abs(estimate - exact_counts[week, word]) <= 0.001 * total


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, dataset):
    query = """
        SELECT country, week_start, list(followers ORDER BY followers)
        FROM all_tweets WHERE country <> '' AND followers >= 0 GROUP BY ALL
    """
    values_by_group = {
        (country, week): values
        for country, week, values in fetch_sql_rows(dataset, query)
    }
    estimates = chatter.approx_follower_quantiles(spark, dataset).collect()
    assert sorted(row[:2] for row in estimates) == sorted(values_by_group)
    for country, week, count, *quantiles in estimates:
        values, tolerance = values_by_group[country, week], 0.005 * count + 1
        assert count == len(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in values
            assert (
                bisect_left(values, estimate) + 1 - tolerance
                <= probability * count
                <= bisect_right(values, estimate) + tolerance
            )
