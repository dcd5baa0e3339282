"""Tests for rankings that are sensitive to floating-point rounding errors."""

from datetime import date
from casechatter.plans.terms import rank_words_by_tf_idf
from tests.support.rows import make_dataset_df, collect_sorted_rows, tweet

DAY = date(2021, 1, 7)


def test_mathematically_equal_tf_idf_scores_tie(spark):
    # With 16 countries, tf=2 for a word used in 12 of them gives the same TF-IDF score as tf=1 for a word used in 9.
    rows = [tweet(DAY, country=f"{i:02}", tweet="all") for i in range(16)]
    rows += [tweet(DAY, country=f"{i:02}", tweet="a a c c") for i in range(12)]
    rows += [tweet(DAY, country=f"{i:02}", tweet="b") for i in range(9)]
    ranked_df = rank_words_by_tf_idf(make_dataset_df(spark, "tweets", rows)).filter(
        "country = '00'"
    )
    assert collect_sorted_rows(ranked_df, "rank_no", "word") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
