"""Test the numeric, date and text column expressions."""

import unicodedata
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from casechatter.functions import dates, numbers, text
from casechatter.session import settings
from tests.support.rows import (
    make_dataset_df,
    make_df,
    collect_sorted_rows,
    make_place_stats_row,
    tweet,
)


def evaluate_expression(spark, schema, expression, inputs) -> dict:
    """Map each input to the result of ``expression``. ``schema`` is the DDL string for the single input column."""
    df = make_df(spark, schema, [(value,) for value in inputs])
    return dict(df.select("*", expression).collect())


@pytest.mark.parametrize("ansi", [True, False])
def test_count_parsing_accepts_only_plain_decimals_and_truncates_fractions(spark, ansi):
    valid_cases = {
        "12": 12,
        "12.0": 12,
        "12.7": 12,
        "-0.9": 0,
        " +5 ": 5,
        "007": 7,
        "2147483647.9": 2**31 - 1,
    }
    invalid_inputs = [
        "2147483648",
        "1,204",
        "1e3",
        "12.",
        ".5",
        "\t1",
        "1\n",
        "NaN",
        "١٢",
        "null",
        " ",
        "",
        None,
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            evaluate_expression(
                spark, "v string", numbers.plain_count(F.col("v")), expected
            )
            == expected
        )


def test_float_parsing_accepts_only_plain_decimals_within_range(spark):
    expected = {"-1.5": -1.5, " 2 ": 2.0} | dict.fromkeys(
        ["1" + "0" * 39, "Infinity", "1.5f", "1e2"]
    )
    assert (
        evaluate_expression(
            spark, "v string", numbers.plain_float(F.col("v")), expected
        )
        == expected
    )


def test_integer_parsing_rejects_spaces_and_preserves_precision(spark):
    expected = {"+7": 7, "9007199254740993": 2**53 + 1} | dict.fromkeys(
        [" 7", "7.0", "9223372036854775808", ""]
    )
    assert (
        evaluate_expression(
            spark, "v string", numbers.parse_integer(F.col("v"), "bigint"), expected
        )
        == expected
    )


def test_floor_division_is_exact_across_bigint_range(spark):
    expected = {
        value: value // 3600
        for value in (0, 3599, 3600, -1, -3600, -3601, 2**63 - 1, -(2**63))
    }
    assert (
        evaluate_expression(
            spark, "v bigint", numbers.floor_div(F.col("v"), 3600), expected
        )
        == expected
    )


def test_update_timestamp_parses_four_formats_regardless_of_session_time_zone(spark):
    # This local time does not exist in Berlin because of the daylight saving transition.
    valid_inputs = [
        "2021-03-28 02:30:00",
        "2021-03-28T02:30:00",
        "3/28/21 2:30",
        "3/28/2021 2:30",
    ]
    invalid_inputs = [
        "2021-02-29 00:00:00",
        "2021-03-28 24:00:00",
        "2021-03-28 02:30:60",
        "28/3/21 2:30",
        "2021-03-28",
        "",
    ]
    expected = dict.fromkeys(
        valid_inputs, datetime(2021, 3, 28, 2, 30)
    ) | dict.fromkeys([*invalid_inputs, f" {valid_inputs[0]}"])
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert (
            evaluate_expression(
                spark, "v string", dates.parse_update_timestamp(F.col("v")), expected
            )
            == expected
        )


def test_weeks_start_on_wednesday(spark):
    wednesday = date(2020, 12, 30)
    expected = dict.fromkeys(dates.date_range(wednesday, date(2021, 1, 5)), wednesday)
    expected[date(2021, 1, 6)] = date(2021, 1, 6)
    assert (
        evaluate_expression(spark, "v date", dates.week_start(F.col("v")), expected)
        == expected
    )


def test_date_filter_spans_year_boundary_for_each_column_layout(spark):
    all_days = dates.date_range(date(2020, 11, 28), date(2021, 2, 3))
    week_days = dates.days_before(date(2021, 1, 6))
    stats_df = make_dataset_df(
        spark, "place_stats", [make_place_stats_row(day, 1) for day in all_days]
    )
    tweets_df = make_dataset_df(spark, "tweets", map(tweet, all_days))
    dates_df = make_df(spark, "day date", [(day,) for day in all_days])
    expected = [(day,) for day in week_days]
    assert (
        collect_sorted_rows(
            stats_df.filter(
                dates.build_date_filter(week_days, dates.REPORT_DATE_COLUMNS)
            ).select(dates.report_date())
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            tweets_df.filter(
                dates.build_date_filter(week_days, dates.PARTITION_DATE_COLUMNS)
            ).select(dates.partition_date())
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            dates_df.filter(dates.build_date_filter(week_days, ["day"]))
        )
        == expected
    )
    assert (
        collect_sorted_rows(dates_df.filter(dates.build_date_filter([], ["day"]))) == []
    )


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        dates.date_range(date(2021, 1, 2), date(2021, 1, 1))


def test_tokenization_splits_only_on_ascii_spaces(spark):
    expected = {
        " Stay  HOME! ": ["stay", "home!"],
        "ÉTÉ a\tb\xa0c": ["été", "a\tb\xa0c"],
        "": [],
        None: None,
    }
    assert (
        evaluate_expression(spark, "tweet string", text.words(), expected) == expected
    )


def test_hashtag_parsing_strips_outer_brackets_and_all_apostrophes(spark):
    expected = {
        "['One', 'it's', 'one']": ["one", "its", "one"],
        "[['a']]": ["[a]"],
        "'', 'a,b'": ["a,b"],
        "": [],
    }
    assert (
        evaluate_expression(spark, "hashtags string", text.parse_hashtags(), expected)
        == expected
    )


def test_untagged_sentinel_matches_as_case_sensitive_substring(spark):
    expected = {
        "None": False,
        "'NoneSuch'": False,
        None: False,
        "'nonesuch'": True,
        "": True,
    }
    assert (
        evaluate_expression(
            spark, "hashtags string", text.is_eligible_tweet(), expected
        )
        == expected
    )


def test_normalize_name_matches_unicode_decomposition(spark):
    def normalize_in_python(name):
        decomposed = unicodedata.normalize("NFD", name.strip(" "))
        return "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        ).lower()

    names = [
        " Côte d'Ivoire ",
        "ÅLAND",
        "Việt Nam",
        "Curac\u0327ao",
        "İzmir",
        "Føroyar",
        "Йемен",
        "\tRA",
        "",
    ]
    assert evaluate_expression(
        spark, "v string", text.normalize_name(F.col("v")), names
    ) == {name: normalize_in_python(name) for name in names}
