"""Check tweet queries and tweet-case joins against hand-computed values. All tweets are synthetic."""

from math import log

from pytest import approx

from tests.support.rows import dec, jan, make_place_stats_row, tweet

NEW_YEAR_EPOCH_SECONDS = 1_609_459_200


def make_tweet_with_hashtags(tags: str, day=jan(1), **fields) -> dict:
    return tweet(day, hashtags=", ".join(f"'{tag}'" for tag in tags.split()), **fields)


def test_late_tweet_audit_buckets_by_calendar_day(answer):
    timestamps = (
        NEW_YEAR_EPOCH_SECONDS - 1,
        NEW_YEAR_EPOCH_SECONDS,
        NEW_YEAR_EPOCH_SECONDS + 86_399,
        NEW_YEAR_EPOCH_SECONDS + 86_400,
        None,
    )
    rows = [tweet(jan(1), tweet_time=timestamp) for timestamp in timestamps]
    lateness_buckets = [row[1:] for row in answer("late_tweet_audit", tweets=rows)]
    assert lateness_buckets == [(None, 1, 0.2), (-1, 1, 0.2), (0, 2, 0.4), (1, 1, 0.2)]


def test_daily_volume_counts_each_null_id_as_a_distinct_tweet(answer):
    rows = [
        tweet(jan(1), tweet_id=tweet_id, hashtags="") for tweet_id in (1, 1, None, None)
    ]
    rows += [
        tweet(jan(1), hashtags=None),
        make_tweet_with_hashtags("NoneSuch"),
        tweet(jan(1), country=None),
        tweet(jan(1), country=""),
    ]
    assert answer("daily_tweet_volume", tweets=rows) == [
        (None, jan(1), 1, 0, 0, 1, 1),
        ("", jan(1), 1, 0, 0, 1, 1),
        ("RA", jan(1), 6, 1, 1, 4, 3),
    ]


def test_hashtag_view_returns_top_ten_for_two_letter_country_codes(answer):
    top_hashtags = answer(
        "top_hashtags_view",
        tweets=[
            make_tweet_with_hashtags("k K a b c d e f g h i j"),
            make_tweet_with_hashtags("x", country="GBR"),
        ],
    )
    assert top_hashtags == sorted(
        ("RA", "2021-01-01", tag, rank)
        for rank, tag in enumerate("kabcdefghi", start=1)
    )


def test_word_frequencies_count_occurrences_and_tweets_separately(answer):
    rows = [tweet(day, tweet="Go  go go!\tx") for day in (dec(31), jan(1))] + [
        make_tweet_with_hashtags("None", tweet="go")
    ]
    assert answer("word_frequencies", tweets=rows) == [
        ("RA", "go", 4, 2),
        ("RA", "go!\tx", 2, 2),
    ]


def test_weekly_terms_week_spans_year_boundary_and_ends_on_tuesday(answer):
    rows = [
        make_tweet_with_hashtags("t", dec(30), tweet="b a"),
        make_tweet_with_hashtags("T", jan(5), tweet="B"),
        make_tweet_with_hashtags("", jan(6), tweet="a"),
    ]
    assert [
        row[1:]
        for row in answer(
            "weekly_top_terms",
            tweets=[*rows, make_tweet_with_hashtags("x", country="")],
        )
    ] == [
        (dec(30), "hashtag", 1, "t", 2),
        (dec(30), "word", 1, "b", 2),
        (dec(30), "word", 2, "a", 1),
        (jan(6), "word", 1, "a", 1),
    ]


def test_distinctive_words_exclude_words_used_in_every_country(answer):
    text_by_country = {"RA": "the tea tea", "NA": "the", "QN": "", "GBR": "tea"}
    rows = [
        tweet(jan(1), country=country, tweet=text)
        for country, text in text_by_country.items()
    ]
    assert answer("distinctive_country_words", tweets=rows) == [
        ("RA", 1, "tea", 2, 1, approx(2 * log(2)))
    ]


def test_trending_hashtags_use_seven_day_lookback_and_break_ties_by_tweet_count(answer):
    rows = [
        make_tweet_with_hashtags("new", dec(24)),
        make_tweet_with_hashtags("new", country=None),
    ]
    rows += [make_tweet_with_hashtags("old", dec(25))] * 7 + [
        make_tweet_with_hashtags("old old")
    ] * 3
    assert answer("trending_hashtags", tweets=rows)[2:] == [
        (jan(1), 1, "old", 3, 7, 2),
        (jan(1), 2, "new", 1, 0, 2),
    ]


def test_hashtag_streak_ends_on_day_without_rankings(answer):
    rows = [
        make_tweet_with_hashtags("a b", dec(31)),
        make_tweet_with_hashtags("b b a"),
        make_tweet_with_hashtags("a b", jan(3)),
        make_tweet_with_hashtags("aa b", jan(4)),
    ]
    assert [row[1:] for row in answer("top_hashtag_streaks", tweets=rows)] == [
        ("a", dec(31), jan(1), 2, 1),
        ("b", dec(31), jan(1), 2, 1),
        ("b", jan(3), jan(4), 2, 2),
    ]


def test_hashtag_reach_sums_max_followers_per_tweet_id(answer):
    ids_and_followers = [
        (1, 5),
        (1, 2**31 - 1),
        (2, 2**31 - 1),
        (3, -4),
        (4, None),
        (None, 9),
    ]
    rows = [
        make_tweet_with_hashtags("a A", tweet_id=tweet_id, followers=followers)
        for tweet_id, followers in ids_and_followers
    ]
    assert answer("hashtag_reach", tweets=rows) == [("a", 4, 2**32 - 2, 2**31 - 1)]


def test_hashtag_spread_measures_time_to_fifth_country(answer):
    countries_and_timestamps = [
        ("BB", 10),
        ("AA", 10),
        ("AA", 99),
        ("CC", 20),
        ("DD", 30),
        ("GBR", 1),
        ("GG", None),
    ]
    rows = [
        make_tweet_with_hashtags("wide narrow", country=country, tweet_time=timestamp)
        for country, timestamp in countries_and_timestamps
    ]
    rows += [
        make_tweet_with_hashtags("wide", country="EE", tweet_time=45),
        make_tweet_with_hashtags("wide", country="FF", tweet_time=50),
    ]
    assert answer("hashtag_spread", tweets=rows) == [("wide", "AA", 10, 6, 35)]


def test_community_edge_requires_two_cooccurrences_and_ten_percent_overlap(answer):
    rows = (
        [
            make_tweet_with_hashtags("c b"),
            make_tweet_with_hashtags("b a"),
            make_tweet_with_hashtags("x y"),
        ]
        * 2
        + [make_tweet_with_hashtags("c")] * 16
        + [make_tweet_with_hashtags("x")] * 19
        + [make_tweet_with_hashtags("p q")]
    )
    assert answer("hashtag_communities", tweets=rows) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
    ]


def test_star_graph_influence_matches_twenty_pagerank_iterations(answer):
    # Each iteration updates the hub's score h to 0.05 + 0.85 * (1 - h), converging from 1/3 to 18/37.
    hub_score = 18 / 37 + (1 / 3 - 18 / 37) * 0.85**20
    scores = answer(
        "hashtag_influence",
        tweets=[
            make_tweet_with_hashtags("a hub"),
            make_tweet_with_hashtags("b hub"),
            make_tweet_with_hashtags("alone"),
        ],
    )
    assert scores == [
        ("a", 1, approx((1 - hub_score) / 2)),
        ("b", 1, approx((1 - hub_score) / 2)),
        ("hub", 2, approx(hub_score)),
    ]


def test_join_coverage_counts_unmatched_days_and_tweets(answer):
    stats = [
        make_place_stats_row(dec(31), None),
        make_place_stats_row(jan(1), 1),
        make_place_stats_row(jan(1), 1, country=""),
    ]
    tweets = [
        tweet(jan(1)),
        tweet(jan(2)),
        tweet(jan(2)),
        make_tweet_with_hashtags("None", dec(31)),
        tweet(jan(1), country=""),
    ]
    assert answer("join_coverage", place_stats=stats, tweets=tweets) == [
        ("", 0, 1, 1, 1),
        ("RA", 1, 1, 1, 2),
    ]


def test_weekly_attention_is_tweets_per_thousand_new_cases(answer):
    stats = [
        make_place_stats_row(dec(29), 100),
        make_place_stats_row(dec(30), 500),
        make_place_stats_row(jan(1), 400),
        make_place_stats_row(jan(5), 500),
    ]
    tweets = [tweet(jan(2)), tweet(jan(6)), tweet(jan(2), country="NA")]
    expected = [("RA", dec(23), 0, 0, None), ("RA", dec(30), 500, 1, 2)]
    assert answer("weekly_attention", place_stats=stats, tweets=tweets) == expected


def test_lag_correlation_detects_one_day_lag_between_cases_and_tweets(answer):
    stats = [
        make_place_stats_row(day, total)
        for day, total in [(dec(31), 0), (jan(1), 10), (jan(2), 5), (jan(3), 25)]
    ]
    tweets = [tweet(jan(day)) for day in (1, 1, 2, 4, 4)]
    # Daily new cases are 10, 0, 20 and daily tweet counts are 2, 1, 0, 2.
    expected = [("RA", 0, 3, approx(-0.5)), ("RA", 1, 3, approx(1))]
    assert (
        answer("case_tweet_lag_correlation", place_stats=stats, tweets=tweets)
        == expected
    )


def test_week_with_same_new_cases_as_previous_week_is_not_rising(answer):
    stats = [
        make_place_stats_row(dec(22), 0),
        make_place_stats_row(dec(29), 10),
        make_place_stats_row(jan(5), 21),
        make_place_stats_row(jan(12), 32),
    ]
    tweets = (
        [make_tweet_with_hashtags("up few")] * 4
        + [make_tweet_with_hashtags("up", jan(6))]
        + [make_tweet_with_hashtags("", jan(12))] * 3
        + [make_tweet_with_hashtags("few", dec(29))]
    )
    assert answer("hashtags_in_rising_weeks", place_stats=stats, tweets=tweets) == [
        ("up", 4, 1, approx(1.6))
    ]


def test_chart_value_is_null_when_country_is_outside_top_ten(answer):
    daily_cases = [
        (dec(30), "RA", 1),
        (jan(5), "RA", 2),
        (jan(6), "RA", 3),
        *((jan(5), f"C{n}", 9) for n in range(10)),
    ]
    stats = [
        make_place_stats_row(day, cases, country=country)
        for day, country, cases in daily_cases
    ]
    chart_rows = answer(
        "top_countries_chart",
        place_stats=stats,
        tweets=[tweet(day, country=country) for day, country, _ in daily_cases],
    )
    assert len(chart_rows) == 33
    first_day_values = [("confirmed", 1), ("deaths", None), ("tweets", 1)]
    assert [row for row in chart_rows if row[1] == "RA"] == [
        (metric, "RA", value, *[None] * 6) for metric, value in first_day_values
    ]


def test_stream_hourly_counts_floor_timestamps_including_pre_epoch(answer):
    timestamps_and_followers = [(-1, -5), (0, None), (3599, 2), (None, 9)]
    rows = [
        tweet(jan(1), tweet_time=timestamp, followers=followers)
        for timestamp, followers in timestamps_and_followers
    ]
    assert answer("stream_hourly_tweet_counts", tweets=rows) == [
        ("RA", -3600, 1, -5),
        ("RA", 0, 2, 2),
    ]


def test_hashtag_burst_session_spans_gap_of_exactly_six_hours(answer):
    rows = [
        make_tweet_with_hashtags("a a", tweet_time=timestamp)
        for timestamp in (100, 100, 21_700, 43_301, 43_302)
    ]
    assert answer("stream_hashtag_bursts", tweets=rows) == [("a", 100, 21_700, 3)]


def test_stream_dedup_keeps_earliest_record_and_sorts_null_followers_last(answer):
    rows = [
        tweet(jan(1), followers=0),
        tweet(dec(31), followers=None),
        tweet(dec(31), followers=7, tweet=None),
    ]
    deduplicated_rows = answer(
        "stream_tweet_dedup", tweets=[*rows, tweet(jan(1), tweet_id=None)]
    )
    assert deduplicated_rows == [(1, dec(31), 0, None, "RA", 7, "'tag'", 3)]


def test_stream_join_preserves_null_totals(answer):
    stats = [make_place_stats_row(dec(31), None), make_place_stats_row(jan(1), 4)]
    tweets = [tweet(dec(31))] * 2 + [make_tweet_with_hashtags("None"), tweet(jan(2))]
    assert answer("stream_case_tweet_join", place_stats=stats, tweets=tweets) == [
        ("RA", dec(31), 2, None, None, None)
    ]
