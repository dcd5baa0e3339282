"""Test the case statistics queries against hand-computed values. Weeks start on 23 and 30 December and 6 January."""

from datetime import date, datetime, timedelta
from math import inf, log, nan

from pytest import approx

from casechatter.session import settings
from tests.support.rows import dec, jan, make_place_stats_row

PLACE = ("RA", "null", 1.0, 1.0)


def make_daily_stats(start_date: date, counts: list[int], **fields) -> list[dict]:
    return [
        make_place_stats_row(start_date + timedelta(days=n), count, **fields)
        for n, count in enumerate(counts)
    ]


def test_coordinate_view_aggregates_states_and_keeps_out_of_range_coordinates(answer):
    rows = [
        make_place_stats_row(
            jan(5), 10, state=str(zero), deaths=1, recovered=2, latitude=zero
        )
        for zero in (0.0, -0.0)
    ]
    rows += [
        make_place_stats_row(jan(5), 7, latitude=200.0),
        make_place_stats_row(jan(5), 9, latitude=None),
        make_place_stats_row(jan(4), 9),
        make_place_stats_row(jan(6), 9),
    ]
    assert answer("coordinate_stats_view", place_stats=rows) == [
        ("RA", "2021-01-05", 0.0, 1.0, 20, 2, 4, 14),
        ("RA", "2021-01-05", 200.0, 1.0, 7, None, None, None),
    ]


def test_world_totals_do_not_offset_increases_with_corrections_from_other_countries(
    answer,
):
    rows = make_daily_stats(dec(31), [0, 30, 10], deaths=1) + [
        make_place_stats_row(dec(31), None, country="null")
    ]
    rows += [
        make_place_stats_row(jan(1), 10, country="NA"),
        make_place_stats_row(jan(2), 15, country="NA"),
        make_place_stats_row(jan(9), None),
    ]
    assert answer("world_daily_totals", place_stats=rows) == [
        (dec(31), 2, 0, 0, 1, 0, None),
        (jan(1), 2, 40, 30, 1, 0, 2.5),
        (jan(2), 2, 25, 5, 1, 0, 4.0),
        (jan(9), 1, None, 0, None, 0, None),
    ]


def test_rolling_average_uses_calendar_days_and_always_divides_by_seven(answer):
    rows = [
        make_place_stats_row(dec(27), 0, deaths=0),
        make_place_stats_row(dec(28), 14, deaths=7),
        make_place_stats_row(jan(3), 21),
        make_place_stats_row(jan(4), 20),
    ]
    assert answer("rolling_week_average", place_stats=rows) == [
        ("RA", dec(27), 1, 0, 0),
        ("RA", dec(28), 2, 2, 1),
        ("RA", jan(3), 2, 3, 1),
        ("RA", jan(4), 2, 1, 0),
    ]


def test_weekly_growth_requires_consecutive_weeks(answer):
    counts_by_day = {
        dec(1): 10,
        dec(2): 99,
        dec(8): 30,
        dec(14): 60,
        dec(15): None,
        dec(16): 50,
        dec(29): 55,
        jan(6): 70,
    }
    assert answer(
        "weekly_case_growth",
        place_stats=[make_place_stats_row(*item) for item in counts_by_day.items()],
    ) == [
        ("RA", date(2020, 11, 25), 10, None, None),
        ("RA", dec(2), 30, 20, None),
        ("RA", dec(9), 60, 30, 1.5),
        ("RA", dec(16), 50, 0, 0),
        ("RA", dec(23), 55, 5, None),
        ("RA", jan(6), 70, None, None),
    ]


def test_forward_fill_extends_to_latest_date_in_table(answer):
    rows = [
        make_place_stats_row(dec(30), 5),
        make_place_stats_row(dec(30), 7),
        make_place_stats_row(dec(31), None),
        make_place_stats_row(jan(1), 6),
        make_place_stats_row(dec(31), 100, state="late"),
    ]
    assert answer(
        "gap_filled_totals",
        place_stats=[
            *rows,
            make_place_stats_row(jan(2), 1, country="NA", latitude=None),
        ],
    ) == [
        ("RA", dec(30), 7, 1, 0),
        ("RA", dec(31), 107, 2, 1),
        ("RA", jan(1), 106, 2, 1),
        ("RA", jan(2), 106, 2, 2),
    ]


def test_forward_fill_spans_weeks_with_null_nan_and_signed_zero_keys(answer):
    rows = [
        make_place_stats_row(jan(3), 0, latitude=0.0),
        make_place_stats_row(jan(4), -2, latitude=-0.0),
        make_place_stats_row(jan(12), None, latitude=0.0),
    ] * 2
    rows += [
        make_place_stats_row(jan(day), day, country=None, state=None, longitude=nan)
        for day in (3, 18)
    ]
    assert answer("gap_filled_totals", place_stats=rows) == [
        (None, jan(3), 3, 1, 0),
        *[(None, jan(day), 3, 1, 1) for day in range(4, 18)],
        (None, jan(18), 18, 1, 0),
        ("RA", jan(3), 0, 1, 0),
        ("RA", jan(4), -2, 1, 0),
        *[("RA", jan(day), -2, 1, 1) for day in range(5, 19)],
    ]
    assert answer("gap_filled_totals", place_stats=[]) == []


def test_unparseable_date_sorts_first_when_ansi_mode_is_disabled(spark, answer):
    with settings(spark, {"spark.sql.ansi.enabled": False}):
        changes = answer(
            "place_daily_changes",
            place_stats=[
                make_place_stats_row(jan(4), 2, report_day="xx"),
                make_place_stats_row(jan(4), 5),
            ],
        )
    assert changes == [
        (*PLACE, None, 2, None, None, 0),
        (*PLACE, jan(4), 5, None, 3, 3),
    ]


def test_month_end_rollup_uses_latest_report_per_country(answer):
    rows = [
        make_place_stats_row(dec(30), 99, state="gone"),
        make_place_stats_row(dec(2), None, country="NA", deaths=1),
    ] + [make_place_stats_row(dec(31), 4)] * 2
    assert answer("month_end_rollup", place_stats=rows) == [
        ("2020-12", "country", "NA", None, None, 1, None, 1),
        ("2020-12", "country", "RA", None, 8, None, None, 2),
        ("2020-12", "state", "NA", "null", None, 1, None, 1),
        ("2020-12", "state", "RA", "null", 8, None, None, 2),
        ("2020-12", "world", None, None, 8, 1, None, 3),
    ]


def test_incidence_is_weighted_by_implied_population(answer):
    cases_and_rates = [
        (10, 1000.0),
        (10, 250.0),
        (0, 5.0),
        (9, 0.0),
        (9, inf),
        (9, nan),
        (9, None),
    ]
    rows = [
        make_place_stats_row(jan(1), cases, incidence_rate=rate)
        for cases, rate in cases_and_rates
    ]
    assert answer("country_incidence", place_stats=rows) == [
        ("RA", jan(1), 2, 20, 5000, 400)
    ]


def test_lag_regression_requires_ten_pairs_and_nonzero_new_cases(answer):
    rows = [
        make_place_stats_row(dec(25) + timedelta(days=n), 100 * n, deaths=3 * n)
        for n in range(18)
    ]
    rows += make_daily_stats(
        jan(1), [5] * 11, country="NA", deaths=1
    ) + make_daily_stats(jan(1), [5] * 10, country="QN", deaths=1)
    expected = [
        ("NA", 0, 10, None),
        ("RA", 0, 17, approx(0.03)),
        ("RA", 7, 10, approx(0.03)),
    ]
    assert answer("deaths_lag_regression", place_stats=rows) == expected


def test_missing_days_include_previous_and_next_report_dates_even_outside_range(answer):
    rows = [
        make_place_stats_row(date(2020, 11, 1), 1),
        *make_daily_stats(date(2020, 11, 26), [None] * 35),
        *make_daily_stats(jan(2), [1] * 17),
    ]
    assert answer("missing_report_days", place_stats=rows) == [
        ("RA", date(2020, 11, 25), date(2020, 11, 1), date(2020, 11, 26)),
        ("RA", dec(31), dec(30), jan(2)),
        ("RA", jan(1), dec(30), jan(2)),
        ("RA", jan(19), jan(18), None),
    ]


def test_daily_changes_skip_null_counts_and_include_corrections(answer):
    rows = [
        make_place_stats_row(dec(30), -1),
        make_place_stats_row(dec(31), None),
        make_place_stats_row(jan(2), 2**31 - 1),
        make_place_stats_row(jan(2), 3),
        make_place_stats_row(jan(3), 7),
    ]
    assert answer("place_daily_changes", place_stats=rows) == [
        (*PLACE, dec(30), -1, None, None, 0),
        (*PLACE, jan(2), 2**31 - 1, dec(30), 2**31, 2**31),
        (*PLACE, jan(3), 7, jan(2), 8 - 2**31, 0),
    ]


def test_latest_snapshot_takes_all_metrics_from_same_row(answer):
    rows = [
        make_place_stats_row(dec(31), 9, recovered=8),
        make_place_stats_row(dec(31), 9, deaths=0),
        make_place_stats_row(dec(31), 8, deaths=5, recovered=1),
    ]
    rows += [
        make_place_stats_row(dec(1), 50),
        make_place_stats_row(jan(5), None),
        make_place_stats_row(jan(6), 60),
    ]
    assert answer("latest_place_snapshot", place_stats=rows) == [
        (*PLACE, dec(31), 9, 0, None, None, 5)
    ]


def test_spike_alert_requires_fifty_cases_over_five_times_median_and_seven_prior_increases(
    answer,
):
    def make_spike_rows(
        state: str, daily_increase: int, days: int, spike: int
    ) -> list[dict]:
        return make_daily_stats(
            dec(28),
            [
                *(daily_increase * n for n in range(days + 1)),
                daily_increase * days + spike,
            ],
            state=state,
        )

    rows = make_spike_rows("spike", 9, 7, 50) + make_spike_rows("fivefold", 10, 7, 50)
    rows += make_spike_rows("small", 0, 7, 49) + make_spike_rows("short", 0, 6, 500)
    assert answer("case_spike_alerts", place_stats=rows) == [
        ("RA", "spike", 1.0, 1.0, jan(5), 50, 9)
    ]


def test_doubling_time_uses_calendar_days_and_requires_five_positive_counts(answer):
    rows = [
        make_place_stats_row(jan(6 + 3 * n), 2**n, state="a") for n in range(5)
    ] + [make_place_stats_row(jan(5), 900, state="a")]
    rows += make_daily_stats(jan(6), [7] * 5, state="b") + make_daily_stats(
        jan(6), [0, 1, 2, 3, 4], state="c"
    )
    assert answer("case_doubling_time", place_stats=rows) == [
        ("RA", "a", 1.0, 1.0, 5, approx(log(2) / 3), approx(3)),
        ("RA", "b", 1.0, 1.0, 5, 0, None),
    ]


def test_grid_cells_floor_negative_coordinates(answer):
    coordinates = [(-0.5, 3.9), (-4.0, 4.0), (0.0, 0.0), (90.5, 1.0), (nan, 1.0)]
    rows = [
        make_place_stats_row(jan(1), 5, latitude=latitude, longitude=longitude)
        for latitude, longitude in coordinates
    ]
    assert [row[1:] for row in answer("map_grid_totals", place_stats=rows)] == [
        (1, -4, 4, 1, 5, None),
        (1, -1, 3, 1, 5, None),
        (4, -4, 0, 1, 5, None),
        (4, -4, 4, 1, 5, None),
        (16, -16, 0, 2, 10, None),
    ]


def test_cells_with_five_percent_growth_cluster_diagonally_but_not_across_antimeridian(
    answer,
):
    final_counts = {
        (1.0, 1.0): 105,
        (1.5, 0.5): 200,
        (2.0, 0.5): 104,
        (9.0, 179.75): 110,
        (9.0, -180.0): 110,
    }
    rows = [
        make_place_stats_row(day, count, latitude=latitude, longitude=longitude)
        for (latitude, longitude), final_count in final_counts.items()
        for day, count in [(jan(12), 100), (jan(19), final_count)]
    ]
    assert answer("outbreak_clusters", place_stats=rows) == [
        (2, 2, 5, 2, 2, 2),
        (3, 1, 100, 2, 2, 2),
        (18, -360, 10, 18, -360, 1),
        (18, 359, 10, 18, 359, 1),
    ]


def test_row_is_stale_after_more_than_two_days(answer):
    timestamps = [
        "2020-12-30 00:00:00",
        "12/29/20 23:59",
        "2020-12-01T08:00:00",
        "2021-02-30 00:00:00",
    ]
    rows = [
        make_place_stats_row(jan(1), cases, last_update=timestamp)
        for cases, timestamp in zip([1, 10, None, 100], timestamps)
    ]
    assert answer("stale_report_audit", place_stats=rows) == [
        ("RA", jan(1), 4, 1, 2, 10, datetime(2020, 12, 30))
    ]


def test_consistency_rules_at_boundary_values(answer):
    rows = [
        make_place_stats_row(
            dec(1), 100, deaths=40, recovered=60, active=0, case_fatality_ratio=40.005
        ),
        make_place_stats_row(dec(1), 0, latitude=90.0, longitude=-180.0),
        make_place_stats_row(dec(2), 2**31 - 1, deaths=2**31 - 1, recovered=1),
        make_place_stats_row(dec(3), 100, deaths=-1, recovered=0, active=100),
        make_place_stats_row(
            dec(4), 100, deaths=40, case_fatality_ratio=40.02, latitude=None
        ),
        make_place_stats_row(
            jan(5),
            100,
            deaths=40,
            case_fatality_ratio=nan,
            latitude=None,
            longitude=None,
        ),
    ]
    assert [
        row[1:] for row in answer("report_consistency_check", place_stats=rows)
    ] == [
        ("active_mismatch", 1, dec(3), dec(3)),
        ("bad_position", 1, dec(4), dec(4)),
        ("negative_count", 1, dec(3), dec(3)),
        ("outcomes_exceed_cases", 1, dec(2), dec(2)),
        ("ratio_mismatch", 2, dec(4), jan(5)),
    ]


def test_duplicates_from_reruns_inflate_only_their_own_day(answer):
    rows = [make_place_stats_row(jan(1), 9, last_update="1/1/21 0:00")] * 2 + [
        make_place_stats_row(jan(1), 8, last_update="1/2/21 0:00")
    ]
    rows += [
        make_place_stats_row(jan(1), 100, state="once"),
        make_place_stats_row(jan(2), 5),
    ]
    assert answer("rerun_inflation_audit", place_stats=rows) == [
        ("RA", jan(1), 2, 2, 126, 108)
    ]


def test_streaming_increases_are_zero_when_current_or_previous_total_is_null(answer):
    rows = [
        make_place_stats_row(dec(29), 1, deaths=1),
        make_place_stats_row(dec(31), None, deaths=3),
        make_place_stats_row(jan(1), 5),
    ] + [make_place_stats_row(jan(4), 4)] * 2
    assert [row[1:] for row in answer("stream_country_changes", place_stats=rows)] == [
        (dec(29), 1, 0, 1, 0),
        (dec(31), None, 0, 3, 2),
        (jan(1), 5, 0, None, 0),
        (jan(4), 8, 3, None, 0),
    ]
