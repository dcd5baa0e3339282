"""Tests for loading report files and upserting their reissues. All files are synthetic."""

from datetime import date
from unittest import mock

import pytest
from casechatter.jobs.publishers import (
    describe_loads,
    register_expected_reports,
    load_due_reports,
)
from casechatter.jobs.reports import (
    audit_headers,
    load_reports,
    load_state_totals,
    upsert_reissued_reports,
)
from casechatter.plans.reports import LAYOUTS
from casechatter.session import settings
from casechatter.storage.tables import (
    CLEANED_REPORTS,
    COUNTRY_TOTALS,
    HEADER_ALERTS,
    REPORT_FILES,
    REPORTS_BY_COUNTRY,
    STATE_TOTALS,
)
from tests.support.faults import SimulatedShutdown, stopped_after_writing
from tests.support.rows import (
    make_archive_rows,
    make_dataset_df,
    write_files,
    make_df,
    collect_sorted_rows,
    list_parquet_files,
)

FIRST, SECOND = date(2021, 1, 1), date(2021, 1, 2)
EARLY_HEADER = LAYOUTS[1].header
SWAPPED_COLUMNS_HEADER = EARLY_HEADER.replace("Deaths,Recovered", "Recovered,Deaths")


def read_country_totals(lake) -> list[tuple]:
    return collect_sorted_rows(lake.read(COUNTRY_TOTALS), "day", "country", "confirmed")


def test_each_file_is_parsed_with_its_own_layout(lake, countries, tmp_path):
    district_line = '1,D,"The ""Free"", Port",raa,t,1.5,-2.5,30.9,n/a,,4,Key'
    files = {
        "1/01-01-2021.csv": [EARLY_HEADER, ",Nämland,t,10,1,2,ignored", "short"],
        "2/01-01-2021.csv": [
            f"\ufeff{LAYOUTS[2].header}",
            'S,"Quinter, North",t,20,2,3,1.5,-2.5',
        ],
        "3/01-01-2021.csv": [LAYOUTS[3].header, f"{district_line},9,9"],
        "4/01-01-2021.csv": [LAYOUTS[4].header, f"{district_line},0.5,0.25"],
        "5/01-01-2021.csv": [LAYOUTS[5].header, f"{district_line},1.5,#DIV/0!"],
    }
    load_reports(lake, FIRST, write_files(tmp_path, files), countries)
    district_values = ('The "Free", Port', "RA", "t", 1.5, -2.5, 30, None, None, 4)
    assert collect_sorted_rows(
        lake.read(CLEANED_REPORTS).drop("month", "day", "file_path", "issue_no")
    ) == [
        ("S", "QN", "t", 1.5, -2.5, 20, 2, 3, None, None, None),
        (*district_values, None, None),
        (*district_values, 0.5, 0.25),
        (*district_values, 1.5, None),
        ("null", "NA", "t", None, None, 10, 1, 2, None, None, None),
        ("short", "null", "null", *[None] * 8),
    ]


def test_deduplicates_per_file_but_keeps_distinct_districts_with_equal_values(
    lake, countries, tmp_path
):
    lines = [
        LAYOUTS[3].header,
        ",East,,RA,,,,1",
        ",East,,Ranbremia,,,,1",
        ",East,,RA,,,,1",
        ",West,,RA,,,,1",
    ]
    load_reports(
        lake,
        FIRST,
        write_files(
            tmp_path, {"a/01-01-2021.csv": lines, "b/01-01-2021.csv": lines[:2]}
        ),
        countries,
    )
    assert read_country_totals(lake) == [("01", "RA", 3)]


def test_file_with_unknown_header_is_flagged_without_blocking_other_files(
    lake, countries, tmp_path
):
    files = {
        "a/01-01-2021.csv": [EARLY_HEADER, ",RA,,1"],
        "b/01-01-2021.csv": [SWAPPED_COLUMNS_HEADER, ",RA,,100"],
    }
    load_reports(lake, FIRST, write_files(tmp_path, files), countries)
    assert read_country_totals(lake) == [("01", "RA", 1)]
    assert collect_sorted_rows(lake.read(REPORT_FILES), "verdict", "status") == [
        ("ok", "COMPLETED"),
        ("unknown_header", "FAILED"),
    ]


def test_unknown_header_alerts_only_once(lake, tmp_path, caplog):
    input_dir = write_files(
        tmp_path,
        {
            "01-02-2021.csv": [SWAPPED_COLUMNS_HEADER],
            "01-01-2021.csv": [SWAPPED_COLUMNS_HEADER],
            "notes.txt": ["hello"],
        },
    )
    audit_headers(lake, input_dir)
    audit_headers(lake, input_dir)
    assert collect_sorted_rows(lake.read(HEADER_ALERTS)) == [
        (SWAPPED_COLUMNS_HEADER, 2, "01-01-2021.csv", FIRST)
    ]
    assert caplog.text.count(SWAPPED_COLUMNS_HEADER) == 1


def test_load_can_fuzzy_match_misspelled_country_names(lake, countries, tmp_path):
    input_dir = write_files(
        tmp_path,
        {
            "01-01-2021.csv": [
                EARLY_HEADER,
                "a,Ranbremmia,,1",
                "b,Ranbr,,2",
                "c,Atlantis,,4",
            ]
        },
    )
    load_reports(lake, FIRST, input_dir, countries, search_names=True)
    assert read_country_totals(lake) == [("01", "Atlantis", 4), ("01", "RA", 3)]


def test_state_totals_load_is_idempotent(lake, countries, tmp_path):
    input_dir = write_files(
        tmp_path, {"01-01-2021.csv": [EARLY_HEADER, "N,RA,a,1", "N,RA,b,2", "n,RA,a,4"]}
    )
    for _ in range(2):
        load_state_totals(lake, FIRST, input_dir, countries)
    assert collect_sorted_rows(
        lake.read(STATE_TOTALS), "state", "confirmed", "deaths"
    ) == [("N", 3, None), ("n", 4, None)]


def test_upsert_handles_late_duplicate_invalid_and_interrupted_reissues(
    spark, lake, countries, tmp_path
):
    def make_reissue_rows(issue_no, *lines):
        return make_archive_rows({"a/01-01-2021.csv": lines}, issue_no=issue_no)

    original_files = {
        "a/01-01-2021.csv": [EARLY_HEADER, ",RA,,1", ",NA,,2"],
        "b/01-01-2021.csv": [EARLY_HEADER, ",RA,,10"],
        "a/01-02-2021.csv": [EARLY_HEADER, ",RA,,7"],
    }
    load_reports(
        lake, [FIRST, SECOND], write_files(tmp_path, original_files), countries
    )
    second_reissue = make_reissue_rows(2, EARLY_HEADER, ",RA,,200")
    with stopped_after_writing(CLEANED_REPORTS), pytest.raises(SimulatedShutdown):
        upsert_reissued_reports(
            lake, make_dataset_df(spark, "report_reissues", second_reissue), countries
        )
    upsert_reissued_reports(
        lake, make_dataset_df(spark, "report_reissues", second_reissue), countries
    )
    all_reissues = (
        make_reissue_rows(1, EARLY_HEADER, ",RA,,100")
        + second_reissue
        + make_reissue_rows(3, SWAPPED_COLUMNS_HEADER, ",RA,,300")
    )
    upsert_reissued_reports(
        lake, make_dataset_df(spark, "report_reissues", all_reissues), countries
    )

    assert read_country_totals(lake) == [("01", "RA", 210), ("02", "RA", 7)]
    assert collect_sorted_rows(lake.read(CLEANED_REPORTS), "confirmed", "issue_no") == [
        (7, 0),
        (10, 0),
        (200, 2),
    ]
    reissued_df = lake.read(REPORT_FILES).filter("issue_no > 0")
    assert collect_sorted_rows(reissued_df, "issue_no", "status") == [
        (1, "COMPLETED"),
        (2, "COMPLETED"),
        (3, "FAILED"),
    ]


def test_reissue_or_rerun_does_not_rewrite_other_date_partitions(
    spark, lake, countries, tmp_path
):
    def list_second_day_files() -> set:
        return {
            file
            for file in list_parquet_files(lake.folder)
            if file.parent.name == "day=02"
        }

    input_dir = write_files(
        tmp_path,
        {
            "01-01-2021.csv": [EARLY_HEADER, ",RA,,1"],
            "01-02-2021.csv": [EARLY_HEADER, ",RA,,7"],
        },
    )
    load_reports(lake, [FIRST, SECOND], input_dir, countries)
    files_before = list_second_day_files()
    load_reports(lake, FIRST, input_dir, countries)
    header_only_reissue = make_archive_rows(
        {"01-01-2021.csv": [EARLY_HEADER]}, issue_no=1
    )
    upsert_reissued_reports(
        lake, make_dataset_df(spark, "report_reissues", header_only_reissue), countries
    )
    assert read_country_totals(lake) == [("02", "RA", 7)]
    assert len(files_before) == 2 and list_second_day_files() == files_before


def test_new_and_late_files_are_appended_without_staging(
    spark, lake, countries, tmp_path
):
    register_expected_reports(
        lake,
        make_df(spark, "publisher string", [("a",), ("b",), ("c",), ("d",)]),
        FIRST,
    )
    late_files = {
        "b/01-01-2021.csv": [EARLY_HEADER, ",RA,,10", ",RA,,10", "", ",,,"],
        "c/01-01-2021.csv": [EARLY_HEADER],
    }
    with mock.patch(
        "casechatter.storage.lake.write_and_scan",
        side_effect=AssertionError("Rows were staged"),
    ):
        load_due_reports(
            lake,
            write_files(tmp_path, {"a/01-01-2021.csv": [EARLY_HEADER, ",RA,,1"]}),
            countries,
        )
        files_before = list_parquet_files(lake.table(CLEANED_REPORTS).folder)
        load_due_reports(lake, write_files(tmp_path, late_files), countries)

    assert files_before and files_before < list_parquet_files(
        lake.table(CLEANED_REPORTS).folder
    )
    assert read_country_totals(lake) == [("01", "RA", 11), ("01", "null", None)]
    assert collect_sorted_rows(
        describe_loads(lake),
        "publisher",
        "first_outcome",
        "outcome",
        "row_count",
        "confirmed",
    ) == [
        ("a", "loaded", "loaded", 1, 1),
        ("b", "missing", "loaded", 2, 10),
        ("c", "missing", "loaded", 0, None),
        ("d", "missing", "missing", 0, None),
    ]


def test_retrying_interrupted_late_file_load_overwrites_only_its_rows(
    spark, lake, countries, tmp_path
):
    register_expected_reports(
        lake, make_df(spark, "publisher string", [("a",), ("b",)]), FIRST
    )
    load_due_reports(
        lake,
        write_files(tmp_path, {"a/01-01-2021.csv": [EARLY_HEADER, ",RA,,1"]}),
        countries,
    )
    with stopped_after_writing(CLEANED_REPORTS), pytest.raises(SimulatedShutdown):
        load_due_reports(
            lake,
            write_files(
                tmp_path, {"b/01-01-2021.csv": [EARLY_HEADER, ",RA,,10", ",NA,,5"]}
            ),
            countries,
        )
    assert collect_sorted_rows(describe_loads(lake), "publisher", "outcome") == [
        ("a", "loaded"),
        ("b", "missing"),
    ]

    load_due_reports(
        lake,
        write_files(tmp_path, {"b/01-01-2021.csv": [EARLY_HEADER, ",RA,,20"]}),
        countries,
    )
    assert collect_sorted_rows(lake.read(CLEANED_REPORTS), "confirmed") == [(1,), (20,)]
    assert read_country_totals(lake) == [("01", "RA", 21)]


def test_load_treats_only_first_line_as_header_and_does_not_cache(
    spark, lake, countries, tmp_path
):
    data_lines = [f"{n},RA,,1" for n in range(200)]
    files = {
        "a/01-01-2021.csv": [EARLY_HEADER, *data_lines, EARLY_HEADER, ""],
        "b/01-01-2021.csv": ["", EARLY_HEADER, ",RA,,5"],
    }
    fail_on_persist = mock.patch.object(
        type(countries.countries), "persist", side_effect=AssertionError
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 300}), fail_on_persist:
        load_reports(lake, FIRST, write_files(tmp_path, files), countries)
    assert read_country_totals(lake) == [
        ("01", "Country/Region", None),
        ("01", "RA", 200),
    ]
    assert collect_sorted_rows(lake.read(REPORT_FILES), "header", "data_lines") == [
        ("", 2),
        (EARLY_HEADER, 201),
    ]


def test_oversized_country_name_loads_into_fallback_partition(
    lake, countries, tmp_path
):
    long_name = "é" * 300
    input_dir = write_files(
        tmp_path,
        {
            "01-01-2021.csv": [EARLY_HEADER, f",{long_name},,1"],
            "01-02-2021.csv": [EARLY_HEADER, ",RA,,2"],
        },
    )
    load_reports(lake, FIRST, input_dir, countries, by_country=True)
    load_reports(lake, SECOND, input_dir, countries)
    assert read_country_totals(lake) == [("01", long_name, 1), ("02", "RA", 2)]
    assert collect_sorted_rows(
        lake.read(REPORTS_BY_COUNTRY), "country", "country_name"
    ) == [("RA", "RA"), ("other", long_name)]
