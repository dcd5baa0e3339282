"""Tests for input file discovery, line numbering and archive restoration. All file contents are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from casechatter.session import settings
from casechatter.sources.archive import restore_files
from casechatter.sources.inbox import ReportInbox, TweetInbox
from casechatter.sources.lines import list_files, scan_whole_files
from casechatter.storage.folders import Folder
from tests.support.faults import drop_cached_blocks
from tests.support.rows import (
    make_archive_rows,
    make_dataset_df,
    write_files,
    collect_sorted_rows,
)

DAY = date(2021, 1, 7)
LONG_FILE_LINES = [f"line {number}" if number % 7 else "" for number in range(1, 301)]


def expected_archive_rows(files) -> list[tuple]:
    return sorted(tuple(row.values()) for row in make_archive_rows(files))


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    files = {
        "a/01-07-2021.csv": LONG_FILE_LINES,
        "b c+é/01-07-2021.csv": ["only\rline"],
    }
    inbox = ReportInbox(spark, write_files(tmp_path / "in box", files, line_end="\r\n"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 300}), inbox.lines(
        DAY
    ) as lines_df:
        assert lines_df.selectExpr("spark_partition_id()").distinct().count() > 5
        assert collect_sorted_rows(lines_df) == expected_archive_rows(files)


def test_line_numbers_are_preserved_after_executor_loss_and_split_size_change(
    spark, tmp_path
):
    files = {"01-07-2021.csv": LONG_FILE_LINES}
    inbox = ReportInbox(spark, write_files(tmp_path, files))
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": 300}
    ), inbox.lines() as lines_df:
        drop_cached_blocks(spark)
        with settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
            assert collect_sorted_rows(lines_df) == expected_archive_rows(files)


def test_reads_only_files_for_requested_dates(spark, tmp_path):
    paths = [
        "a/01-07-2021.csv",
        "a/b/01-08-2021.csv",
        "a/01-07-2021.csv.bak",
        "a/02-30-2021.csv",
    ]
    inbox = ReportInbox(spark, write_files(tmp_path, dict.fromkeys(paths, ["x"])))
    assert inbox.days() == [DAY, date(2021, 1, 8)]
    with inbox.lines(DAY) as lines_df:
        assert collect_sorted_rows(lines_df, "file_path") == [("a/01-07-2021.csv",)]
    with inbox.lines(date(2020, 1, 1)) as lines_df:
        assert collect_sorted_rows(lines_df) == []


def test_discovers_date_folders_recursively_and_ignores_invalid_paths(spark, tmp_path):
    paths = [
        "feed/2021/01/07/a",
        "feed/2021/01/07/08/retry/b",
        "feed/2021/02/30/c",
        "feed/d",
        "old/2021/01/09/e",
    ]
    inbox = TweetInbox(spark, write_files(tmp_path, dict.fromkeys(paths, ["x"])))
    assert inbox.folders() == [(DAY, ""), (DAY, "08/retry")]
    assert inbox.folders(date(2021, 1, 9)) == []


def test_missing_input_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TweetInbox(spark, str(tmp_path / "absent"))


def test_publisher_glob_limits_file_discovery_to_matching_folders(spark, tmp_path):
    paths = [
        "a/01-07-2021.csv",
        "b/01-07-2021.csv",
        "a/01-08-2021.csv",
        "a/old/01-07-2021.csv",
    ]
    with ReportInbox(
        spark, write_files(tmp_path, dict.fromkeys(paths, ["x"])), publishers="*"
    ).lines(DAY) as lines_df:
        assert collect_sorted_rows(lines_df, "file_path") == [
            (path,) for path in paths[:2]
        ]


def test_hidden_input_paths_are_logged(spark, tmp_path, caplog):
    paths = [
        "feed/2021/01/07/08/_retry/b",
        "feed/2021/01/07/.c",
        "feed/2021/01/07/_SUCCESS",
        "feed/2021/01/08/.d",
    ]
    TweetInbox(spark, write_files(tmp_path, dict.fromkeys(paths, ["x"]))).scan(DAY)
    assert [
        record.args[0].name
        for record in caplog.records
        if record.name.endswith("inbox")
    ] == [".c", "_retry"]


def test_archive_round_trips_through_segment_files(spark, tmp_path):
    files = {
        "a/01-07-2021.csv": LONG_FILE_LINES,
        "b=1 %41/01-07-2021.csv": ['"quoted", é😷', "", ""],
    }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 70}):
        restore_files(
            make_dataset_df(spark, "report_lines", make_archive_rows(files)),
            Folder(spark, tmp_path),
            100,
        )
    segment_names = sorted(path.name for path in Path(tmp_path, "a").iterdir())
    assert segment_names == [
        f"01-07-2021.csv.from-line-{start_line}" for start_line in (1, 101, 201)
    ]
    with ReportInbox(spark, str(tmp_path)).lines(DAY) as lines_df:
        assert collect_sorted_rows(lines_df) == expected_archive_rows(files)


def test_edge_case_paths_lines_and_gaps_round_trip_without_path_traversal(
    spark, tmp_path
):
    paths = [
        "_retry/a",
        ".hidden",
        "t-10:30.txt",
        "a.gz",
        "../outside",
        "/a//b/",
        "",
        "a",
        "a/b",
        "a.from-line-3/b",
    ]
    paths += [
        "a.from-line-7",
        "x._COPYING_/y",
        "{*?[\\]}+~41~-",
        "line\nfeed",
        "é" * 150,
        "x" * 199 + "é" + "_" * 300,
    ]
    lines = [(3, "\ufeffmarked"), (4, "ends\r"), (5, "\r\r"), (7, ""), (10**12, "far")]
    rows = [(path, *line) for path in paths for line in lines]
    restored_dir = restore_files(
        make_dataset_df(spark, "report_lines", rows), Folder(spark, tmp_path / "in box")
    )
    with ReportInbox(spark, restored_dir).lines() as restored_df:
        assert collect_sorted_rows(restored_df) == sorted(rows)
    assert [path.name for path in tmp_path.iterdir()] == ["in box"]


def test_batch_reads_all_segments_only_for_files_whose_first_segment_it_contains(
    spark, tmp_path
):
    # The last file is deliberately unreadable: it has a .gz extension but is not gzip-compressed.
    file_names = [
        "a.from-line-1",
        "a.from-line-2",
        "b.from-line-1",
        "b.from-line-2",
        "c.gz",
    ]
    root = Folder(
        spark, write_files(tmp_path / "in box", {name: [name] for name in file_names})
    )
    batch_df = list_files(spark, [root]).filter(
        "uri RLIKE 'a.from-line-1$|b.from-line-2$'"
    )
    assert collect_sorted_rows(scan_whole_files(batch_df, root), "line_text") == [
        (name,) for name in file_names[:2]
    ]
