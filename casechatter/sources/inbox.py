"""Input folders for raw report and tweet files.

Where ``days`` is optional, ``None`` selects all files, including undated ones. Following Spark's convention,
names that start with ``_`` or ``.`` are treated as hidden or in progress; these paths are skipped and logged.
"""

from __future__ import annotations

import logging
from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casechatter.functions.dates import DateOrDates, normalize_dates
from casechatter.sources.lines import file_path, list_files, numbered_lines, scan_text
from casechatter.storage.folders import Folder

log = logging.getLogger(__name__)

FEED_FOLDER = "feed"

_DATED_FILE_NAME_PATTERN = r"^\d\d-\d\d-(?!0000)\d{4}\.csv\z"
_DAY_FOLDER_PATTERN = rf"^{FEED_FOLDER}/(?!0000)\d{{4}}/\d\d/\d\d/"


def report_name(day: date) -> str:
    return f"{day.month:02}-{day.day:02}-{day.year:04}.csv"


def day_folder(day: date) -> str:
    return f"{FEED_FOLDER}/{day.year:04}/{day.month:02}/{day.day:02}"


def parse_file_date(path: Column) -> Column:
    """Parse the date from a file name of the exact form ``MM-dd-yyyy.csv``; return null otherwise."""
    file_name = F.substring_index(path, "/", -1)
    year = file_name.substr(7, 4)
    month_and_day = file_name.substr(1, 5)
    return F.when(
        file_name.rlike(_DATED_FILE_NAME_PATTERN),
        F.concat_ws("-", year, month_and_day).try_cast("date"),
    )


def folder_day(path: Column) -> Column:
    """Parse the date from a path's ``feed/yyyy/MM/dd/`` prefix; return null if it is missing or invalid."""
    date_str = F.replace(
        path.substr(len(FEED_FOLDER) + 2, len("yyyy/MM/dd")), F.lit("/"), F.lit("-")
    )
    return F.when(path.rlike(_DAY_FOLDER_PATTERN), date_str.try_cast("date"))


def extract_parent_folder(path: Column) -> Column:
    """Return the path up to its last slash, or an empty string if it has no slash."""
    return F.regexp_extract(path, "(?s)^(.*)/", 1)


class ReportInbox:
    """An input folder with ``MM-dd-yyyy.csv`` files at any depth, typically one subfolder per publisher.

    By default, finding a date's files requires a full recursive listing. If ``publishers`` is a glob pattern for the
    publisher folders, such as ``*``, each date's exact file name is looked up there instead, which misses segment files.
    """

    def __init__(self, spark: SparkSession, folder: str, publishers: str | None = None):
        self.root = _require_folder(spark, folder)
        self._publishers = publishers

    def scan(self, days: DateOrDates | None = None) -> DataFrame:
        file_names = (
            None
            if days is None
            else [report_name(day) for day in normalize_dates(days)]
        )
        if self._publishers and file_names is not None:
            files = [
                file
                for name in file_names
                for file in self.root.glob(f"{self._publishers}/{name}")
            ]
            return scan_text(self.root.spark, files)
        _log_hidden_paths(self.root, "")
        return scan_text(self.root.spark, [self.root], file_names)

    def lines(
        self, days: DateOrDates | None = None
    ) -> AbstractContextManager[DataFrame]:
        """Return a context manager that yields the files' lines with line numbers."""
        return numbered_lines(self.scan(days), self.root)

    def days(self) -> list[date]:
        """Return the dates that have at least one file."""
        dates_df = list_files(self.root.spark, [self.root]).select(
            parse_file_date(file_path(F.col("uri"), self.root))
        )
        return normalize_dates(day for (day,) in dates_df.distinct().collect() if day)


class TweetInbox:
    """An input folder with text files at any depth under ``feed/yyyy/MM/dd/``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.root = _require_folder(spark, folder)

    def scan(self, days: DateOrDates | None = None) -> DataFrame:
        return scan_text(self.root.spark, self._day_folders(days))

    def days(self) -> list[date]:
        """Return the dates whose folders contain at least one file."""
        return normalize_dates(day for day, _ in self.folders())

    def folders(self, days: DateOrDates | None = None) -> list[tuple[date, str]]:
        """List each folder that contains files as a tuple of its date and its physical path relative to the day folder."""
        folders_df = list_files(self.root.spark, self._day_folders(days)).select(
            extract_parent_folder(F.col("uri")).alias("uri")
        )
        path = file_path(F.concat("uri", F.lit("/")), self.root)
        parsed_df = folders_df.select(
            folder_day(path),
            extract_parent_folder(F.regexp_replace(path, _DAY_FOLDER_PATTERN, "")),
        )
        return sorted(
            (day, subfolder) for day, subfolder in parsed_df.distinct().collect() if day
        )

    def _day_folders(self, days: DateOrDates | None) -> list[Folder]:
        if days is None:
            _log_hidden_paths(self.root, "")
            return [self.root]
        existing_paths = [
            path
            for path in map(day_folder, normalize_dates(days))
            if (self.root / path).exists()
        ]
        if existing_paths:
            _log_hidden_paths(self.root, "{" + ",".join(existing_paths) + "}/")
        return [self.root / path for path in existing_paths]


def _require_folder(spark: SparkSession, path: str) -> Folder:
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"The input folder {folder} does not exist")
    return folder


def _log_hidden_paths(root: Folder, pattern: str) -> None:
    """Log a warning for each hidden path at any depth under the folders that match ``pattern``."""
    while root.has_match(f"{pattern}*"):
        for path in root.glob(f"{pattern}[_.]*"):
            if path.name != "_SUCCESS":
                log.warning("Skipped %s, because its name marks it as hidden", path)
        pattern += "[^_.]*/"
