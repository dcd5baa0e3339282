"""Parse lines from raw tweet files into typed records.

Each record is one line in the format ``time;'text';country;followers;id;[hashtags]``. The text is not
escaped, so fields are matched non-greedily.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casechatter.functions.dates import PARTITION_DATE_COLUMNS
from casechatter.functions.numbers import parse_integer
from casechatter.sources.inbox import folder_day
from casechatter.sources.lines import extract_encoded_path, numbered_lines
from casechatter.storage.folders import Folder

# Record fields and their separators, in order; the line ends with a closing bracket.
# Equivalent regex: ^(.*?);'(.*?)';(.*?);(.*?);(.*?);\[(.*?)\]$
FIELDS = ("tweet_time", "tweet", "country", "followers", "tweet_id", "hashtags")
SEPARATORS = (";'", "';", ";", ";", ";[")
NUMBER_TYPES = {"tweet_time": "bigint", "followers": "int", "tweet_id": "bigint"}

# Lines rejected for these reasons produce no record.
FATAL_REJECT_REASONS = ("stray_file", "empty", "no_match")


def build_record_pattern(separators: Sequence[str], closed: bool) -> str:
    """Build a regex that matches ``separators`` in order, ending with a closing bracket if ``closed``.

    If a line matches at all, it matches at the earliest separators, so atomic groups are safe and run in
    linear time. Plain lazy groups backtrack for minutes on a malformed line full of semicolons.
    """
    field_groups = "".join(
        f"(?>(.*?){re.escape(separator)})" for separator in separators
    )
    return rf"(?d)^{field_groups}(.*)\]\z" if closed else f"(?d)^{field_groups}"


RECORD_PATTERN = build_record_pattern(SEPARATORS, closed=True)


def parse_records(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse complete records into ``passthrough_cols`` and ``FIELDS``. Invalid numbers become null."""
    return (
        _split_fields(lines)
        .filter(_is_complete_record())
        .select(
            *passthrough_cols, *[_parse_field(field).alias(field) for field in FIELDS]
        )
    )


def classify_lines(lines: DataFrame, path: Column) -> DataFrame:
    """Add the parsed ``FIELDS`` (null for unparseable lines) and the first applicable reject ``reason``, if any.

    ``line_text`` is set to null for valid lines to avoid storing their text twice.
    """
    parsed = _split_fields(lines).withColumns(
        {field: F.when(_is_complete_record(), _parse_field(field)) for field in FIELDS}
    )
    reason = (
        F.when(folder_day(path).isNull(), "stray_file")
        .when(F.col("line_text") == "", "empty")
        .when(F.col("tweet").isNull(), "no_match")
        .when(F.col("tweet_time").isNull(), "bad_time")
        .when(F.col("followers").isNull(), "bad_followers")
        .when(F.col("tweet_id").isNull(), "bad_id")
    )
    classified = parsed.drop("fields").withColumn("reason", reason)
    return classified.withColumn(
        "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Return records from files in valid date folders, with their file path, line number and partition date.

    Like ``get_rejected_lines``, this accepts raw or classified lines; classified lines are not parsed again.
    """
    path_segments = F.split("file_path", "/", 5)
    dated_lines = _ensure_classified(
        lines.filter(folder_day(F.col("file_path")).isNotNull())
    )
    partition_cols = [
        path_segments[index].alias(name)
        for index, name in enumerate(PARTITION_DATE_COLUMNS, start=1)
    ]
    return dated_lines.filter(F.col("tweet").isNotNull()).select(
        "file_path", "line_no", *FIELDS, *partition_cols
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the unusable or malformed lines, each with the first applicable reject ``reason``.

    In addition to ``FATAL_REJECT_REASONS``, the reasons 'bad_time', 'bad_followers' and 'bad_id' flag
    lines that still produce a record, with that numeric field set to null.
    """
    return (
        _ensure_classified(lines)
        .filter(F.col("reason").isNotNull())
        .select("file_path", "line_no", "reason", "line_text")
    )


def classify_scan(scan: DataFrame, root: Folder) -> AbstractContextManager[DataFrame]:
    """Return a context manager that yields the classified, numbered lines of a tweet file scan."""
    return numbered_lines(
        classify_lines(scan, extract_encoded_path(F.col("uri"), root)), root
    )


def _ensure_classified(lines: DataFrame) -> DataFrame:
    return (
        lines
        if "reason" in lines.columns
        else classify_lines(lines, F.col("file_path"))
    )


def _split_fields(lines: DataFrame) -> DataFrame:
    """Add the record's fields as a ``fields`` array, evaluating the regex only once.

    Capture groups are joined and then split on line feeds, which cannot occur within a line. The
    ``explode`` blocks predicate pushdown, which would re-evaluate the regex for each downstream filter.
    """
    replacement = "\n".join(
        f"${group_index}" for group_index in range(1, len(FIELDS) + 1)
    )
    fields = F.split(F.regexp_replace("line_text", RECORD_PATTERN, replacement), "\n")
    return lines.withColumn("fields", F.explode(F.array(fields)))


def _is_complete_record() -> Column:
    return (F.size("fields") == len(FIELDS)) & ~F.col("line_text").contains("\n")


def _parse_field(field: str) -> Column:
    raw_value = F.get("fields", FIELDS.index(field))
    return (
        parse_integer(raw_value, NUMBER_TYPES[field])
        if field in NUMBER_TYPES
        else raw_value
    )
