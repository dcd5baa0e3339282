"""Read text files as rows of ``file_path``, ``line_no`` and ``line_text``.

Both raw inputs are line-based formats in which position matters: line 1 of a report is its header,
and a tweet is identified by its file and line number. Files are read in regular input splits, so large
files are processed in parallel. A *scan* is a DataFrame with ``uri``, ``split_start`` and ``line_text``.

A file produced by multiple writers is stored in segments: ``<name>.from-line-<n>`` contains the lines of
``<name>`` starting at line n. Segment paths are escaped so that they can represent any path: ``~3A`` is a
hex-encoded byte, ``~-`` decodes to an empty string, and ``~-+/`` continues a long name in a subfolder.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casechatter.session import tune_for_many_partitions
from casechatter.storage.folders import UNLIMITED_FILE_AGE_OPTIONS, Folder
from casechatter.storage.scratch import materialized

# Split lines on LF only; the CR of a Windows line ending is stripped after reading.
LINE_END = "\n"

SEGMENT_MARKER = ".from-line-"
SEGMENT_SUFFIX_PATTERN = rf"{re.escape(SEGMENT_MARKER)}(-?[0-9]+)$"
ESCAPE_CHAR = "~"
EMPTY_ESCAPE_SEQUENCE = "~-"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def scan_text(
    spark: SparkSession,
    folders: Sequence[Folder],
    file_names: Sequence[str] | None = None,
) -> DataFrame:
    """Recursively read the lines of all files under ``folders``, optionally filtered to ``file_names``."""
    if not folders or file_names == []:
        return spark.range(0).selectExpr(
            "'' AS uri", "id AS split_start", "'' AS line_text"
        )
    reader = spark.read.options(recursiveFileLookup=True, lineSep=LINE_END)
    if file_names:
        reader = reader.option(
            "pathGlobFilter", "{" + ",".join(file_names) + "}{," + SEGMENT_MARKER + "*}"
        )
    with tune_for_many_partitions(spark):
        return _add_source_metadata(reader.text([str(folder) for folder in folders]))


def list_files(spark: SparkSession, folders: Sequence[Folder]) -> DataFrame:
    """Recursively list the ``uri`` of each non-empty file under ``folders``, without opening any file."""
    if not folders:
        return spark.range(0).selectExpr("'' AS uri")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    with tune_for_many_partitions(spark):
        return reader.load([str(folder) for folder in folders]).select(
            _file_uri_column()
        )


def stream_text(folder: Folder, max_files_per_batch: int) -> DataFrame:
    """Streaming version of ``scan_text``. Each file is read once and in full, even if it arrives late."""
    return _add_source_metadata(
        _build_stream_reader(folder, max_files_per_batch).text(
            str(folder), lineSep=LINE_END
        )
    )


def stream_file_list(folder: Folder, max_files_per_batch: int) -> DataFrame:
    """Streaming version of ``list_files``."""
    return (
        _build_stream_reader(folder, max_files_per_batch)
        .load(str(folder), "binaryFile", _BINARY_FILE_SCHEMA)
        .select(_file_uri_column())
    )


def scan_whole_files(batch_df: DataFrame, root: Folder) -> DataFrame:
    """Scan all segments of each file whose first segment is in a ``stream_file_list`` micro-batch."""
    uri = F.col("uri")
    segments_by_file = list_files(root.spark, [root]).groupBy(
        strip_segment_suffix(uri).alias("file")
    )
    first_segments_df = segments_by_file.agg(
        F.min_by(uri, _parse_first_line_no(uri)).alias("uri")
    ).join(batch_df, "uri", "semi")
    return scan_text(root.spark, [root]).filter(
        strip_segment_suffix(uri).isin(
            [row.file for row in first_segments_df.collect()]
        )
    )


@contextmanager
def numbered_lines(scan: DataFrame, root: Folder) -> Iterator[DataFrame]:
    """Add per-file line numbers and paths relative to ``root`` to a scan, preserving any extra columns.

    Rows within a split get consecutive IDs, so a line number is the row's ID plus a per-split offset.
    Offsets are derived from the splits' line counts, which avoids sorting the lines. The rows are
    materialized in the scratch folder for the duration of the block, so each is read and processed only once.
    """
    with ExitStack() as stack:
        with tune_for_many_partitions(scan.sparkSession):
            lines_df = stack.enter_context(
                materialized(
                    scan.withColumn("line_id", F.monotonically_increasing_id())
                )
            )
        offsets_df = stack.enter_context(
            materialized(_compute_split_offsets(lines_df, root))
        )
        line_no = (F.col("line_id") + F.col("offset")).alias("line_no")
        passthrough_columns = scan.drop("uri", "split_start").columns
        yield lines_df.join(offsets_df, ["uri", "split_start"]).select(
            "file_path", line_no, *passthrough_columns
        )


def summarize_files(
    scan: DataFrame, root: Folder, known_headers: Sequence[str]
) -> DataFrame:
    """Return one row per ``file_path`` with its ``uris``, ``first_line`` and count of non-empty ``later_lines``.

    If the first line is in ``known_headers``, ``first_line_recurs`` indicates whether a later line duplicates
    it. This lets a second scan filter out the header by value, without numbering or materializing any lines.
    """
    line_text = F.col("line_text")
    is_known_header = F.col("line_text").isin(list(known_headers))
    first_split_line = F.when(
        F.col("split_start") == 0, F.struct(F.monotonically_increasing_id(), line_text)
    )
    line_counts_df = (
        scan.withColumns(
            {
                "watched": F.when(is_known_header, line_text),
                "opening": first_split_line,
                "filled": line_text != "",
            }
        )
        .groupBy("uri", "watched")
        .agg(F.min("opening").alias("opening"), F.count_if("filled").alias("lines"))
    )
    files_df = line_counts_df.groupBy(
        file_path(F.col("uri"), root).alias("file_path")
    ).agg(
        F.collect_set("uri").alias("uris"),
        F.min(F.when(_parse_first_line_no(F.col("uri")) == 1, F.col("opening")))[
            "line_text"
        ].alias("first_line"),
        F.flatten(
            F.collect_list(
                F.array_repeat("watched", F.least("lines", F.lit(2)).cast("int"))
            )
        ).alias("watched"),
        F.sum("lines").alias("lines"),
    )
    first_line = F.col("first_line")
    return files_df.select(
        "file_path",
        "uris",
        "first_line",
        (F.size(F.filter("watched", lambda line: line == first_line)) > 1).alias(
            "first_line_recurs"
        ),
        (F.col("lines") - F.when(first_line != "", 1).otherwise(0)).alias(
            "later_lines"
        ),
    )


def file_path(uri: Column, root: Folder) -> Column:
    """Return the decoded path of ``uri`` relative to ``root``, resolving a segment to its logical file."""
    physical_path = F.url_decode(
        F.replace(
            extract_encoded_path(strip_segment_suffix(uri), root),
            F.lit("+"),
            F.lit("%2B"),
        )
    )
    unescaped_path = F.try_url_decode(
        F.translate(
            F.regexp_replace(physical_path, rf"{EMPTY_ESCAPE_SEQUENCE}(\+/)?", ""),
            ESCAPE_CHAR,
            "%",
        )
    )
    return F.coalesce(
        F.when(
            uri.rlike(SEGMENT_SUFFIX_PATTERN) & physical_path.contains(ESCAPE_CHAR),
            unescaped_path,
        ),
        physical_path,
    )


def extract_encoded_path(uri: Column, root: Folder) -> Column:
    """Return the URL-encoded path of ``uri`` relative to ``root``. ASCII alphanumeric names are the same as in ``file_path``."""
    depth = root.bare_path.rstrip("/").count("/")
    return F.regexp_replace(uri, rf"^[^:/]+:(?://[^/]*)?+(?:/[^/]+){{{depth}}}/", "")


def strip_segment_suffix(path: Column) -> Column:
    """Remove the segment suffix from ``path``, if present, to get the path of the logical file."""
    return F.regexp_replace(path, SEGMENT_SUFFIX_PATTERN, "")


def strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _build_stream_reader(folder: Folder, max_files_per_batch: int):
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": max_files_per_batch}
    return folder.spark.readStream.options(**options, **UNLIMITED_FILE_AGE_OPTIONS)


def _file_uri_column() -> Column:
    return F.col("_metadata.file_path").alias("uri")


def _add_source_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        _file_uri_column(),
        F.col("_metadata.file_block_start").alias("split_start"),
        strip_carriage_return(F.col("value")).alias("line_text"),
    )


def _parse_first_line_no(uri: Column) -> Column:
    return F.coalesce(
        F.regexp_extract(uri, SEGMENT_SUFFIX_PATTERN, 1).try_cast("bigint"), F.lit(1)
    )


def _compute_split_offsets(lines_df: DataFrame, root: Folder) -> DataFrame:
    """Return each split's ``file_path`` and the ``offset`` that converts its line IDs to line numbers."""
    last_line_no = (
        _parse_first_line_no(F.col("uri"))
        - 1
        + F.sum("lines").over(Window.partitionBy("uri").orderBy("split_start"))
    )
    splits_df = lines_df.groupBy("uri", "split_start").agg(
        F.max("line_id").alias("last_id"), F.count("*").alias("lines")
    )
    return splits_df.select(
        "uri",
        "split_start",
        file_path(F.col("uri"), root).alias("file_path"),
        (last_line_no - F.col("last_id")).alias("offset"),
    )
