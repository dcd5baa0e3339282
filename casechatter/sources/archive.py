"""Restore raw input files from a line archive so that file-based jobs can reprocess them.

A line archive is a table of ``file_path``, ``line_no`` and ``line_text`` (without the trailing line feed).
It is the compact format used to store and distribute raw input files.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import groupby
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casechatter.functions.numbers import floor_div
from casechatter.sources.lines import (
    ESCAPE_CHAR,
    LINE_END,
    EMPTY_ESCAPE_SEQUENCE,
    SEGMENT_MARKER,
)
from casechatter.storage.folders import Folder

LINES_PER_SEGMENT = 500_000

_BYTE_ORDER_MARK = "\ufeff"
# Positions to escape so that readers do not treat a name as empty, hidden, an in-progress file or a segment.
_ESCAPE_POSITION_PATTERN = re.compile(
    rf"^(?=[_.]|$)|(?<=_)$|(?={re.escape(SEGMENT_MARKER[1:])})"
)
_MAX_NAME_LENGTH = 200


def restore_files(
    lines_df: DataFrame, folder: Folder, lines_per_segment: int = LINES_PER_SEGMENT
) -> str:
    """Write the archived files under ``folder`` and return its path. Reading them back yields exactly ``lines_df``.

    Files are written as segments (see ``sources.lines``), with names escaped so that any path is safe. A
    segment ends at each gap in the line numbers and at each multiple of ``lines_per_segment``, so gaps need
    no filler lines and no task has to sort an entire large file. Executors write the files directly.
    """
    block_window = Window.partitionBy(
        "file_path", floor_div(F.col("line_no") - 1, lines_per_segment)
    ).orderBy("line_no")
    is_consecutive = (
        F.lag("line_no").over(block_window).eqNullSafe(F.col("line_no") - 1)
    )
    with_starts_df = lines_df.withColumn(
        "start", F.when(~is_consecutive, F.col("line_no"))
    )
    # Readers strip one leading BOM per file and one trailing carriage return per line, so double them to round-trip.
    line_text = F.col("line_text")
    bom_prefix = F.when(
        F.col("start").isNotNull() & line_text.startswith(_BYTE_ORDER_MARK),
        _BYTE_ORDER_MARK,
    )
    segments_df = with_starts_df.select(
        F.concat_ws(
            SEGMENT_MARKER, "file_path", F.max("start").over(block_window)
        ).alias("segment"),
        F.concat_ws(
            "",
            bom_prefix,
            line_text,
            F.when(line_text.endswith("\r"), "\r"),
            F.lit(LINE_END),
        ).alias("line"),
    )
    segments_df.mapInArrow(
        _make_segment_writer(folder.arrow_uri), "unused int"
    ).write.format("noop").mode("append").save()
    return str(folder.create())


def _make_segment_writer(
    uri: str,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that writes segment files under ``uri``.

    The helpers are nested so that they are pickled by value and executors do not need this library installed.
    """

    def escape_name(name: str) -> str:
        escaped = _ESCAPE_POSITION_PATTERN.sub(
            EMPTY_ESCAPE_SEQUENCE,
            quote(name, safe="").replace(ESCAPE_CHAR, "%7E").replace("%", ESCAPE_CHAR),
        )
        name_parts = re.findall(
            rf".{{1,{_MAX_NAME_LENGTH}}}(?<!{ESCAPE_CHAR})", escaped
        )
        return f"{EMPTY_ESCAPE_SEQUENCE}+/{EMPTY_ESCAPE_SEQUENCE}".join(name_parts)

    def iter_segment_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Buffer]]:
        for batch in batches:
            segment_runs = pc.run_end_encode(batch["segment"])
            lines_by_run = pa.ListArray.from_arrays(
                [0, *segment_runs.run_ends.to_pylist()], batch["line"].cast(pa.binary())
            )
            yield from zip(
                segment_runs.values.to_pylist(),
                (text.as_buffer() for text in pc.binary_join(lines_by_run, b"")),
            )

    def write_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for segment, chunks in groupby(
            iter_segment_chunks(batches), key=lambda chunk: chunk[0]
        ):
            path, marker, first_line_no = segment.rpartition(SEGMENT_MARKER)
            target_path = (
                "/".join([root, *map(escape_name, path.split("/"))])
                + marker
                + first_line_no
            )
            parent_dir = target_path.rpartition("/")[0]
            fs.create_dir(parent_dir)
            with fs.open_output_stream(
                temp_path := f"{parent_dir}/.{uuid4().hex}", compression=None
            ) as stream:
                for _, content in chunks:
                    stream.write(content)
            fs.move(temp_path, target_path)
        return iter(())

    return write_segments
