"""Helpers for running vectorised Python functions on executors over Arrow text batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casechatter.storage.shipping import ship_library

# Intermediate arrays use about 20x the memory of the input text. A single text over this limit is not split.
MAX_SLICE_BYTES = 6 << 20


def sanitize_text(column: str | Column) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 sequences."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps a text array and any extra arrays to one value per text."""
    ship_library(spark)

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in _slice_by_bytes(columns[0])
            ]
        )

    text_udf = F.arrow_udf(apply_to_slices, return_type)
    return lambda text, *extra_cols: text_udf(sanitize_text(text), *extra_cols)


def map_text_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` to size-limited slices of ``df``, which must have a ``text`` column."""
    ship_library(df.sparkSession)

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            batch[row_slice]
            for batch in batches
            for row_slice in _slice_by_bytes(batch["text"])
        )

    return df.withColumn("text", sanitize_text("text")).mapInArrow(
        apply_to_slices, schema
    )


def build_schema_with_id(df: DataFrame, fields_ddl: str) -> StructType:
    """Return a schema with the ``id`` field of ``df``, preserving its type, followed by the fields in ``fields_ddl``."""
    return StructType([df.schema["id"], *StructType.fromDDL(fields_ddl)])


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' contiguous UTF-8 bytes, and their offsets into it."""
    strings = strings.cast(pa.string())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _slice_by_bytes(texts: pa.Array) -> list[slice]:
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(cumulative_bytes // MAX_SLICE_BYTES)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)])
    ]
