"""Sequence packing: concatenate document tokens and split them into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casechatter.llm.batches import build_schema_with_id, map_text_batches
from casechatter.llm.encoding import broadcast_tokenizer, worker_encoder
from casechatter.storage.scratch import materialize

SEQUENCE_LENGTH = 4096
# Element type of binary ``ids`` columns. Decode them with ``numpy.frombuffer(ids, TOKEN_ID_DTYPE)``.
TOKEN_ID_DTYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece (the part of a document in one sequence).

    The first pass tokenizes the texts, appends ``end_id`` to each and materializes them with their token
    offset within the partition. A prefix sum over the partition totals gives each partition's start offset.
    The second pass adds the two offsets and splits at multiples of ``sequence_length``. No tokens are shuffled,
    and every sequence except the last is full. Documents are packed in partition and row order, so sort or
    shuffle ``docs`` first to control the order.

    Returns the id, ``start`` (the piece's token offset in the document), ``length``, the piece's ``ids``,
    ``doc_tokens``, ``sequence_id`` and the ``offset`` in that sequence. A null or empty text is packed as
    just ``end_id``, and a long text spans multiple sequences. Every row is packed, including duplicates
    and rows with a null id. Empty input produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    encoded = materialize(
        _encode_documents(
            texts, broadcast_tokenizer(docs.sparkSession, tokenizer_file), end_id
        )
    )
    with_offsets = encoded.join(
        F.broadcast(_compute_partition_offsets(encoded)), "partition"
    )

    doc_start = F.col("partition_start") + F.col("partition_offset")
    doc_end = doc_start + F.col("doc_tokens")
    window_starts = F.sequence(
        doc_start - doc_start % sequence_length, doc_end - 1, F.lit(sequence_length)
    )
    piece_start = F.greatest(doc_start, "window")
    start = piece_start - doc_start
    length = F.least(doc_end, F.col("window") + sequence_length) - piece_start
    byte_offset, byte_count = (
        (count * TOKEN_ID_DTYPE.itemsize).cast("int") for count in (start, length)
    )
    return with_offsets.withColumn("window", F.explode(window_starts)).select(
        F.col("id").alias(id_col),
        start.alias("start"),
        length.alias("length"),
        F.substring("ids", byte_offset + 1, byte_count).alias("ids"),
        "doc_tokens",
        F.expr(f"window div {sequence_length}").alias("sequence_id"),
        (piece_start - F.col("window")).alias("offset"),
    )


def assemble_sequences(
    pieces: DataFrame,
    pad_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    id_col: str = "doc_id",
) -> DataFrame:
    """Build training rows with ``sequence_id``, padded ``ids``, unpadded ``length`` and piece ``boundaries``.

    A short sequence is padded with ``pad_id`` unless its length is a power of two. Each aggregation group
    holds at most ``sequence_length`` tokens.
    """
    piece_struct = F.struct("offset", id_col, "start", "length", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(piece_struct)).alias("pieces"),
        F.sum("length").alias("length"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(
        ids,
        sequence_length * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        F.when(F.bit_count("length") == 1, ids).otherwise(padded).alias("ids"),
        "length",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encode_documents(
    texts: DataFrame, tokenizer: Broadcast[str], end_id: int
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        batch_offset = 0
        for batch in batches:
            segments = worker_encoder(tokenizer.value).encode(batch["text"])
            text_offsets = segments.ids.offsets.to_numpy()[segments.offsets]
            ids = np.insert(
                segments.ids.flatten().to_numpy(), text_offsets[1:], end_id
            ).astype(TOKEN_ID_DTYPE, copy=False)
            offsets = text_offsets + np.arange(len(text_offsets))
            buffers = [
                None,
                pa.py_buffer((offsets * TOKEN_ID_DTYPE.itemsize).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "partition": np.full(len(batch), partition_id, np.int32),
                    "partition_offset": batch_offset + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "ids": pa.Array.from_buffers(pa.binary(), len(batch), buffers),
                }
            )
            batch_offset += len(ids)

    schema = build_schema_with_id(
        texts, "partition int, partition_offset bigint, doc_tokens bigint, ids binary"
    )
    return map_text_batches(texts, encode_partition, schema)


def _compute_partition_offsets(encoded: DataFrame) -> DataFrame:
    """Return each partition's starting token offset. Safe to broadcast, as it has one row per first-pass task."""
    totals = (
        encoded.groupBy("partition")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .toArrow()
        .sort_by("partition")
    )
    token_counts = totals["tokens"].to_numpy()
    offsets = pa.table(
        {
            "partition": totals["partition"],
            "partition_start": np.cumsum(token_counts) - token_counts,
        }
    )
    return encoded.sparkSession.createDataFrame(offsets)
