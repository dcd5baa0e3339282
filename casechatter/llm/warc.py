"""Write web pages to sharded, byte-for-byte reproducible ``.warc.gz`` archives and read them back.

An archive is a folder of files plus a ``manifest`` that lists them. A task writes each file under a unique
temporary name, then renames it to a name derived from its shard, sequence number and content hash, so retried
and speculative tasks are idempotent. The manifest is renamed into place last, which commits the archive:
readers ignore any file it does not list. Tasks access the folder through ``pyarrow.fs``.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha256
from itertools import chain
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casechatter.llm.batches import MAX_SLICE_BYTES, ship_library
from casechatter.llm.expressions import find_range_index
from casechatter.llm.joins import lookup
from casechatter.llm.warc_records import Capture, format_record, parse_records
from casechatter.storage.folders import Folder
from casechatter.storage.scratch import materialized

FILE_BYTES = 1 << 30
SHARD_BYTES = 8 << 30
MIN_SHARDS = 24
MIN_REVISIT_BYTES = 100

_MANIFEST_SCHEMA = "file string, records bigint, bytes bigint, sha256 string, first_page_id bigint, last_page_id bigint"
_RECORDS_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, file string"
)
# A record's sort key within the archive. ``tie`` is a tiebreaker hash of its URL and payload.
_SORT_KEY_SCHEMA = "struct<page_id: bigint, tie: bigint>"
_HEADER_BYTES = 500
_CANDIDATES_PER_SHARD = 32
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class _GzipMember(NamedTuple):
    """One record compressed as a separate gzip member, so that readers can seek to any record."""

    page_id: int | None
    compressed: bytes


class _HashingReader:
    """Stream wrapper that maintains a running SHA-256 ``digest`` of the bytes read."""

    def __init__(self, stream: pa.NativeFile):
        self._stream, self.digest = stream, sha256()

    def read(self, size: int) -> bytes:
        content = self._stream.read(size)
        self.digest.update(content)
        return content


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = datetime.fromtimestamp(0, UTC),
    file_bytes: int = FILE_BYTES,
    shard_bytes: int = SHARD_BYTES,
    min_shards: int = MIN_SHARDS,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per row, ordered by integer id, and return the manifest.

    Records are range-partitioned into shards of about ``shard_bytes``, or into about ``min_shards`` smaller ones.
    Pages with the same id or a null id may span shards; only exact duplicate rows stay together, so they can be
    numbered. One task sorts and writes each shard, rolling over to a new file before the compressed size would
    exceed ``file_bytes``; a larger record gets its own file. Payloads are shuffled once. The output depends only
    on the rows and these parameters, not on the input partitioning or the cluster.

    Identical payloads of at least 100 bytes are deduplicated: the row with the minimum id is written as a
    response and the others as revisits. Rows tied for that id and rows with a null id are all responses. Null
    HTML is treated as empty, and a null URL becomes ``about:blank``. Empty input produces an empty manifest.
    A committed archive is never overwritten.
    """
    spark = pages.sparkSession
    root = Folder(spark, folder).create()
    if (root / "manifest").exists():
        raise FileExistsError(f"{root} already holds an archive")
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    records = pages.select(
        F.col(id_col).cast("bigint").alias("page_id"),
        F.make_valid_utf8(url_col).alias("url"),
        F.sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    ).withColumn("tie", F.xxhash64("digest", "url"))
    uri = root.arrow_uri
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    manifest_schema = to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _write_files(
            _iter_gzip_members(batches, warc_date),
            uri,
            TaskContext.get().partitionId(),
            file_bytes,
        )
        yield pa.RecordBatch.from_pylist(list(entries), manifest_schema)

    ship_library(spark)
    with materialized(
        records.withColumn("size", F.length("payload")).drop("payload")
    ) as record_index:
        bounds = _compute_shard_bounds(record_index, shard_bytes, min_shards)
        shards = (
            records.unionByName(
                _build_revisit_markers(record_index), allowMissingColumns=True
            )
            .withColumn(
                "shard",
                find_range_index(F.struct("page_id", "tie"), bounds, _SORT_KEY_SCHEMA),
            )
            .repartitionById(len(bounds) + 1, "shard")
            .sortWithinPartitions(
                "page_id", "tie", "digest", F.col("original_id").asc_nulls_last(), "url"
            )
        )
        staging_folder = root.new_subfolder("pending")
        shards.mapInArrow(write_shard, _MANIFEST_SCHEMA).write.mode("append").json(
            str(staging_folder)
        )
    staging_folder.move_to(root / "manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``file`` of a committed archive with its ``records``, ``bytes``, ``sha256`` and page id range."""
    return spark.read.schema(_MANIFEST_SCHEMA).json(
        str(Folder(spark, folder) / "manifest")
    )


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records of a committed archive, one task per file. Fails if a file does not match the manifest.

    A revisit has the length and digest of the full payload, the response's page id in ``refers_to`` and a
    null ``payload``. If ``payloads`` is false, that column is omitted; digests are verified either way.
    """
    uri = Folder(spark, folder).arrow_uri
    schema = StructType.fromDDL(_RECORDS_SCHEMA + ", payload binary" * payloads)
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            rows, buffered_bytes, record_count = [], 0, 0
            with fs.open_input_stream(
                f"{root}/{entry['file']}", compression=None, buffer_size=1 << 20
            ) as stream:
                reader = _HashingReader(stream)
                for record_count, record in enumerate(
                    parse_records(gzip.GzipFile(fileobj=reader, mode="rb")), start=1
                ):
                    rows.append({**record._asdict(), "file": entry["file"]})
                    buffered_bytes += _HEADER_BYTES + len(record.payload or b"")
                    if buffered_bytes > MAX_SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
            if record_count != entry["records"]:
                raise ValueError(
                    f"{entry['file']} holds {record_count} of its {entry['records']} records"
                )
            if reader.digest.hexdigest() != entry["sha256"]:
                raise ValueError(f"{entry['file']} was changed after it was committed")
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    ship_library(spark)
    manifest = read_manifest(spark, folder).select("file", "records", "sha256")
    return manifest.repartitionByRange(max(manifest.count(), 1), "file").mapInArrow(
        read_files, schema
    )


def _compute_shard_bounds(
    record_index: DataFrame, shard_bytes: int, min_shards: int
) -> list[dict]:
    """Return the inclusive upper-bound sort key of every shard except the last.

    Spark's range partitioner samples randomly, so its bounds vary between runs. Here candidates are sampled
    deterministically by hash, with probability proportional to record size, giving about 32 per shard.
    """
    record_bytes = F.col("size").cast("bigint") + _HEADER_BYTES
    total_bytes = record_index.agg(F.sum(record_bytes)).first()[0] or 1
    num_shards = max(min_shards, -(-total_bytes // shard_bytes))
    uniform_hash = F.xxhash64("page_id", "tie") / 2.0**64 + 0.5
    candidates = record_index.where(
        uniform_hash < record_bytes * (num_shards * _CANDIDATES_PER_SHARD / total_bytes)
    ).select("page_id", "tie")
    sort_keys = candidates.distinct().orderBy("page_id", "tie").toArrow().to_pylist()
    return sort_keys[_CANDIDATES_PER_SHARD - 1 : -1 : _CANDIDATES_PER_SHARD]


def _build_revisit_markers(record_index: DataFrame) -> DataFrame:
    """Return a marker row for each revisit that identifies its original response.

    Each marker sorts immediately before its page, which avoids a join with the payloads.
    """
    eligible = record_index.where(
        (F.col("size") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull()
    )
    first_capture = F.min(
        F.struct(
            F.col("page_id").alias("original_id"), F.col("url").alias("original_url")
        )
    ).alias("first")
    originals = (
        eligible.groupBy("digest")
        .agg(first_capture, F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    candidates = eligible.select("page_id", "tie", "digest")
    markers = lookup(
        candidates,
        originals.select("digest", "first.*"),
        ["digest"],
        spread_by="page_id",
    )
    return markers.where(F.col("page_id") > F.col("original_id"))


def _iter_gzip_members(
    batches: Iterator[pa.RecordBatch], warc_date: str
) -> Iterator[_GzipMember]:
    marker_key = original = previous = None
    for row in (row for batch in batches for row in batch.to_pylist()):
        page_key = (row["page_id"], row["digest"])
        if row["original_id"] is not None:
            marker_key = page_key
            original = Capture(row["original_id"], row["original_url"], row["digest"])
            continue
        capture = Capture(row["page_id"], row["url"], row["digest"])
        if previous and previous._replace(repeat=0) == capture:
            capture = capture._replace(repeat=previous.repeat + 1)
        record = format_record(
            capture,
            row["payload"],
            warc_date,
            original if page_key == marker_key else None,
        )
        yield _GzipMember(capture.page_id, zlib.compress(record, wbits=_GZIP_WBITS))
        previous = capture


def _write_files(
    members: Iterator[_GzipMember], uri: str, shard_id: int, file_bytes: int
) -> Iterator[dict]:
    """Stream the gzip members into files and yield each file's manifest entry."""
    fs, root = FileSystem.from_uri(uri)
    member, file_index = next(members, None), 0
    while member:
        temp_path = f"{root}/.{uuid4().hex}.tmp"
        digest = sha256()
        entry = {"records": 0, "bytes": 0, "first_page_id": member.page_id}
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            while member and (
                not entry["records"]
                or entry["bytes"] + len(member.compressed) <= file_bytes
            ):
                stream.write(member.compressed)
                digest.update(member.compressed)
                entry["records"] += 1
                entry["bytes"] += len(member.compressed)
                entry["last_page_id"] = member.page_id
                member = next(members, None)
        file_name = (
            f"shard-{shard_id:06d}-{file_index:05d}-{digest.hexdigest()[:16]}.warc.gz"
        )
        if fs.get_file_info(f"{root}/{file_name}").type == FileType.NotFound:
            fs.move(temp_path, f"{root}/{file_name}")
        else:
            fs.delete_file(temp_path)
        yield {**entry, "file": file_name, "sha256": digest.hexdigest()}
        file_index += 1
