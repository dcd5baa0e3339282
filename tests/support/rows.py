"""Helpers for building small test inputs and collecting results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casechatter.sources.dataset import SCHEMAS, normalize_date_column_names
from casechatter.storage.folders import Folder

LinesByFile = Mapping[str, Sequence[str]]


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_dataset_df(
    spark: SparkSession, table: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return normalize_date_column_names(make_df(spark, SCHEMAS[table], rows))


def dec(day: int) -> date:
    return date(2020, 12, day)


def jan(day: int) -> date:
    return date(2021, 1, day)


def tweet(day: date, **fields) -> dict:
    """Build a ``tweets`` row with delivery date ``day``."""
    year, month, day_of_month = day.isoformat().split("-")
    row = {
        "tweet_id": 1,
        "tweet_time": 0,
        "tweet": "",
        "country": "RA",
        "followers": 0,
        "hashtags": "'tag'",
    }
    return (
        row
        | {"folder_year": year, "folder_month": month, "folder_day": day_of_month}
        | fields
    )


def make_place_stats_row(day: date, confirmed: int | None, **fields) -> dict:
    """Build a ``place_stats`` row with report date ``day``."""
    month, day_of_month = day.isoformat().rsplit("-", 1)
    row = {
        "country": "RA",
        "state": "null",
        "last_update": "",
        "latitude": 1.0,
        "longitude": 1.0,
    }
    return (
        row
        | {"confirmed": confirmed, "report_month": month, "report_day": day_of_month}
        | fields
    )


def make_archive_rows(files: LinesByFile, **fields) -> list[dict]:
    """Convert the files to line archive rows, one row per line."""
    return [
        {"file_path": path, "line_no": line_no, "line_text": text, **fields}
        for path, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def write_files(folder: Path, files: LinesByFile, line_end: str = "\n") -> str:
    """Write the files under ``folder`` and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for path, lines in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes("".join(line + line_end for line in lines).encode())
    return str(folder)


def list_parquet_files(folder: Folder) -> set[Path]:
    """List the Parquet files under a local folder recursively. Each write produces new file names."""
    return set(Path(folder.bare_path).rglob("*.parquet"))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
