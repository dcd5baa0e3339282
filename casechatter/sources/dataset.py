"""Readers for a dataset folder, which holds one Parquet file or folder per table, named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casechatter.storage.folders import UNLIMITED_FILE_AGE_OPTIONS, Folder

_LINE_FIELDS = "line_no bigint, line_text string"
SCHEMAS = {
    "tweets": "tweet_id bigint, tweet_time bigint, tweet string, country string, followers int, hashtags string, "
    "folder_year string, folder_month string, folder_day string",
    "place_stats": "country string, state string, last_update string, latitude float, longitude float, "
    "confirmed int, deaths int, recovered int, active int, incidence_rate float, case_fatality_ratio float, "
    "report_month string, report_day string",
    "tweet_lines": f"file_path string, {_LINE_FIELDS}",
    "report_lines": f"file_path string, {_LINE_FIELDS}",
    "report_reissues": f"file_path string, issue_no int, {_LINE_FIELDS}",
    "countries": "alpha_2 string, alpha_3 string, country_name string, official_name string, common_name string",
    "country_overrides": "report_name string, country_code string",
    "run_updates": "update_seq bigint, job_date date, etl int, run_status string, cluster_id string, step_id string, "
    "submit_time double, app_id string, run_queue string, app_starttime double, app_endtime double, "
    "app_runtime int, previous_submit double",
}

# Exported tables prefix their date columns; the plans expect the unprefixed names used in the jobs' own tables.
_DATE_COLUMN_RENAMES = {
    "report_month": "month",
    "report_day": "day",
    "folder_year": "year",
    "folder_month": "month",
    "folder_day": "day",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema and normalize its date column names."""
    return normalize_date_column_names(
        spark.read.schema(SCHEMAS[table]).parquet(_path(data_dir, table))
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, max_bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read a table as a stream of size-limited micro-batches, with no limit on file age."""
    path = _path(data_dir, table)
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxBytesPerTrigger=max_bytes_per_batch, **UNLIMITED_FILE_AGE_OPTIONS
    )
    if Folder(spark, path).is_file():
        # The file stream source requires a directory or a glob, so match a single file with a glob pattern.
        path = _path(data_dir, f"{{{table}}}")
    return normalize_date_column_names(reader.parquet(path))


def resolve_source(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Resolve a catalog table name, view name or DataFrame to a DataFrame with normalized date column names."""
    return normalize_date_column_names(
        spark.table(source) if isinstance(source, str) else source
    )


def normalize_date_column_names(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(_DATE_COLUMN_RENAMES)


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"
