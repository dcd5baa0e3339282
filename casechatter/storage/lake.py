"""Parquet catalog tables under one output folder, with idempotent writes.

Each table supports one writer at a time. Rows for a new date are appended directly. Any write that
rewrites existing rows is fully staged first. Every write is recorded in a journal, so the next one
can recover from an interrupted job without losing or duplicating rows.
"""

from __future__ import annotations

import atexit
import json
import re
import secrets
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casechatter.functions.dates import DateOrDates, normalize_dates, build_date_filter
from casechatter.session import tune_for_many_partitions, settings
from casechatter.storage.folders import UNLIMITED_FILE_AGE_OPTIONS, Folder
from casechatter.storage.journal import BatchId, Journal, StagedWrite
from casechatter.storage.scratch import create_scratch_folder, write_and_scan

# Hadoop commits all task output under ``_temporary/<this id>``, including files left by a killed job.
_COMMIT_ID_CONF_KEY = "mapreduce.job.application.attempt.id"


@dataclass(frozen=True)
class TableSpec:
    """A table definition: name, DDL schema, partition columns, date columns and sort columns."""

    name: str
    columns: str
    partition_by: tuple[str, ...] = ()
    dated_by: tuple[str, ...] = ("day",)
    sort_by: tuple[str, ...] = ()


def to_sql_literal(value: object) -> str:
    """Format ``value`` as an escaped SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_partition_clause(partition_values: Mapping[str, object]) -> str:
    return (
        "PARTITION ("
        + ", ".join(
            f"{name} = {to_sql_literal(value)}"
            for name, value in partition_values.items()
        )
        + ")"
    )


class Lake:
    """An output folder whose subfolders are the tables of one catalog database.

    The database is named after the folder unless a name is given.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.database = (
            database or re.sub(r"\W", "_", self.folder.name, flags=re.ASCII).lower()
        )
        self._tables: dict[TableSpec, Table] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {to_sql_literal(self.folder)}"
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared scratch folder that is deleted when the application exits."""
        lake = cls(spark, str(create_scratch_folder(spark, "lake")))

        def drop_database() -> None:
            if SparkSession.getActiveSession() is spark:
                spark.sql(f"DROP DATABASE IF EXISTS `{lake.database}` CASCADE")

        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(drop_database)
        return lake

    def name_of(self, table_name: str) -> str:
        return f"`{self.database}`.{table_name}"

    def table(self, spec: TableSpec) -> Table:
        if spec not in self._tables:
            self._tables[spec] = Table(self, spec)
        return self._tables[spec]

    def has(self, spec: TableSpec) -> bool:
        return (self.folder / spec.name).exists()

    def is_registered(self, table_name: str, folder: Folder) -> bool:
        """Return whether the table exists in the catalog. Raise ``ValueError`` if its location is not ``folder``."""
        if not self.spark.catalog.tableExists(self.name_of(table_name)):
            return False
        (description,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name_of(table_name)} AS JSON"
        ).first()
        location = unquote(json.loads(description)["location"])
        if Folder(self.spark, location).bare_path != folder.bare_path:
            raise ValueError(
                f"{self.name_of(table_name)} lies in {location}, not in {folder}; use another database"
            )
        return True

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def checkpoint_of(self, stream_name: str) -> str:
        return str(self.folder / f"_checkpoints/{stream_name}")


class Table:
    """An external Parquet table, created or re-registered in the catalog on first use."""

    def __init__(self, lake: Lake, spec: TableSpec):
        self.spark = lake.spark
        self.spec = spec
        self.name = lake.name_of(spec.name)
        self.folder = lake.folder / spec.name
        self.schema = StructType.fromDDL(spec.columns)
        self._journal = Journal(lake.folder / f"_journal/{spec.name}")
        if not lake.is_registered(spec.name, self.folder):
            self._create()

    def read(self) -> DataFrame:
        """Read the table, with columns in the order defined by its spec."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).select(*self.schema.names)

    def read_days(self, days: DateOrDates) -> DataFrame:
        return self.read().filter(build_date_filter(days, self.spec.dated_by))

    def stream(self) -> DataFrame:
        """Read the table as a stream. Only valid for append-only tables."""
        return self.spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS).table(
            self.name
        )

    def is_empty(self) -> bool:
        """Return whether nothing has been written yet, based only on the folder listing."""
        return not self.folder.holds_data()

    def append(self, df: DataFrame) -> None:
        self._recover()
        self._insert(self._sized(df), overwrite=False)

    def append_once(self, batch_id: BatchId, df: DataFrame, key: Sequence[str]) -> None:
        """Append a micro-batch exactly once. Its rows must be unique by ``key``.

        Existing keys are read for deduplication only after an interrupted write, and only from the batch's partitions.
        """
        if self._journal.has_applied(batch_id):
            return
        if self._journal.interrupted():
            self._recover()
            existing_df = self.read()
            for partition_column in self.spec.partition_by:
                existing_df = existing_df.filter(
                    F.col(partition_column).isin(
                        _collect_partition_values(df, partition_column)
                    )
                )
            df = df.join(existing_df, list(key), "anti")
        self._insert(
            self._sized(df), overwrite=False, write=StagedWrite(batch_id=batch_id)
        )

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._recover()
        self._insert(self._sized(df), overwrite=True)

    def replace_days(
        self, df: DataFrame, days: DateOrDates, *, already_sized: bool = False
    ) -> None:
        """Replace all rows for ``days`` with ``df``, which may be empty. Other dates are unaffected.

        Partitions that span multiple dates are rewritten only on a rerun; new dates are appended. With
        ``already_sized``, a date-partitioned table writes ``df`` without rebalancing or sorting it.
        """
        days = normalize_dates(days)
        with self._replacing(days) as is_rerun:
            if self._has_date_partitions():
                self._insert(df if already_sized else self._sized(df), overwrite=True)
            elif is_rerun:
                self._rewrite(self._with_rows_sharing_partitions(df, days))
            else:
                self._insert(self._sized(df), overwrite=False)

    def revise_days(
        self,
        transform: Callable[[DataFrame], DataFrame],
        days: DateOrDates,
        keys_df: DataFrame | None = None,
    ) -> None:
        """Rewrite the rows for ``days`` using ``transform``. The result is staged, so an interruption cannot lose data.

        Pass ``keys_df`` if ``transform`` only replaces rows that match it on all of its columns. If no existing
        row matches, nothing can be lost, so the new rows are appended without rewriting existing files.
        """
        days = normalize_dates(days)
        self._recover()
        existing_df = self.read_days(days)
        if keys_df is not None and (
            self.is_empty()
            or existing_df.join(keys_df, keys_df.columns, "semi").isEmpty()
        ):
            self.append(transform(existing_df.limit(0)))
        else:
            with self._replacing(days):
                self._rewrite(
                    self._with_rows_sharing_partitions(transform(existing_df), days)
                )

    def merge(
        self,
        batch_id: BatchId,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> list:
        """Upsert a batch exactly once and return the affected partition values.

        ``combine`` reduces rows to one per key. It is applied to the batch first, then to the union
        with the existing rows. The table must have a single partition column derived from the key,
        because only affected partitions are read and rewritten.
        """
        self._recover()
        (partition_column,) = self.spec.partition_by
        with self._staged(combine(df)) as (staging_name, updates_df):
            affected_partitions = _collect_partition_values(
                updates_df, partition_column
            )
            if affected_partitions and not self._journal.has_applied(batch_id):
                existing_df = self.read().filter(
                    F.col(partition_column).isin(affected_partitions)
                )
                if self.is_empty() or existing_df.isEmpty():
                    self._publish(updates_df, StagedWrite(staging_name, batch_id))
                else:
                    self._rewrite(
                        combine(updates_df.unionByName(existing_df)), batch_id
                    )
        return affected_partitions

    def compact(
        self,
        select_partitions: Callable[[DataFrame], DataFrame],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``combine`` to the partitions that ``select_partitions`` picks from the full table, and rewrite them."""
        self._recover()
        (partition_column,) = self.spec.partition_by
        if selected_partitions := _collect_partition_values(
            select_partitions(self.read()), partition_column
        ):
            self._rewrite(
                combine(
                    self.read().filter(
                        F.col(partition_column).isin(selected_partitions)
                    )
                )
            )

    def _create(self) -> None:
        folder_exists = self.folder.exists()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.spec.partition_by)})"
            if self.spec.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.spec.columns}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} LOCATION {to_sql_literal(self.folder.create())}"
        )
        if folder_exists and partition_clause:
            self.spark.catalog.recoverPartitions(self.name)

    def _sized(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns and sort within partitions; adaptive query execution splits large ones."""
        sort_columns = dict.fromkeys(
            self.spec.partition_by + self.spec.dated_by + self.spec.sort_by
        )
        return df.hint("rebalance", *self.spec.partition_by).sortWithinPartitions(
            *sort_columns
        )

    def _insert(
        self, df: DataFrame, overwrite: bool, write: StagedWrite = StagedWrite()
    ) -> None:
        spark = df.sparkSession
        columns = self.spark.table(self.name).columns
        commit_id_override = settings(
            spark, {_COMMIT_ID_CONF_KEY: secrets.randbits(31)}
        )
        with self._journal.writing(write), tune_for_many_partitions(
            spark
        ), commit_id_override:
            df.select(*columns).write.insertInto(self.name, overwrite)
        self.spark.catalog.refreshTable(self.name)

    def _partitions_holding(self, days: list[date]) -> list[Row]:
        """Return the partitions containing rows for ``days``, each with one file path used to detect an overwrite."""
        if self.is_empty():
            return []
        files_df = (
            self.read_days(days)
            .select(*self.spec.partition_by, "_metadata.file_path")
            .distinct()
        )
        partitions_df = files_df.groupBy(*self.spec.partition_by).agg(
            F.min("file_path").alias("some_file")
        )
        with tune_for_many_partitions(self.spark):
            return partitions_df.filter(F.col("some_file").isNotNull()).collect()

    @contextmanager
    def _replacing(self, days: list[date]) -> Iterator[bool]:
        """Yield whether ``days`` already have rows, then truncate any of their partitions that were not overwritten."""
        self._recover()
        stale_partitions = self._partitions_holding(days)
        yield bool(stale_partitions)
        for partition in stale_partitions:
            if Folder(self.spark, unquote(partition.some_file)).exists():
                self._clear(partition)

    def _has_date_partitions(self) -> bool:
        return set(self.spec.dated_by) <= set(self.spec.partition_by)

    def _with_rows_sharing_partitions(
        self, df: DataFrame, days: list[date]
    ) -> DataFrame:
        """Union ``df`` with the rows for other dates that must be preserved when ``days`` are rewritten."""
        if self._has_date_partitions():
            return df
        other_dates_df = self.read().filter(
            ~build_date_filter(days, self.spec.dated_by).eqNullSafe(True)
        )
        if "month" in self.spec.partition_by:
            other_dates_df = other_dates_df.filter(
                F.col("month").isin(sorted({day.isoformat()[:7] for day in days}))
            )
        return other_dates_df.unionByName(df.select(*self.schema.names))

    def _clear(self, partition: Row) -> None:
        partition_values = {name: partition[name] for name in self.spec.partition_by}
        null_columns = ", ".join(
            "NULL" for name in self.schema.names if name not in partition_values
        )
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {build_partition_clause(partition_values)} SELECT {null_columns} LIMIT 0"
        )

    def _rewrite(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        with self._staged(df) as (staging_name, staged_df):
            self._publish(staged_df, StagedWrite(staging_name, batch_id))

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[tuple[str, DataFrame]]:
        """Write ``df`` to a staging folder. The folder is kept if the block fails, because the journal may reference it."""
        staging_folder = self._journal.folder.new_subfolder("staged")
        with tune_for_many_partitions(df.sparkSession):
            staged_df = write_and_scan(df.select(*self.schema.names), staging_folder)
        yield staging_folder.name, staged_df
        staging_folder.remove()

    def _publish(self, staged_df: DataFrame, write: StagedWrite) -> None:
        self._insert(self._sized(staged_df), overwrite=True, write=write)

    def _recover(self) -> None:
        """Replay an interrupted staged write; after any other interrupted write, register the partitions it wrote."""
        pending_write = self._journal.interrupted()
        if pending_write and pending_write.stage:
            self._publish(
                self.spark.read.parquet(
                    str(self._journal.folder / pending_write.stage)
                ),
                pending_write,
            )
        elif pending_write and self.spec.partition_by:
            self.spark.catalog.recoverPartitions(self.name)


def _collect_partition_values(df: DataFrame, partition_column: str) -> list:
    return sorted(
        value for (value,) in df.select(partition_column).distinct().collect()
    )
