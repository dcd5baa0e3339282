"""Materialize intermediate results in the cluster's shared scratch folder, ``spark.checkpoint.dir``.

A materialized result survives executor loss and has its lineage truncated. It also has accurate size
statistics, so Spark broadcasts it in a join only if it is actually below the broadcast threshold and
shuffles it otherwise. This is why the library needs no broadcast hints.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from casechatter.storage.folders import Folder, ManagedFolder

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a folder that is accessible to all executors and deleted when the application exits."""
    return (
        Folder(spark, _get_checkpoint_dir(spark)).new_subfolder(label).remove_at_exit()
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the scratch folder and read them back. The result is valid until the application exits."""
    return write_and_scan(rows, create_scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[ManagedFolder]:
    """Like ``create_scratch_folder``, but delete the folder when the ``with`` block exits."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        folder.remove()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up when the ``with`` block exits, so long-running streams do not leak files."""
    with temporary_folder(rows.sparkSession, "rows") as folder:
        yield write_and_scan(rows, folder)


class RollingCheckpoint(AbstractContextManager):
    """A checkpoint for iterative computations: storing a result deletes the previous one.

    The latest result is deleted when the ``with`` block exits, or otherwise when the application exits.
    """

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession, "rows")
        checkpointed_df = write_and_scan(rows, folder)
        self.__exit__()
        self._folder = folder
        return checkpointed_df

    def __exit__(self, *_) -> None:
        if self._folder:
            self._folder.remove()


def write_and_scan(rows: DataFrame, folder: ManagedFolder) -> DataFrame:
    rows.write.mode("append").parquet(str(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="casechatter-"))
    return sc.getCheckpointDir()
