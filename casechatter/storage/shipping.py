"""Distribute this library to the executors as a zip archive in the shared scratch folder."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

import casechatter
from casechatter.storage.scratch import create_scratch_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers, once per application."""
    package_dir = Path(casechatter.__file__).parent
    # If the package is not a directory, it was imported from an archive that spark-submit has already distributed.
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    folder = create_scratch_folder(spark, package_dir.name)
    zip_path = folder / f"{folder.name}.zip"
    zip_path.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(str(zip_path))
    _shipped_contexts.add(spark.sparkContext)
