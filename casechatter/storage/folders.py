"""Folder operations using the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

from __future__ import annotations

from contextlib import closing
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession

# By default, a file stream ignores files over a week older than the newest one, which can skip moved or restored files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "100000d"}


class Folder:
    """A path on one of the session's file systems; ``folder / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(hadoop_path)

    def __truediv__(self, name: str) -> Folder:
        return self._at(self._path.suffix(f"/{name}"))

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def bare_path(self) -> str:
        """The path without scheme and host."""
        return self._path.toUri().getPath()

    @property
    def arrow_uri(self) -> str:
        """The URI that tasks use to access this path through ``pyarrow.fs``, which expects ``s3`` instead of ``s3a``."""
        scheme, _, rest = quote(str(self), safe=":/@").partition(":")
        return f"{'s3' if scheme == 's3a' else scheme}:{rest}"

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> Folder:
        self._fs.mkdirs(self._path)
        return self

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def holds_data(self) -> bool:
        """Return whether this folder contains anything other than the hidden files that Spark's readers skip."""
        return self.has_match("[^_.]*")

    def has_match(self, pattern: str) -> bool:
        return len(self._matches(pattern)) > 0

    def glob(self, pattern: str) -> list[Folder]:
        """Return the existing paths under this folder that match a glob pattern."""
        return [self._at(status.getPath()) for status in self._matches(pattern)]

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_bytes(self, content: bytes) -> None:
        with closing(self._fs.create(self._path, True)) as stream:
            stream.write(content)

    def move_to(self, target: Folder) -> None:
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def new_subfolder(self, prefix: str) -> ManagedFolder:
        """Create a subfolder whose name is unique across runs."""
        return self._at(
            self._path.suffix(f"/{prefix}_{uuid4().hex}"), ManagedFolder
        ).create()

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._path.suffix(f"/{pattern}")) or []

    def _at(self, path, folder_class: type | None = None):
        folder = object.__new__(folder_class or Folder)
        folder.spark, folder._fs, folder._path = self.spark, self._fs, path
        return folder


class ManagedFolder(Folder):
    """A folder created by ``Folder.new_subfolder``. These are the only paths this library deletes."""

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> ManagedFolder:
        self._fs.deleteOnExit(self._path)
        return self
