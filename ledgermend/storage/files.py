"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class StoragePath:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, as resolved by the session."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match a glob pattern."""
        matches = self._file_system.globStatus(self._hadoop_path.suffix(f"/{pattern}"))
        return sorted(match.getPath().toString() for match in matches or ())

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_file = StoragePath(self._spark, f"{self.path}.{uuid.uuid4().hex}")
        temp_file.write_text(text)
        if self.exists() or not self._file_system.rename(
            temp_file._hadoop_path, self._hadoop_path
        ):
            raise FileExistsError(self.path)

    def set_modified(self, epoch_millis: int) -> None:
        self._file_system.setTimes(self._hadoop_path, epoch_millis, -1)

    def new_child(self, prefix: str) -> str:
        """Return a unique path under this folder."""
        return f"{self.path}/{prefix}-{uuid.uuid4().hex}"

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Yield a unique subfolder path and delete the subfolder on exit."""
        child = StoragePath(self._spark, self.new_child(prefix))
        try:
            yield child.path
        finally:
            self._file_system.delete(child._hadoop_path, True)
