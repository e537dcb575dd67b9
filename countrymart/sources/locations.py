"""Lightweight file operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A file or directory path for listings and small metadata files. Use DataFrames for data I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def file_count(self) -> int:
        """Count the files under this directory recursively."""
        return self._files.getContentSummary(self._path).getFileCount()

    def walk(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the URI and size of every file, including hidden files."""
        entries = self._files.listFiles(self._path, True)
        while entries.hasNext():
            entry = entries.next()
            yield entry.getPath().toUri().toString(), entry.getLen()

    def uri(self) -> str:
        return self._files.makeQualified(self._path).toUri().toString()

    def stamp(self) -> str:
        """Return a metadata signature for detecting added, removed or replaced files."""
        summary = self._files.getContentSummary(self._path)
        modified_at = self._files.getFileStatus(self._path).getModificationTime()
        return (
            f"{self.path} {summary.getFileCount()} {summary.getLength()} {modified_at}"
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file. It must not already exist."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.partial")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: Location) -> None:
        """Rename this file to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(target.path)

    def new_temporary_folder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(folder._path)
        self._files.deleteOnExit(folder._path)
        return folder
