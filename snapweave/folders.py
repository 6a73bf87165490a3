"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop path wrapper for file system operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        return self._file_system.getFileStatus(self._location).isFile()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._file_system.getContentSummary(self._location).getLength()

    def modified(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._file_system.getFileStatus(self._location).getModificationTime()

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def names(self) -> list[str]:
        """List the names of direct children, or return an empty list if the path does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        ]

    def digest(self) -> str:
        """Hash the directory listing. Spark never reuses file names, so every write changes it."""
        return hashlib.sha256("/".join(sorted(self.names())).encode()).hexdigest()
