"""Small-file I/O and directory listings on any storage Spark supports, via the Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def subfolders(self) -> list[str]:
        entries = self._fs.listStatus(self._hadoop_path(self.path))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new text file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/downdraft-{uuid.uuid4().hex}")
        self._made = self._hadoop_path(self.path)
        if self._fs.exists(self._made):
            raise FileExistsError(f"{self.path} exists already")
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._made)
        self._fs.delete(self._made, True)
