"""Minimal file system helpers for any storage that Spark can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Methods take paths relative to the folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(location))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._fs.makeQualified(root).toString()

    def locate(self, path: str) -> str:
        """Return the fully qualified location of `path`."""
        return f"{self.location}/{path}"

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI of `path`."""
        return self._resolve(path).toUri().toString()

    def _resolve(self, path: str):
        return self._hadoop_path(self.locate(path))

    def size(self, path: str) -> int | None:
        """Return the total size of `path` in bytes, or None if it does not exist."""
        target = self._resolve(path)
        return (
            self._fs.getContentSummary(target).getLength()
            if self._fs.exists(target)
            else None
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._resolve(pattern)) or []
        return [
            status.getPath().toString().removeprefix(f"{self.location}/")
            for status in statuses
        ]

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self._fs.exists(self._resolve(path))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into memory."""
        stream = self._fs.open(self._resolve(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file."""
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._resolve(f"{path}.{uuid.uuid4().hex}.draft")
        target = self._resolve(path)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(f"another writer created {self.locate(path)}")


class TemporaryFolder(Folder):
    """A uniquely named temporary folder. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/lexiloupe-{uuid.uuid4().hex}")
        self._own_path = self._hadoop_path(self.location)
        self._fs.mkdirs(self._own_path)
        self._fs.deleteOnExit(self._own_path)

    def remove(self) -> None:
        """Delete the folder immediately instead of on application exit."""
        self._fs.cancelDeleteOnExit(self._own_path)
        self._fs.delete(self._own_path, True)
