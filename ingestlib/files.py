"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileStore:
    """Store for small files under a root directory. Never overwrites, and deletes only its ``scratch`` directories."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def location(self) -> str:
        """The fully qualified root URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._root).toString()

    def exists(self, name: str) -> bool:
        """Check whether a file or directory exists at this relative path."""
        return self._files.exists(self._path(name))

    def list(self, name: str) -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._path(name))
        ]

    def size(self, name: str) -> int:
        """Return the size of a file or directory in bytes, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._path(name)).getLength()
            if self.exists(name)
            else 0
        )

    def modified_at(self, name: str) -> int | None:
        """Return a file's modification time in epoch milliseconds, or None if it does not exist."""
        return (
            self._files.getFileStatus(self._path(name)).getModificationTime()
            if self.exists(name)
            else None
        )

    def read(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically, so readers never see a partial write."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self._path(name)} was written by someone else.")

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Create a uniquely named temporary subdirectory and delete it on exit."""
        temp_dir = self._path(f"scratch-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)

    def _path(self, name: str):
        return self._path_class(self._root, name)
