"""File listing, size lookups and small-file I/O through the session's Hadoop FileSystem."""

from __future__ import annotations

import re
from typing import Any

from pyspark.sql import SparkSession


class FileStore:
    """Hadoop FileSystem wrapper for the files under a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_type(root)
        self._system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self, pattern: str) -> list[str]:
        """List the names that match a glob. Matching runs in the JVM because each name fetched costs two Py4J calls."""
        # Escape glob metacharacters in the root path so that they match literally.
        escaped_root = re.sub(r"[][*?{}\\]", r"\\\g<0>", self._root.toString())
        return [
            status.getPath().getName()
            for status in self._system.globStatus(
                self._path_type(escaped_root, pattern)
            )
            or ()
        ]

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(name)).getLength()

    def remove(self, name: str) -> None:
        """Recursively delete a directory. Use only on directories that the caller created."""
        self._system.delete(self._path(name), True)

    def read(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def head(self, name: str, n_bytes: int) -> bytes:
        """Read up to ``n_bytes`` from the start of a file."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def write(self, name: str, content: str) -> None:
        """Write a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path(f"{name}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(name)):
            raise OSError(f"Could not publish {self._path(name).toString()}")

    def _path(self, name: str) -> Any:
        return self._path_type(self._root, name)
