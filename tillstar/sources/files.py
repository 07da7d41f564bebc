"""File operations for publishing tables on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

from tillstar.errors import WarehouseError


class FileStore:
    """File operations on paths relative to a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def location(self, path: str) -> str:
        return f"{self.root}/{path}"

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._at(path)).toString()

    def _at(self, path: str):
        return self._path(self.location(path))

    def exists(self, path: str) -> bool:
        return self._system.exists(self._at(path))

    def children(self, path: str) -> list[str]:
        """List the names in a folder, excluding hidden entries that Spark ignores."""
        if not self.exists(path):
            return []
        names = [
            status.getPath().getName()
            for status in self._system.listStatus(self._at(path))
        ]
        return [child for child in names if not child.startswith(("_", "."))]

    def size(self, path: str) -> int:
        """Return the total size of a file or folder in bytes, or 0 if it does not exist."""
        return (
            self._system.getContentSummary(self._at(path)).getLength()
            if self.exists(path)
            else 0
        )

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._at(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._at(path))
        try:
            return bytes(
                getattr(self._jvm, "org.apache.commons.io.IOUtils").toByteArray(stream)
            ).decode()
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._system.create(self._at(path), True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def move(self, source_path: str, target_path: str) -> None:
        """Rename a file or folder. The target must not exist."""
        target = self._at(target_path)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._at(source_path), target
        ):
            raise WarehouseError(
                f"cannot move {self.location(source_path)} to {self.location(target_path)}"
            )

    def remove(self, path: str) -> None:
        """Recursively delete a working folder. Callers must only pass paths they generated in this run."""
        self._system.delete(self._at(path), True)


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified URI to an Arrow file system and path, for tasks that access files directly."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe="/:@")
    )
