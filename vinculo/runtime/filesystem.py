"""File operations for jobs, on any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    path: str
    size: int
    modified: int


class FileSystem:
    """Wraps the Hadoop file system for ``location``: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def depth(self, path: str) -> int:
        """Return the number of components in the absolute path."""
        return self._fs.makeQualified(self._path(path)).depth()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names_in(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        ]

    def files_below(self, path: str) -> Iterator[FileInfo]:
        entries = self._fs.listFiles(self._path(path), True)
        while entries.hasNext():
            entry = entries.next()
            yield FileInfo(
                entry.getPath().toString(), entry.getLen(), entry.getModificationTime()
            )

    def stamp(self, path: str) -> str:
        """Fingerprint the name, size and modification time of every file under ``path``."""
        # Summing hashes is order-independent, so the listing is never held in memory or sorted.
        hashes = (
            hashlib.sha256(repr(file).encode()) for file in self.files_below(path)
        )
        return hex(sum(int(file_hash.hexdigest(), 16) for file_hash in hashes))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small file with a single write."""
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        self.write_text(f"{path}.draft", text)
        if not self._fs.rename(self._path(f"{path}.draft"), self._path(path)):
            raise OSError(f"could not create {path}")

    def create_temporary_folder(self, path: str) -> Callable[[], None]:
        """Create a new directory, deleted on application exit or by the returned callback."""
        directory = self._path(path)
        if self._fs.exists(directory) or not self._fs.mkdirs(directory):
            raise OSError(f"could not create a new folder at {path}")
        self._fs.deleteOnExit(directory)

        def cleanup() -> None:
            self._fs.delete(directory, True)
            self._fs.cancelDeleteOnExit(directory)

        return cleanup
