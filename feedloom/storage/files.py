"""Basic file operations, using the session's Hadoop file systems."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Append `parts` to the path or URI `folder`, ignoring any trailing slash on it."""
    return "/".join([str(folder).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


class Location:
    """A file or folder: local, on HDFS or in an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_local(self) -> bool:
        """Return whether this path is on a locally mounted file system."""
        return self._files.getUri().getScheme() == "file"

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def children(self) -> dict[str, int]:
        """Return the names and sizes of this folder's non-hidden entries, sorted by name."""
        entries = self._files.listStatus(self._path)
        sizes = {entry.getPath().getName(): entry.getLen() for entry in entries}
        return {
            name: sizes[name]
            for name in sorted(sizes)
            if not name.startswith((".", "_"))
        }

    def make_folder(self) -> None:
        """Create this folder and its parents."""
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        """Read the entire file as text. Intended for small files."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Write a small text file, which must not already exist."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, path: str) -> None:
        """Rename this file or folder to `path`, which must not already exist."""
        target = Location(self._spark, path)
        if target.exists():
            raise FileExistsError(path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self._path.toString()} to {path}")
