"""File system operations that Spark's readers and writers do not provide, for any Hadoop-compatible storage."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path matching a glob pattern, or ``None`` if nothing matches."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file, raising an error if the file already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove_scratch(self, path: str) -> None:
        """Recursively delete a scratch folder created by this run."""
        self._fs.delete(self._path(path), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")


def require_path(spark: SparkSession, path: str) -> str:
    """Check that ``path`` exists and return it, so a missing input is never treated as empty."""
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"no such file or folder: {path}")
    return path
