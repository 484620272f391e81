"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around Spark's Hadoop client for the file system containing `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way in any process."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def matches(self, pattern: str) -> bool:
        """Return whether a path or glob matches any file or directory."""
        return bool(self._system.globStatus(self._path(pattern)))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def stamp(self, path: str) -> str:
        """Return a fingerprint for detecting rewrites: the first file's path and mtime, plus the total size."""
        files = self._system.listFiles(self._path(path), True)
        if not files.hasNext():
            return self.absolute(path)
        first_file = files.next()
        return f"{first_file.getPath().toString()} {first_file.getModificationTime()} {self.size(path)}"

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, raising `FileExistsError` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def new_path(self, prefix: str) -> str:
        """Generate a unique path starting with `prefix`."""
        path = f"{prefix}{uuid.uuid4().hex}"
        self._own.add(path)
        return path

    def release(self, path: str) -> None:
        """Delete a path generated by this instance's `new_path`. Other paths are ignored."""
        if path in self._own:
            self._own.remove(path)
            self._system.delete(self._path(path), True)
