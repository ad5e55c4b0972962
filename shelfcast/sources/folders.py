"""Folder operations using the Hadoop FileSystem API (HDFS, object store, local)."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if the URI scheme is not ``file``."""
        uri = self._files.makeQualified(self._handle).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def full_path(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def holds(self, name: str) -> bool:
        """Return whether a file or folder exists at a relative path."""
        return self._files.exists(self._handle.suffix(f"/{name}"))

    def touch(self, name: str) -> None:
        """Create an empty file at a relative path."""
        self._files.createNewFile(self._handle.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._handle)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._handle).getLength()

    def move_to(self, path: str) -> None:
        """Rename the folder to a path that does not exist yet."""
        target = HadoopPath(self.spark, path)
        self._files.mkdirs(target._handle.getParent())
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise OSError(f"cannot move {self.path} to {path}")
