"""Helpers for any Hadoop-compatible file system available to the Spark session."""

from collections.abc import Callable

from pyspark.sql import SparkSession


class HadoopFiles:
    """Wrapper around the Hadoop FileSystem for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return (
            self.exists(path)
            and self._system.getFileStatus(self._path(path)).isDirectory()
        )

    def is_vacant(self, path: str) -> bool:
        """Return whether ``path`` is missing or an empty directory."""
        return not (self.exists(path) and self._system.listStatus(self._path(path)))

    def partitions(self, path: str) -> list[str]:
        """Return the sorted names of the ``column=value`` partition directories under ``path``."""
        statuses = self._system.globStatus(self._path(f"{path}/*=*"))
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, path: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of ``path``."""
        summary = self._system.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str, draft: str) -> None:
        """Create a file atomically by writing the new temporary file ``draft`` and renaming it."""
        stream = self._system.create(self._path(draft), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(
            self._path(draft), self._path(path)
        ):
            raise FileExistsError(f"{path} was created by another writer")

    def create_temporary_folder(self, path: str) -> Callable[[], object]:
        """Create a directory that is deleted on exit, and return a callback to delete it earlier.

        The path must not exist yet, so cleanup only ever removes files written by this run.
        """
        if self.exists(path):
            raise FileExistsError(path)
        temp_dir = self._path(path)
        self._system.mkdirs(temp_dir)
        self._system.deleteOnExit(temp_dir)
        return lambda: self._system.delete(temp_dir, True)
