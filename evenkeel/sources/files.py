"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.uri = uri.rstrip("/")
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> set[str]:
        """Return the names of the directory's entries, or an empty set if it does not exist."""
        if not self.exists():
            return set()
        return {
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        }

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        self._system.create(self._path).close()

    def move_to(self, target: HadoopPath) -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths created by the current run."""
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete this path on application exit. Use only on paths created by the current run."""
        self._system.deleteOnExit(self._path)
