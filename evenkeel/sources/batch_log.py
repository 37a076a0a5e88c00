"""A Parquet table that appends streaming micro-batches and periodically compacts them.

Each batch is written to its own small directory, leaving existing data untouched. Once a level has
four directories, they are compacted into one at the next level. After ``n`` batches a row has been
rewritten at most ``log4(n)`` times, and a reader opens at most three directories per level.

The batch count alone determines which directories are active. A batch writes only to inactive
directories and commits the new count last, so a failure at any point causes no data loss.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from evenkeel.sources.files import HadoopPath
from evenkeel.sources.tables import empty_table

COMPACTION_FAN_IN = 4

# Prefix of the commit marker, an empty file in the newest directory. The suffix is the batch count.
_COUNT_PREFIX = "_batches_"


class BatchLog:
    """A log of micro-batches with tiered compaction.

    ``reduce`` drops superseded rows. Files are sorted by ``order`` to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        order: Sequence[str],
        reduce: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self._spark = spark
        self._root = HadoopPath(spark, path)
        self._schema = schema
        self._order = order
        self._reduce = reduce

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the next batch, or replay the latest one, and return its rows read from storage."""
        count = self.batch_count()
        if batch_id not in (count - 1, count):
            raise ValueError(
                f"{self._root.uri} holds {count} batches; {batch_id} cannot follow"
            )

        batch_dir = _folder(0, batch_id % COMPACTION_FAN_IN)
        self._write(df, batch_dir)
        newest_dir, *older_dirs = _batch_folders(batch_id + 1)
        if newest_dir != batch_dir:
            dirs_to_compact = [
                batch_dir,
                *(name for name in _batch_folders(batch_id) if name not in older_dirs),
            ]
            self._write(self._reduce(self._scan(dirs_to_compact)), newest_dir)
        (self._root / newest_dir / f"{_COUNT_PREFIX}{batch_id + 1}").touch()
        return self._scan([batch_dir])

    def before(self, batch_id: int) -> DataFrame:
        """Read the batches before ``batch_id`` (the latest or next batch) without applying ``reduce``."""
        return self._scan(_batch_folders(batch_id))

    def folders_before(self, batch_id: int) -> list[str]:
        """Return the paths of the directories that :meth:`before` reads."""
        return [f"{self._root.uri}/{name}" for name in _batch_folders(batch_id)]

    def read(self) -> DataFrame:
        """Read all committed batches and apply ``reduce``."""
        return self._reduce(self.before(self.batch_count()))

    def batch_count(self) -> int:
        names = (
            name
            for directory in self._root.names()
            for name in (self._root / directory).names()
        )
        markers = (name for name in names if name.startswith(_COUNT_PREFIX))
        return max(
            (int(marker.removeprefix(_COUNT_PREFIX)) for marker in markers), default=0
        )

    def _write(self, df: DataFrame, directory: str) -> None:
        self._save(df.select(*self._schema.names), (self._root / directory).uri)

    def _save(self, df: DataFrame, path: str) -> None:
        df.sortWithinPartitions(*self._order).write.parquet(path, mode="overwrite")

    def _scan(self, directories: Sequence[str]) -> DataFrame:
        if not directories:
            return empty_table(self._spark, self._schema)
        paths = (f"{self._root.uri}/{name}" for name in directories)
        return self._spark.read.schema(self._schema).parquet(*paths)


def _folder(level: int, index: int) -> str:
    return f"level{level}-{index}"


def _batch_folders(batch_count: int, level: int = 0) -> list[str]:
    """List the active directories after ``batch_count`` batches, newest first.

    Each digit of the count, in base ``COMPACTION_FAN_IN``, is the number of directories at one level.
    """
    if not batch_count:
        return []
    level_dirs = [
        _folder(level, index)
        for index in reversed(range(batch_count % COMPACTION_FAN_IN))
    ]
    return level_dirs + _batch_folders(batch_count // COMPACTION_FAN_IN, level + 1)
