"""Incremental updates to a partitioned Parquet table.

The table uses the standard Hive-style ``key=value`` layout, so any Parquet reader can read it.
Updates use Spark's dynamic partition overwrite. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, floor, lit, pmod
from pyspark.sql.types import DataType, StructType

from evenkeel import schemas
from evenkeel.sources.files import HadoopPath
from evenkeel.sources.tables import empty_table, scan_parquet

Partition = date | int

# Parquet readers skip names that begin with an underscore.
_STAGING_DIR = "_staging"
_READY_MARKER = "_READY"
_PUBLISHED_MARKER = "_PUBLISHED"
# Created by Spark when a full-table overwrite starts, and removed on commit.
_UNCOMMITTED_DIR = "_temporary"


def id_bucket(column: str, ids_per_bucket: int, buckets: int) -> Column:
    """Map a numeric id to one of ``buckets`` partitions, grouping ranges of consecutive ids."""
    return pmod(floor(col(column) / ids_per_bucket), lit(buckets)).cast("int")


class PartitionedTable:
    """A Parquet table partitioned by ``key`` and, optionally, ``subkeys``.

    ``key`` is a non-null date or bucket number, so its cardinality stays low regardless of the
    table's size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        *subkeys: str,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.key = key
        self._levels = (key, *subkeys)
        self._root = HadoopPath(spark, path)

    def is_new(self) -> bool:
        """Return True if no data is stored or staged, or an :meth:`overwrite` was interrupted."""
        if (self._root / _UNCOMMITTED_DIR).exists():
            return True
        return (
            not self._stored_folders(None) and not (self._root / _STAGING_DIR).names()
        )

    def companion(self, name: str, schema: StructType) -> "PartitionedTable":
        """Return a sidecar table with the same partition key, stored in a hidden subdirectory."""
        return PartitionedTable(
            self.spark, (self._root / f"_{name}").uri, schema, self.key
        )

    def widened(self, **columns: DataType) -> "PartitionedTable":
        """Return this table with extra columns, which are null in rows written without them."""
        schema = schemas.columns(self.schema, **columns)
        return PartitionedTable(self.spark, self._root.uri, schema, *self._levels)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing other partitions' files."""
        return self._scan(self._stored_folders(partitions))

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``."""
        return [row[self.key] for row in df.select(self.key).distinct().collect()]

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(self._clustered(df), "static")

    def append(self, df: DataFrame) -> None:
        """Append ``df``. For initial loads only: if interrupted, the table is treated as new."""
        self._clustered(df).write.parquet(self._root.uri, "append", list(self._levels))

    def put(self, df: DataFrame) -> list[Partition]:
        """Overwrite the partitions present in ``df`` and return their partition values."""
        # Recover first, or an interrupted rewrite would later be published over these newer rows.
        self.recover()
        observation = Observation()
        self._write(self._observed(self._clustered(df), observation), "dynamic")
        return observation.get["partitions"]

    def replace(self, partitions: Collection[Partition], df: DataFrame) -> None:
        """Overwrite ``partitions`` with ``df``, truncating those that receive no rows.

        ``df`` must not be read from this table. An interrupted call can safely be retried.
        """
        existing_dirs = self._stored_folders(partitions)
        self._empty(existing_dirs - self._folder_names(self.put(df)))

    def rewrite(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform``, which must be idempotent.

        An overwrite deletes a partition's old files before the new ones are in place, so a failure
        in between would lose data. The result is therefore fully staged first, and a later call
        publishes anything staged by an interrupted one.
        """
        self.recover()
        if not partitions:
            return
        existing_dirs = self._stored_folders(partitions)
        transformed = transform(self._scan(existing_dirs)).select(*self.schema.names)
        if not existing_dirs:
            self.put(transformed)
            return

        staging_path = self._root / _STAGING_DIR / uuid.uuid4().hex
        observation = Observation()
        self._observed(transformed, observation).write.parquet(staging_path.uri)
        (staging_path / _READY_MARKER).touch()
        self._publish(staging_path)
        self._empty(existing_dirs - self._folder_names(observation.get["partitions"]))
        (staging_path / _READY_MARKER).remove()
        staging_path.remove()

    def recover(self) -> None:
        """Publish data staged by an interrupted :meth:`rewrite`, keeping its staging directory."""
        staging_root = self._root / _STAGING_DIR
        for name in staging_root.names():
            path = staging_root / name
            if (path / _READY_MARKER).exists() and not (
                path / _PUBLISHED_MARKER
            ).exists():
                self._publish(path)
                (path / _PUBLISHED_MARKER).touch()

    def _publish(self, path: HadoopPath) -> None:
        self._write(
            self._clustered(scan_parquet(self.spark, path.uri, self.schema)), "dynamic"
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        return df.select(*self.schema.names).hint("rebalance", self.key)

    def _observed(self, df: DataFrame, observation: Observation) -> DataFrame:
        return df.observe(observation, collect_set(self.key).alias("partitions"))

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.write.partitionBy(*self._levels)
        writer.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(self._root.uri, mode="overwrite", compression="snappy")

    def _empty(self, partition_dirs: set[str]) -> None:
        for name in partition_dirs:
            empty_df = empty_table(self.spark, self.schema).drop(*self._levels)
            empty_df.write.parquet(f"{self._root.uri}/{name}", mode="overwrite")

    def _scan(self, partition_dirs: set[str]) -> DataFrame:
        if not partition_dirs:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self._root.uri)
        paths = (f"{self._root.uri}/{name}" for name in sorted(partition_dirs))
        return reader.parquet(*paths).select(*self.schema.names)

    def _stored_folders(self, partitions: Collection[Partition] | None) -> set[str]:
        existing_dirs = {
            name for name in self._root.names() if not name.startswith(("_", "."))
        }
        if not all(name.startswith(f"{self.key}=") for name in existing_dirs):
            raise ValueError(f"{self._root.uri} is not a table split by {self.key}")
        if partitions is None:
            return existing_dirs
        return existing_dirs & self._folder_names(partitions)

    def _folder_names(self, partitions: Collection[Partition]) -> set[str]:
        return {f"{self.key}={partition}" for partition in partitions}
