"""Parquet directories that support point lookups by integer key, without a full scan.

Each directory is globally sorted by key and written as bounded-size files with small pages. A
sidecar index stores each file's min and max key. A lookup opens only the files whose range contains
a requested key, and for small key sets Parquet's page index prunes the scan to individual pages.
The amount read therefore depends on the number of requested keys, not on the table's size or key
distribution.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when
from pyspark.sql.types import StructType

from evenkeel.operators.joins import join_lookup
from evenkeel.operators.running import max_before, with_running
from evenkeel.operators.unions import union_all
from evenkeel.sources.batch_log import BatchLog
from evenkeel.sources.tables import empty_table

# Maximum number of keys to push down as a scan filter. Larger key sets rely on the join alone.
MAX_PUSHED_KEYS = 200

# Parquet readers skip names that begin with an underscore.
_INDEX = "_index/key_ranges"
_INDEX_SCHEMA = "file string, low bigint, high bigint"


@dataclass(frozen=True)
class KeyedFileLayout:
    """Row limits for files and pages, which bound how much a lookup reads per key and directory."""

    rows_per_file: int = 1 << 19
    rows_per_page: int = 1 << 9


def write_keyed(
    df: DataFrame, path: str, key: str, layout: KeyedFileLayout = KeyedFileLayout()
) -> DataFrame:
    """Overwrite and index a directory for :func:`lookup_by_keys`, and return its rows read from storage."""
    size_options = {
        "maxRecordsPerFile": layout.rows_per_file,
        "parquet.page.row.count.limit": layout.rows_per_page,
    }
    df.orderBy(key).write.options(**size_options).parquet(path, mode="overwrite")
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    by_file = stored_df.groupBy(col("_metadata.file_name").alias("file"))
    key_ranges = by_file.agg(
        F.min(_sort_key(key)).alias("low"), F.max(_sort_key(key)).alias("high")
    )
    key_ranges.write.parquet(f"{path}/{_INDEX}")
    return stored_df


def lookup_by_keys(
    keys: DataFrame, directories: Sequence[str], schema: StructType
) -> DataFrame:
    """Return the rows in ``directories`` that match ``keys``, a materialized table of just the key column.

    Matching is null-safe. File pruning collects only the list of files to read to the driver.
    """
    spark, (key,) = keys.sparkSession, keys.columns
    files = _find_files_for_keys(keys, directories) if directories else []
    if not files:
        return empty_table(spark, schema)
    df = spark.read.schema(schema).parquet(*files)
    key_rows = keys.take(MAX_PUSHED_KEYS + 1)
    if len(key_rows) <= MAX_PUSHED_KEYS:
        # Parquet prunes an IN list only by its min and max, but checks OR predicates individually.
        literals = ("NULL" if value is None else f"{value:d}L" for (value,) in key_rows)
        df = df.where(" OR ".join(f"`{key}` <=> {value}" for value in literals))
    return join_lookup(df, keys, [key], "semi")


class KeyedBatchLog(BatchLog):
    """A :class:`BatchLog` whose directories are sorted and indexed for :func:`lookup_by_keys`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        reduce: Callable[[DataFrame], DataFrame],
        layout: KeyedFileLayout = KeyedFileLayout(),
    ) -> None:
        super().__init__(spark, path, schema, [key], reduce)
        self._key, self._layout = key, layout

    def _save(self, df: DataFrame, path: str) -> None:
        write_keyed(df, path, self._key, self._layout)


def _sort_key(key: str) -> Column:
    """Map a null key to the minimum bigint, to match the files' nulls-first sort order."""
    return coalesce(key, lit(-(2**63)))


def _find_files_for_keys(keys: DataFrame, directories: Sequence[str]) -> list[str]:
    """Find the files whose key range contains a requested key, using a sweep line.

    A file matches if the largest requested key at or below its max is also at or above its min.
    """
    reader = keys.sparkSession.read.schema(_INDEX_SCHEMA)
    range_ends = (
        reader.parquet(f"{directory}/{_INDEX}").select(
            col("high").alias("at"),
            concat(lit(f"{directory}/"), "file").alias("file"),
            "low",
        )
        for directory in directories
    )
    # Key events have a null file, so they sort before a file whose range ends at the same value.
    events = union_all(keys.select(_sort_key(keys.columns[0]).alias("at")), *range_ends)
    last_key = max_before(when(col("file").isNull(), col("at")))
    with_last_key = with_running(events, [], ["at", "file"], last_key=last_key)
    return [
        row.file for row in with_last_key.where(col("last_key") >= col("low")).collect()
    ]
