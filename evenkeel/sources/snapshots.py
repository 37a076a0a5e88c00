"""Read validator snapshots and convert them to a splittable archive.

A document is ``{"data": [...]}`` or a top-level array. Every reader returns one row per array
element: the ``record`` and its source location (``shard_id`` and ``pos``). The record is a variant
or, with ``as_text``, single-line JSON text that preserves every value verbatim.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    left,
    length,
    parse_json,
    split,
    when,
)

from evenkeel import schemas
from evenkeel.operators.filters import with_pushdown_barrier, filter_not_null
from evenkeel.sources.documents import (
    allow_duplicate_keys,
    explode_elements,
    is_valid_json,
    with_elements,
)
from evenkeel.sources.json_files import JsonFiles, read_json_files, extract_record_texts
from evenkeel.sources.tables import scan_parquet

log = logging.getLogger(__name__)

RECORDS_KEY = "data"
ARCHIVE_SCHEMA = "shard_id bigint, pos bigint, record variant"

_LINE_FORMAT = '{"shard_id":%s,"pos":%s,"record":%s}'


class CorruptSnapshotError(ValueError):
    """A snapshot file is not exactly one valid JSON value."""


@dataclass(frozen=True)
class Snapshot:
    """A snapshot's records. Corrupt documents may be counted during the first action on them."""

    records: DataFrame
    count_broken: Callable[[], int] = lambda: 0

    def report_broken(self) -> int:
        """Return the corrupt document count, warning if nonzero. Call after writing the records."""
        corrupt_count = self.count_broken()
        if corrupt_count:
            log.warning(
                "%d snapshot documents are not valid JSON and gave no records",
                corrupt_count,
            )
        return corrupt_count


def with_snapshot_elements(shards: DataFrame) -> DataFrame:
    """Add an ``elements`` column with each document's records, or null for unsupported formats."""
    return with_elements(shards, col("body"), bare_arrays=True)


def extract_snapshot_records(shards: DataFrame) -> DataFrame:
    """Explode the shards' documents into unvalidated records, skipping corrupt documents."""
    return explode_elements(with_snapshot_elements(shards.select("shard_id", "body")))


def snapshot_from_shards(shards: DataFrame, as_text: bool = False) -> Snapshot:
    """Extract records like :func:`extract_snapshot_records`, and count corrupt documents."""
    shards = shards.select("shard_id", "body")
    body = col("body")
    observation = Observation()
    if as_text:
        checked = with_pushdown_barrier(shards, is_valid=is_valid_json(body))
        texts = extract_record_texts(when(col("is_valid"), body), RECORDS_KEY)
        documents = with_pushdown_barrier(checked, elements=texts)
        is_corrupt = ~col("is_valid")
    else:
        documents = with_snapshot_elements(shards)
        is_corrupt = col("elements").isNull() & ~is_valid_json(body)
    observed = documents.observe(observation, count_if(is_corrupt).alias("broken"))
    records = explode_elements(observed.select("shard_id", "elements"))
    return Snapshot(records, lambda: observation.get["broken"])


def snapshot_from_files(files: JsonFiles, as_text: bool = False) -> Snapshot:
    """Build a snapshot from the valid files. Each file is a shard, identified by its path hash."""
    records = files.records.withColumnRenamed("file_id", "shard_id")
    if not as_text:
        allow_duplicate_keys(records.sparkSession)
        records = with_pushdown_barrier(records, record=parse_json("record"))
    return Snapshot(records, filter_not_null(files.verdicts, "fault").count)


def require_valid_files(files: JsonFiles) -> None:
    """Raise :class:`CorruptSnapshotError` for the first file that failed validation."""
    invalid_file = filter_not_null(files.verdicts, "fault").orderBy("path").first()
    if invalid_file:
        raise CorruptSnapshotError(f"{invalid_file.path} {invalid_file.fault}")


def read_shard_table(spark: SparkSession, path: str, as_text: bool = False) -> Snapshot:
    """Read a Parquet table with one document per row."""
    return snapshot_from_shards(
        scan_parquet(spark, path, schemas.SNAPSHOT_SHARDS), as_text
    )


def read_shard_files(spark: SparkSession, path: str, as_text: bool = False) -> Snapshot:
    """Read one document per file, of any size or formatting. Corrupt files are skipped."""
    return snapshot_from_files(read_json_files(spark, path, RECORDS_KEY), as_text)


def read_large_document(
    spark: SparkSession, path: str, as_text: bool = False
) -> Snapshot:
    """Read documents like :func:`read_shard_files`, but raise if any file is corrupt."""
    files = read_json_files(spark, path, RECORDS_KEY)
    require_valid_files(files)
    return snapshot_from_files(files, as_text)


def write_archive(raw_records: DataFrame, path: str) -> int:
    """Overwrite a JSON Lines archive with the records that are objects, and return their count."""
    observation = Observation()
    objects = raw_records.where(col("record").startswith("{"))
    lines = objects.select(format_string(_LINE_FORMAT, "shard_id", "pos", "record"))
    lines.observe(observation, count("*").alias("lines")).write.mode("overwrite").text(
        path
    )
    return observation.get["lines"]


def read_archive(spark: SparkSession, path: str, as_text: bool = False) -> Snapshot:
    """Read an archive written by :func:`write_archive`."""
    allow_duplicate_keys(spark)
    if not as_text:
        return Snapshot(spark.read.schema(ARCHIVE_SCHEMA).json(path, mode="FAILFAST"))
    lines = with_pushdown_barrier(
        spark.read.text(path), parts=split("value", "[:,]", 6)
    )
    shard_id, pos, rest = (col("parts")[index] for index in (1, 3, 5))
    fields = shard_id.try_cast("long"), pos.cast("long"), left(rest, length(rest) - 1)
    return Snapshot(lines.select(*fields).toDF("shard_id", "pos", "record"))


SNAPSHOT_READERS = {
    "table": read_shard_table,
    "files": read_shard_files,
    "document": read_large_document,
    "archive": read_archive,
}


def read_snapshot(
    spark: SparkSession, path: str, layout: str = "table", as_text: bool = False
) -> Snapshot:
    return SNAPSHOT_READERS[layout](spark, path, as_text)
