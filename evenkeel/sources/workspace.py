"""Scratch directories on storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from evenkeel.sources.files import HadoopPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Writer options for rows up to megabytes in size. Spark reads thousands of rows per batch, but
# never more than one row group, so small row groups bound the reader's memory usage.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
    "parquet.enable.dictionary": False,
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    Falls back to a temporary directory only in local mode, where all tasks run on this machine.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="evenkeel-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that is deleted when the application exits.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table also
    supports column pruning and gives the planner accurate size statistics.
    """
    return _write_and_read(df)[0]


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate table in the shared directory."""

    rows: DataFrame
    count: int
    _location: HadoopPath

    def discard(self) -> None:
        """Delete the table's files before the application exits. It cannot be read afterwards."""
        self._location.remove()


def store(
    df: DataFrame, options: Mapping[str, object] | None = None
) -> MaterializedTable:
    """Like :func:`materialize`, for iterative jobs: counts rows on write and allows cleanup."""
    observation = Observation()
    result, location = _write_and_read(
        df.observe(observation, F.count("*").alias("rows")), options
    )
    return MaterializedTable(result, observation.get["rows"], location)


def _write_and_read(
    df: DataFrame, options: Mapping[str, object] | None = None
) -> tuple[DataFrame, HadoopPath]:
    spark = df.sparkSession
    location = HadoopPath(spark, new_scratch_path(spark, "intermediate"))
    df.write.options(**options or {}).parquet(location.uri)
    location.remove_on_exit()
    return spark.read.schema(df.schema).parquet(location.uri), location
