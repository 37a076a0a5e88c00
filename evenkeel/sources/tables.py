"""Read Parquet tables using their declared schemas."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, timestamp_micros
from pyspark.sql.types import StructType

from evenkeel import schemas
from evenkeel.functions.dates import parse_iso_date
from evenkeel.functions.numbers import integer_divide


def scan_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).where(lit(False))


def create_tracked_subnets(spark: SparkSession, netuids: Iterable[int]) -> DataFrame:
    """Create a DataFrame with the ``tracked_subnets`` schema from the given subnet ids."""
    netuid_array = lit(list(netuids)).cast("array<bigint>")
    return spark.range(1, numPartitions=1).select(explode(netuid_array).alias("netuid"))


def read_miner_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a miner history whose ``date`` column is a date or a ``YYYY-MM-DD`` string."""
    if _read_column_type(spark, path, "date") != schemas.STRING:
        return scan_parquet(spark, path, schemas.MINER_HISTORY)
    string_date_schema = schemas.columns(schemas.MINER_HISTORY, date=schemas.STRING)
    return scan_parquet(spark, path, string_date_schema).withColumn(
        "date", parse_iso_date("date")
    )


def read_entity_history(spark: SparkSession, path: str) -> DataFrame:
    """Read an entity history, supporting nanosecond ``week`` timestamps written by pandas.

    Spark can read these timestamps only as longs, which requires a session config. The config is
    enabled only if the table cannot be read without it.
    """
    try:
        week_type = _read_column_type(spark, path, "week")
    except AnalysisException as error:
        if error.getCondition() != "PARQUET_TYPE_ILLEGAL":
            raise
        spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
        week_type = _read_column_type(spark, path, "week")
    if week_type != schemas.BIGINT:
        return scan_parquet(spark, path, schemas.ENTITY_HISTORY)
    nanos_schema = schemas.columns(schemas.ENTITY_HISTORY, week=schemas.BIGINT)
    week = timestamp_micros(integer_divide(col("week"), 1000))
    return scan_parquet(spark, path, nanos_schema).withColumn("week", week)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory by name (see ``schemas.TABLES``)."""
    return scan_parquet(spark, table_path(data_dir, name), schemas.TABLES[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _read_column_type(spark: SparkSession, path: str, column: str) -> object:
    return spark.read.parquet(path).schema[column].dataType
