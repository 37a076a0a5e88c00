"""Table writers. Each reads its output back and returns it to avoid downstream recomputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from evenkeel.sources.tables import scan_parquet

# Timestamps are written as 2024-02-17 00:00:00+00:00.
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx",
    "timeZone": "UTC",
}


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Snappy-compressed Parquet table."""
    df.write.parquet(path, mode="overwrite", compression="snappy")
    return scan_parquet(df.sparkSession, path, df.schema)


def write_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> DataFrame:
    """Overwrite a directory of CSV files with headers, globally sorted by ``order_by``."""
    df.orderBy(*order_by).write.options(**CSV_OPTIONS).csv(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).options(**CSV_OPTIONS).csv(path)
