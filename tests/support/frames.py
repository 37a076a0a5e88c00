"""Helpers for building and inspecting small test DataFrames."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel import schemas

DAY = date(2025, 2, 13)


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    )
    return spark.createDataFrame(arrow_table(schema, records), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first. Timestamps are in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_page_body(records: Sequence[object], next_page: int | None = None) -> str:
    return json.dumps({"pagination": {"next_page": next_page}, "data": records})


def make_responses(
    spark: SparkSession, *bodies: str | None, first_id: int = 1, **overrides
) -> DataFrame:
    """Create one response row per body, in arrival order. Defaults to subnet 64 on ``DAY``."""
    defaults = {
        "fetch_id": 1,
        "request_date": DAY,
        "netuid": 64,
        "page": 1,
        "http_status": 200,
    }
    rows = (
        {**defaults, **overrides, "response_id": response_id, "body": body}
        for response_id, body in enumerate(bodies, first_id)
    )
    return frame(spark, schemas.MINER_PAGES, rows)


def shards(spark: SparkSession, *documents: object) -> DataFrame:
    """Create one snapshot shard row per document, encoding non-string documents as JSON."""
    bodies = (doc if isinstance(doc, str) else json.dumps(doc) for doc in documents)
    rows = (
        {"shard_id": shard_id, "body": body} for shard_id, body in enumerate(bodies)
    )
    return frame(spark, schemas.SNAPSHOT_SHARDS, rows)


def pairwise_gini(values: Sequence[float], epsilon: float = 0.0) -> float:
    """Compute the Gini coefficient as half the mean absolute difference divided by the mean."""
    shifted = np.asarray(values, dtype=float) - min(min(values), 0) + epsilon
    return np.abs(np.subtract.outer(shifted, shifted)).mean() / (2 * shifted.mean())


def sorted_gini(values: np.ndarray) -> np.ndarray:
    """Compute the Gini coefficient on the last axis, for inputs too large to compare pairwise."""
    sorted_values = np.sort(values, axis=-1)
    count = sorted_values.shape[-1]
    return (
        sorted_values
        @ np.arange(1 - count, count, 2)
        / (count * sorted_values.sum(axis=-1))
    )
