"""Deduplicate to one complete row per key.

Uses an aggregate rather than a window, so each task pre-aggregates a hot key's duplicates before
the shuffle. Arrival order is read from columns and never depends on the physical row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col, min_by, struct

from evenkeel.functions.numbers import as_column


def desc_nulls_last_key(integer_col: str) -> Column:
    """Build a sort key that puts an integer column in descending order, with nulls last."""
    value = col(integer_col)
    return struct(value.isNull().alias("missing"), bitwise_not(value).alias("reversed"))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in ascending ``order``. Null is treated as a regular key."""
    payload_cols = [name for name in df.columns if name not in keys]
    sort_key = struct(
        *(as_column(expr).alias(f"part_{i}") for i, expr in enumerate(order))
    )
    deduplicated = df.groupBy(*keys).agg(
        min_by(struct(*payload_cols), sort_key).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def latest_by_version(
    df: DataFrame, keys: Sequence[str], version_col: str, arrival_cols: Sequence[str]
) -> DataFrame:
    """Return the highest-version row per key (nulls last), breaking ties by earliest arrival."""
    return first_per_key(df, keys, [desc_nulls_last_key(version_col), *arrival_cols])


def latest_by_arrival(
    df: DataFrame, keys: Sequence[str], arrival_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by arrival order."""
    return first_per_key(df, keys, [desc_nulls_last_key(name) for name in arrival_cols])
