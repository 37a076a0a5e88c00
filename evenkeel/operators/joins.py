"""Skew-tolerant many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table whose size may grow with the data, using null-safe equality.

    There is no broadcast hint: Spark broadcasts the lookup if it is small enough, and otherwise
    splits skewed partitions across tasks. This skew join optimization only applies if both sides
    come directly from a shuffle and no downstream operator relies on the join's partitioning. A
    plain equi-join to an aggregate on the same keys violates that condition; a null-safe join,
    which hash-partitions on derived expressions, always meets it.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_daily_lookup(
    df: DataFrame, lookup: DataFrame, date_col: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table with at most one row per calendar day.

    Its size is bounded by the date range rather than the data volume (36,525 rows for a century),
    so it is broadcast to avoid shuffling ``df``.
    """
    return join_lookup(df, broadcast(lookup), [date_col], how)
