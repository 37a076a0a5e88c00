"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    xxhash64,
)


def text_or_empty(column: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def valid_utf8_or_empty(column: str) -> Column:
    """Like :func:`text_or_empty`, but also replace invalid UTF-8 so that Python can decode it."""
    return make_valid_utf8(text_or_empty(column))


def row_key(id_column: str, *content_columns: str | Column) -> Column:
    """Build a non-null key that distinguishes rows with the same id. It sorts by id, nulls last."""
    return struct(
        col(id_column).isNull().alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(*content_columns).alias("content"),
    )


def pack_row(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct so they cannot collide with ``working_columns``."""
    aliased = (column.alias(name) for name, column in working_columns.items())
    return df.select(struct("*").alias("row"), *aliased)


def unpack_row(df: DataFrame, *result_columns: str) -> DataFrame:
    """Undo :func:`pack_row` and append ``result_columns``, replacing same-named input columns."""
    retained = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    )
    return df.select(
        *(col("row")[name].alias(name) for name in retained), *result_columns
    )


def row_tiebreak() -> Column:
    """Return an arbitrary but deterministic sort key for packed rows with columns of any type."""
    return xxhash64(col("row").cast("string"))


def deduplicate_by_key(packed: DataFrame, key: str) -> DataFrame:
    """Keep one packed row per ``key`` value, chosen deterministically."""
    return packed.groupBy(key).agg(max_by("row", row_tiebreak()).alias("row"))
