"""Strict, single-pass parsing of stored JSON documents.

By default, Spark's parser accepts single quotes, ignores content after the first value and returns
partial results on error. Here a document is accepted only if all of it is valid JSON. It is wrapped
in an array and followed by a *sentinel*, which parses as the second element only if the document is
exactly one value. The wrapper key and sentinel contain a random token, so no document can spoof them.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    ltrim,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from evenkeel.functions.binding import bind
from evenkeel.operators.filters import with_pushdown_barrier

_SENTINEL = f"seal_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Make variants keep a duplicate key's last value instead of failing, as JSON allows duplicates."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_bare_array(body: Column) -> Column:
    return _starts_with(body, "[")


def is_valid_json(body: Column) -> Column:
    """Check whether ``body`` is exactly one valid JSON value. A null body is invalid."""
    # Any value parses as a string, but parsing an object as a struct avoids copying its fields.
    as_object = _parse_object(body)
    as_text = _parse(body, "string", f'"{_SENTINEL}"')
    return when(_starts_with(body, "{"), as_object.isNotNull()).otherwise(
        as_text.isNotNull()
    )


def with_document(df: DataFrame, body: Column, *fields: str) -> DataFrame:
    """Parse the body's ``fields`` into ``document``, which is null on invalid JSON or a schema mismatch."""
    allow_duplicate_keys(df.sparkSession)
    return with_pushdown_barrier(df, document=_parse_object(body, *fields)["value"])


def with_elements(df: DataFrame, body: Column, bare_arrays: bool = False) -> DataFrame:
    """Add ``elements``: the body's ``data`` array as variants, or null if it has none.

    With ``bare_arrays``, a top-level array is also accepted. If ``data`` is duplicated, the last
    value is used, but ``elements`` is null if any of the values is neither an array nor null.
    """
    allow_duplicate_keys(df.sparkSession)
    elements = _parse_object(body, "data array<variant>")["value"]["data"]
    if bare_arrays:
        top_level_array = _parse(body, "array<variant>", f'["{_SENTINEL}"]')["value"]
        elements = when(is_bare_array(body), top_level_array).otherwise(elements)
    return with_pushdown_barrier(df, elements=elements)


def explode_elements(df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``elements`` into one ``record`` per row, with its zero-based position ``pos``.

    With ``keep_empty``, a document without elements produces one row whose ``pos`` is null.
    """
    explode = posexplode_outer if keep_empty else posexplode
    passthrough_columns = [
        name for name in df.columns if name not in ("body", "elements")
    ]
    records = df.select(
        *passthrough_columns, explode("elements").alias("pos", "record")
    )
    return records.withColumn("pos", col("pos").cast("long"))


def _starts_with(text: Column, character: str) -> Column:
    return ltrim(text, lit(" \t\r\n")).startswith(character)


def _parse_object(body: Column, *fields: str) -> Column:
    fields_ddl = ", ".join([*fields, f"{_SENTINEL} string"])
    return _parse(body, f"struct<{fields_ddl}>", f'{{"{_SENTINEL}":"{_SENTINEL}"}}')


def _parse(body: Column, sql_type: str, sentinel_json: str) -> Column:
    """Parse the body into a struct with a ``value`` field, or null if it is invalid.

    ``sentinel_json`` must also be JSON of type ``sql_type``.
    """

    def unwrap_if_valid(parsed: Column) -> Column:
        value, sentinel = (get(parsed[_SENTINEL], index) for index in (0, 1))
        is_valid = parsed["rejected"].isNull() & sentinel.cast("string").contains(
            _SENTINEL
        )
        return when(is_valid, struct(value.alias("value")))

    wrapped = concat(lit(f'{{"{_SENTINEL}":['), body, lit(f",{sentinel_json}]}}"))
    schema = f"{_SENTINEL} array<{sql_type}>, rejected string"
    return bind(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap_if_valid)
