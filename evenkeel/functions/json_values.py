"""Typed field accessors for JSON records stored as ``VARIANT``.

Unlike a struct schema, a variant distinguishes a missing key, a JSON null and a value of the wrong
type. Defaults apply only to missing keys. ``path`` is a key or a dot-separated path of keys.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    schema_of_variant,
    size,
    to_json,
    try_variant_get,
    when,
)

from evenkeel.constants import FAR_FUTURE_EPOCH
from evenkeel.schemas import EPOCH

# Accepted numeric formats. A plain cast would also accept "NaN" or "1d" and truncate "1.5" to 1.
_DECIMAL = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$"
_DIGITS = r"^\s*([+-]?\d+)(?:\.0*)?\s*$"
_SCIENTIFIC = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)[eE][+-]?\d{1,2})\s*$"

# JSON values treated as blank.
_EMPTY_JSON_VALUES = ("null", "false", '""', "[]", "{}")


def _get(record: Column, path: str | None, sql_type: str) -> Column:
    return try_variant_get(record, f"$.{path}" if path else "$", sql_type)


def field(record: Column, path: str) -> Column:
    """Return a field as a variant. The result is SQL null only if the key is missing."""
    return _get(record, path, "variant")


def is_absent(record: Column, path: str) -> Column:
    return field(record, path).isNull()


def is_blank(record: Column, path: str) -> Column:
    """Check whether a field is missing, null, false or empty."""
    return coalesce(to_json(field(record, path)).isin(*_EMPTY_JSON_VALUES), lit(True))


def is_object(record: Column, path: str | None = None) -> Column:
    """Check whether a field (or the record itself, if ``path`` is omitted) is a JSON object."""
    return _get(record, path, "struct<>").isNotNull()


def key_count(record: Column) -> Column:
    """Count an object's keys without copying its values."""
    return size(_get(record, None, "map<string, struct<>>")).cast("long")


def _or_default(value: Column, record: Column, path: str, default: object) -> Column:
    if default is None:
        return value
    return coalesce(value, when(is_absent(record, path), default))


def text(record: Column, path: str, default: str | None = None) -> Column:
    return _or_default(_get(record, path, "string"), record, path, default)


def string(record: Column, path: str) -> Column:
    """Return a JSON string field, or null for other types, which :func:`text` would stringify."""
    value = field(record, path)
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def number(record: Column, path: str, default: float | None = None) -> Column:
    """Parse a JSON number or decimal string as a double, returning null if invalid."""
    value = regexp_extract(text(record, path), _DECIMAL, 1).try_cast("double")
    return _or_default(value, record, path, default)


def _whole(record: Column, path: str) -> Column:
    """Parse an integer of up to 20 digits, quoted or not, in decimal or scientific notation."""
    value_str = text(record, path)
    scientific = regexp_extract(value_str, _SCIENTIFIC, 1)
    rounded = scientific.try_cast(EPOCH)
    is_integer = rounded.cast("double") == scientific.try_cast("double")
    plain_value = regexp_extract(value_str, _DIGITS, 1).try_cast(EPOCH)
    return coalesce(plain_value, when(is_integer, rounded))


def whole_number(record: Column, path: str) -> Column:
    """Parse a quoted or unquoted integer as a bigint, returning null if invalid."""
    return _whole(record, path).try_cast("long")


def epoch(record: Column, path: str) -> Column:
    """Parse an epoch as an unsigned 64-bit integer, quoted or unquoted.

    Return ``FAR_FUTURE_EPOCH`` if the key is missing, or null if the value is invalid.
    """
    far_future = lit(str(FAR_FUTURE_EPOCH)).cast(EPOCH)
    value = _whole(record, path)
    return _or_default(
        when(value.between(0, far_future), value), record, path, far_future
    )


def boolean(record: Column, path: str) -> Column:
    """Return a JSON boolean field, or null for any other value, including ``1`` and ``"true"``."""
    value = field(record, path)
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))
