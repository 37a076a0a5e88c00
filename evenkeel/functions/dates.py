"""UTC date and timestamp helpers that use Unix time to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    to_date,
    unix_date,
    unix_seconds,
)

from evenkeel.constants import SECONDS_PER_DAY
from evenkeel.functions.numbers import as_column


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width Unix time bucket containing a timestamp."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def unix_bounds(day: Column | str) -> tuple[Column, Column]:
    """Return a date's start (inclusive) and end (exclusive) in Unix seconds."""
    start = unix_date(day).cast("long") * SECONDS_PER_DAY
    return start, start + SECONDS_PER_DAY


def utc_midnight(day: Column | str) -> Column:
    start, _ = unix_bounds(day)
    return timestamp_seconds(start)


def format_iso_date(day: Column | str) -> Column:
    """Format a date as ``YYYY-MM-DD``."""
    return as_column(day).cast("string")


def parse_iso_date(date_str: Column | str) -> Column:
    return to_date(date_str, "yyyy-MM-dd")
