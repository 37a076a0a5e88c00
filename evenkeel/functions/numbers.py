"""Numeric helpers that behave the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    covar_pop,
    floor,
    format_string,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    nanvl,
    signum,
    stddev_pop,
    try_divide,
    when,
)

# Results this close to zero are treated as floating-point rounding error.
ZERO_TOLERANCE = 1e-12

# Every positive double is above 2 ** -1075.
_SMALLEST_EXPONENT = -1075
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_IDS_PER_PARTITION = 1 << 33


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is finite. Spark orders NaN above infinity, so two comparisons suffice."""
    value = as_column(value)
    return (value > float("-inf")) & (value < float("inf"))


def is_positive(value: Column | str) -> Column:
    """Check that a value is finite and positive. Supports Parquet predicate pushdown."""
    value = as_column(value)
    return (value > 0) & (value < float("inf"))


def finite_or(value: Column | str, default: float | None) -> Column:
    """Replace null, NaN and infinite values with ``default``."""
    return when(is_finite(value), as_column(value)).otherwise(default)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a double column, ignoring nulls and NaNs. Return 0 if there are no other values."""
    return coalesce(F.sum(nanvl(value, lit(0.0))), lit(0.0))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to ``[low, high]``. Null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient of two non-negative numbers."""
    return call_function("div", dividend, lit(divisor))


def log_bucket(value: Column | str, per_doubling: int) -> Column:
    """Return the log-scale bucket index of a finite value.

    The index is non-decreasing in the value and independent of the rest of the data. Doubles span
    about 2,100 powers of two on each side of zero, which bounds the number of buckets.
    """
    value = as_column(value).cast("double")
    unsigned_bucket = floor((log2(F.abs(value)) - _SMALLEST_EXPONENT) * per_doubling)
    return coalesce(unsigned_bucket * signum(value).cast("long"), lit(0))


def row_index_in_partition() -> Column:
    """Return the zero-based row index within each partition, in task output order."""
    return monotonically_increasing_id() % _ROW_IDS_PER_PARTITION


def varies(value: Column | str) -> Column:
    """Check whether a group has more than one distinct value. Exact, unlike a variance check."""
    return F.max(value) > F.min(value)


def correlation(x: Column | str, y: Column | str, min_rows: int = 3) -> Column:
    """Return a group's Pearson correlation, or null for too few rows or a constant column."""
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when((count("*") >= min_rows) & varies(x) & varies(y), coefficient)


def format_metric(value: Column, digits: int) -> Column:
    """Format a number with exactly ``digits`` decimal places, preserving nulls."""
    return when(value.isNotNull(), format_string(f"%.{digits}f", value))
