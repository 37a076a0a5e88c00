"""Preview and profile a large table without a full sort or collect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    inline,
    isnan,
    lit,
    md5,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from evenkeel.constants import DAYS_PER_WEEK
from evenkeel.functions.numbers import as_column


def first_rows(df: DataFrame, order: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows by ``order``, with a 1-based ``row_position``."""
    position = row_number().over(Window.orderBy(*order)).cast("long")
    return df.orderBy(*order).limit(num_rows).withColumn("row_position", position)


def last_rows(df: DataFrame, order: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the last ``num_rows`` rows by ``order``, with their table-wide ``row_position``."""
    desc_order = [desc(name) for name in order]
    reverse_position = row_number().over(Window.orderBy(*desc_order))
    tail = (
        df.orderBy(*desc_order)
        .limit(num_rows)
        .withColumn("row_position", reverse_position)
    )
    position = df.agg(count("*")).scalar() + 1 - col("row_position")
    return tail.withColumn("row_position", position).orderBy("row_position")


def sample_rows(
    df: DataFrame,
    keys: Sequence[Column | str],
    tiebreakers: Sequence[str],
    num_rows: int,
    seed: int,
) -> DataFrame:
    """Sample deterministically: take the rows with the lowest ``draw``, a hash of keys and seed."""
    key_hash = md5(concat_ws("|", *keys, lit(str(seed))))
    return df.withColumn("draw", key_hash).orderBy("draw", *tiebreakers).limit(num_rows)


def slice_period(
    df: DataFrame, period_col: str, value: Column | None = None
) -> DataFrame:
    """Filter to a single period, defaulting to the latest."""
    return df.where(
        col(period_col)
        == (df.agg(F.max(period_col)).scalar() if value is None else value)
    )


def summarize_table(
    df: DataFrame,
    holder_col: str,
    date_col: Column | str,
    step_days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Return one row with the row and distinct holder counts and the present and missing dates.

    A date is missing if it has no rows, falls a multiple of ``step_days`` after the first date and
    precedes the last. The size of both arrays is bounded by the date range.
    """
    distinct_dates = df.select(as_column(date_col).alias("day")).distinct()
    periods = col("periods")
    first_date = array_min(periods)
    offsets = sequence(lit(0), datediff(array_max(periods), first_date), lit(step_days))
    expected = transform(offsets, lambda offset: date_add(first_date, offset))
    return (
        df.agg(
            count("*").alias("row_count"),
            count_distinct(holder_col).alias("holder_count"),
        )
        .withColumn(
            "periods", distinct_dates.agg(sort_array(collect_list("day"))).scalar()
        )
        .select(
            "row_count",
            "holder_count",
            size(periods).cast("long").alias("period_count"),
            periods,
            array_except(coalesce(expected, periods), periods).alias("missing_periods"),
        )
    )


def profile_columns(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return one row per numeric column with its min, max and missing, zero and negative counts."""

    def build_profile(name: str) -> Column:
        raw = col(name).cast("double")
        value = when(~isnan(raw), raw)
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("value_count"),
            count_if(raw.isNull()).alias("null_count"),
            count_if(isnan(raw)).alias("nan_count"),
            count_if(value == 0).alias("zero_count"),
            count_if(value < 0).alias("negative_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    return df.agg(array(*map(build_profile, col_names)).alias("profiles")).select(
        inline("profiles")
    )
