"""Compute values relative to each row's group: share of the total or offset from the minimum."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, try_divide

from evenkeel.constants import GINI_EPSILON
from evenkeel.operators.joins import join_lookup, join_daily_lookup
from evenkeel.schemas import DATE


def with_group_aggregate(
    df: DataFrame, by: Sequence[str], output_col: str, agg_expr: Column
) -> DataFrame:
    """Add a group-level aggregate to each row, or a global aggregate if ``by`` is empty.

    The aggregates are joined back because a window would shuffle each group to a single task.
    """
    if not by:
        return df.withColumn(output_col, df.agg(agg_expr).scalar())
    aggregated = df.groupBy(*by).agg(agg_expr.alias(output_col))
    if [df.schema[key].dataType for key in by] == [DATE]:
        return join_daily_lookup(df, aggregated, by[0])
    return join_lookup(df, aggregated, by)


def with_group_total(
    df: DataFrame, value_col: str, by: Sequence[str], total_col: str = "total"
) -> DataFrame:
    return with_group_aggregate(df, by, total_col, F.sum(value_col))


def shift_nonnegative(
    df: DataFrame, value_col: str, by: Sequence[str], epsilon: float = GINI_EPSILON
) -> DataFrame:
    """Prepare ``value_col`` for a Gini: shift each group to be non-negative and add ``epsilon``."""
    with_min = with_group_aggregate(df, by, "_lowest", least(F.min(value_col), lit(0)))
    return with_min.withColumn(
        value_col, col(value_col) - col("_lowest") + epsilon
    ).drop("_lowest")


def share_of_total(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    share_col: str = "share",
    total_col: str = "total",
) -> DataFrame:
    """Add the group's total and the row's share of it, which is null if the total is zero."""
    return with_group_total(df, value_col, by, total_col).withColumn(
        share_col, try_divide(value_col, total_col)
    )


def allocate_budget(
    df: DataFrame, value_col: str, by: Sequence[str], budget: float
) -> DataFrame:
    """Allocate ``budget`` within each group in proportion to ``value_col``.

    Adds ``total``, ``share`` and the row's ``allocation``.
    """
    return share_of_total(df, value_col, by).withColumn(
        "allocation", col("share") * budget
    )
