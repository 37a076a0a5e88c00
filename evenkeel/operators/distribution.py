"""Exact distributions and concentration measures for groups that are too large for one task.

Most measures need ranks. For those, rows are first aggregated into a histogram, so equal values are
combined before the shuffle, and the distinct values are then ranked in bands (see
:mod:`evenkeel.operators.running`). If only the Gini is needed, :func:`gini` is cheaper.

Rows are shuffled by value, so a retried task must produce identical values. Floating-point sums are
non-deterministic because they depend on the order of addition: materialize such sums first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    spark_partition_id,
)

from evenkeel.constants import BLOCKING_SHARE, GINI_EPSILON
from evenkeel.functions import measures
from evenkeel.functions.numbers import as_column, is_finite, row_index_in_partition
from evenkeel.operators.filters import filter_not_null
from evenkeel.operators.running import (
    RunningAggregate,
    sum_before,
    sum_overall,
    with_running,
    with_running_in_one_task,
)


def _filter_valid_values(
    df: DataFrame, value: Column | str, by: Sequence[str]
) -> DataFrame:
    return filter_not_null(df, *by).where(is_finite(value))


def histogram(
    df: DataFrame, value: Column | str, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count the ``holders`` of each distinct ``value`` per group and compute any ``extra_aggs``.

    Rows with a null group key, or with a null, NaN or infinite value, are excluded.
    """
    grouped = _filter_valid_values(df, value, by).groupBy(
        *by, as_column(value).alias("value")
    )
    return grouped.agg(count("*").alias("holders"), *extra_aggs)


def _rank_aggregates() -> dict[str, RunningAggregate]:
    holders = col("holders")
    amount = col("value") * holders
    return {
        "holders_below": sum_before(holders),
        "amount_below": sum_before(amount),
        "all_holders": sum_overall(holders),
        "all_amount": sum_overall(amount),
    }


def rank_amounts(
    df: DataFrame, value: Column | str, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Build a :func:`histogram` with the columns required by :mod:`evenkeel.functions.measures`."""
    valid_df = _filter_valid_values(df, value, by).withColumn("value", as_column(value))
    return with_running(
        histogram(df, value, by, *extra_aggs),
        by,
        ["value"],
        source=valid_df,
        **_rank_aggregates()
    )


def rank_counts(histogram_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the :func:`rank_amounts` columns to a histogram of counts, in a single shuffle.

    ``k`` distinct counts sum to at least ``k * (k - 1) / 2``. Even a total count of a trillion
    therefore yields fewer than 1.5 million rows per group, which one task can easily sort.
    """
    return with_running_in_one_task(histogram_df, by, ["value"], **_rank_aggregates())


def merge_range_summaries(
    summaries: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Merge the summaries of each group's consecutive value ranges, ascending by ``order_col``.

    Each summary contains the range's ``holders``, their ``amount``, the ``smallest`` value, and
    ``gaps``: the sum of absolute differences over all pairs of its holders.
    """
    preceding = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    holders = col("holders")
    amount = col("amount")
    cross_range_gaps = amount * F.sum(holders).over(preceding) - holders * F.sum(
        amount
    ).over(preceding)
    return (
        summaries.withColumn("gaps", col("gaps") + coalesce(cross_range_gaps, lit(0.0)))
        .groupBy(*by)
        .agg(
            F.sum(holders).alias("holders"),
            F.sum(amount).alias("amount"),
            F.sum("gaps").alias("gaps"),
            F.min("smallest").alias("smallest"),
        )
    )


def gini(
    df: DataFrame,
    value: Column | str,
    by: Sequence[str],
    epsilon: float = GINI_EPSILON,
    of_shares: bool = False,
) -> DataFrame:
    """Compute the exact ``gini``, ``holder_count`` and ``total`` per group, shuffling rows once.

    Rows are range-partitioned and sorted by group and value, which balances tasks regardless of
    group skew. Each task summarizes its part of a group using the covariance of value and position
    (Lerman and Yitzhaki, 1984), and the summaries are merged. Partition boundaries do not affect
    the result, and a retried task receives the same rows.

    With ``of_shares``, ``epsilon`` is added to each value's share of the total instead of to the
    value, without an extra pass to compute the shares.
    """
    values = _filter_valid_values(df, value, by).select(
        *by, as_column(value).cast("double").alias("value")
    )
    # The source partition ID acts as a salt, so a long run of equal values can span partitions.
    sorted_df = (
        values.withColumn("_source", spark_partition_id())
        .repartitionByRange(*by, "value", "_source")
        .sortWithinPartitions(*by, "value")
        .withColumns(
            {"_piece": spark_partition_id(), "_position": row_index_in_partition()}
        )
    )
    partition_summaries = sorted_df.groupBy(*by, "_piece").agg(
        count("*").alias("holders"),
        F.sum("value").alias("amount"),
        (2 * count("*") * covar_pop("_position", "value")).alias("gaps"),
        F.min("value").alias("smallest"),
    )
    holders = col("holders")
    amount = col("amount")
    offset = amount * epsilon if of_shares else epsilon
    coefficient = measures.gini_from_gaps(
        col("gaps"), holders, amount, col("smallest"), offset
    )
    return merge_range_summaries(partition_summaries, by, "_piece").select(
        *by,
        coefficient.alias("gini"),
        holders.alias("holder_count"),
        amount.alias("total")
    )


def concentration(
    df: DataFrame,
    value: Column | str,
    by: Sequence[str],
    threshold: float = BLOCKING_SHARE,
    epsilon: float = GINI_EPSILON,
    of_shares: bool = False,
) -> DataFrame:
    """Compute the standard concentration measures for a table with one row per holder.

    Returns ``by``, ``holder_count``, ``total``, ``smallest``, ``gini``, ``nakamoto``,
    ``top_share`` and ``hhi``. Measures that are not selected downstream are pruned from the plan.
    """
    ranked = rank_amounts(df, as_column(value).cast("double"), by)
    return ranked.groupBy(*by).agg(
        measures.holder_count().alias("holder_count"),
        measures.total().alias("total"),
        F.min("value").alias("smallest"),
        measures.gini(epsilon, of_shares).alias("gini"),
        measures.nakamoto(threshold).alias("nakamoto"),
        measures.top_share().alias("top_share"),
        measures.hhi().alias("hhi"),
    )


def exact_median(df: DataFrame, value: Column | str, by: Sequence[str]) -> DataFrame:
    """Compute each group's exact ``median``, averaging the two middle values for even counts."""
    count_below = col("holders_below")
    total_count = col("all_holders")
    spans_midpoint = (2 * count_below <= total_count) & (
        2 * (count_below + col("holders")) >= total_count
    )
    middle_values = rank_amounts(df, value, by).where(spans_midpoint)
    return middle_values.groupBy(*by).agg(avg("value").alias("median"))


def mean_ranks(df: DataFrame, value: Column | str, by: Sequence[str]) -> DataFrame:
    """Compute the ascending ``rank`` of each group's distinct values, averaging tied ranks."""
    rank = col("holders_below") + (col("holders") + 1) / 2
    return rank_amounts(df, value, by).select(*by, "value", rank.alias("rank"))


def rank_holders(
    df: DataFrame,
    amount_col: str,
    holder_col: str,
    by: Sequence[str],
    largest_first: bool = True,
) -> DataFrame:
    """Rank each group's holders by ``amount_col``, breaking ties by ``holder_col``.

    Adds the 1-based ``holder_rank``, ``amount_ahead`` (the sum over preceding rows) and the group
    total ``all_amount``. Most holders may be tied, so bands split ties by ``holder_col``.
    """
    amount = col(amount_col)
    ranked = with_running(
        df.withColumn("_size", -amount if largest_first else amount),
        by,
        ["_size", holder_col],
        holder_rank=sum_before(lit(1)),
        amount_ahead=sum_before(amount),
        all_amount=sum_overall(amount),
    )
    return ranked.withColumn("holder_rank", col("holder_rank") + 1).drop("_size")
