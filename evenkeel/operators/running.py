"""Running sums, running maxima and lead values over ordered groups of any size.

A plain window sorts an entire group in one task. Here a large group is split into *bands*,
contiguous ranges of its sort order. The window runs once within each band and once over one summary
row per band, and the results are combined. No task handles more than a band or a group's summaries.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lead,
    lit,
    struct,
    when,
)

from evenkeel.operators.bands import BAND, IS_SPLIT, with_bands
from evenkeel.operators.joins import join_lookup


@dataclass(frozen=True)
class RunningAggregate:
    """A window function that can be computed by merging partial results from each band."""

    value: Column
    summarize: Callable[[Column], Column]
    over: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over the group's preceding rows; 0 for the first row."""

    def apply_window(column: Column, window: WindowSpec) -> Column:
        return coalesce(F.sum(column).over(_preceding_rows_window(window)), lit(0))

    return RunningAggregate(value, F.sum, apply_window, operator.add)


def sum_overall(value: Column) -> RunningAggregate:
    """Sum ``value`` over the entire group."""

    def apply_window(column: Column, window: WindowSpec) -> Column:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(column).over(unbounded_window)

    return RunningAggregate(
        value, F.sum, apply_window, lambda band_total, group_total: group_total
    )


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum ``value`` over the group's preceding rows; null if there is none."""
    return RunningAggregate(
        value,
        F.max,
        lambda column, window: F.max(column).over(_preceding_rows_window(window)),
        greatest,
    )


def next_value(value: Column) -> RunningAggregate:
    """Take the next row's ``value``, which must be the sort column; null for the last row."""
    return RunningAggregate(
        value, F.min, lambda column, window: lead(column).over(window), coalesce
    )


def with_running_in_one_task(
    df: DataFrame, by: Sequence[str], order: Sequence[str], **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates using a plain window. Use only for groups of known, bounded size."""
    window = Window.partitionBy(*by).orderBy(*order)
    return df.withColumns(
        {name: agg.over(agg.value, window) for name, agg in columns.items()}
    )


def with_running(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    source: DataFrame | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates in ascending ``order`` within ``by`` groups of any size.

    See :func:`evenkeel.operators.bands.with_bands` for ``source``.
    """
    band_keys = [*by, BAND]
    banded = with_bands(df, by, order, source)
    partials = with_running_in_one_task(
        banded.drop(IS_SPLIT), band_keys, order, **columns
    )

    # Only bands next to a split point need a summary: at most two each, few enough to broadcast.
    summary_exprs = (
        agg.summarize(agg.value).alias(name) for name, agg in columns.items()
    )
    summaries = banded.where(IS_SPLIT).groupBy(*band_keys).agg(*summary_exprs)
    band_window = Window.partitionBy(*by).orderBy(BAND)
    cross_band_exprs = (
        agg.over(col(name), band_window).alias(name) for name, agg in columns.items()
    )
    corrections = summaries.select(
        *band_keys, struct(*cross_band_exprs).alias("_across")
    )

    correction = col("_across")
    combined = {
        name: when(correction.isNull(), col(name)).otherwise(
            agg.combine(col(name), correction[name])
        )
        for name, agg in columns.items()
    }
    corrected = join_lookup(
        partials, broadcast(corrections), band_keys, "left"
    ).withColumns(combined)
    return corrected.drop(BAND, "_across")
