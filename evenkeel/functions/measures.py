"""Concentration metrics as column expressions over a ranked histogram.

A ranked histogram (see :mod:`evenkeel.operators.distribution`) has one row per group and distinct
``value``. Each row has the value's frequency (``holders``), the cumulative count and sum of smaller
values (``holders_below``, ``amount_below``) and the group totals (``all_holders``, ``all_amount``).
Any of these aggregates can be computed together in a single ``groupBy``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    least,
    lit,
    ln,
    log2,
    try_divide,
    when,
)

from evenkeel.constants import BLOCKING_SHARE, GINI_EPSILON
from evenkeel.functions.numbers import clamp, snap_to_zero

# In floating point, 0.33 * 300 is slightly above 99. Targets are reduced by this relative tolerance
# so that an amount exactly at the threshold qualifies.
_TARGET_TOLERANCE = 1e-14


def holders_above() -> Column:
    """Return, per row, the number of holders with a larger value."""
    return col("all_holders") - col("holders_below") - col("holders")


def amount_above() -> Column:
    """Return, per row, the total amount owned by holders with a larger value."""
    return col("all_amount") - col("amount_below") - col("value") * col("holders")


def share() -> Column:
    """Return, per row, a single holder's share of the group total."""
    return try_divide("value", "all_amount")


def gaps_below() -> Column:
    """Return, per row, the sum of absolute differences between one holder and all smaller ones."""
    return col("value").cast("double") * col("holders_below") - col("amount_below")


def gaps_above() -> Column:
    """Return, per row, the sum of absolute differences between one holder and all larger ones."""
    return amount_above() - col("value").cast("double") * holders_above()


def coalition_target(total_amount: Column, threshold: Column | float) -> Column:
    """Return the amount a coalition needs to reach a ``threshold`` share of ``total_amount``."""
    return total_amount * threshold * (1 - _TARGET_TOLERANCE)


def coalition_members(threshold: Column | float) -> Column:
    """Return, per row, the number of its holders in the smallest coalition reaching ``threshold``."""
    shortfall = coalition_target(col("all_amount"), threshold) - amount_above()
    return ceil(clamp(try_divide(shortfall, "value"), 0, col("holders")))


def gini_from_gaps(
    abs_diff_sum: Column,
    count: Column,
    total_amount: Column,
    min_value: Column,
    epsilon: Column | float,
) -> Column:
    """Compute the population Gini coefficient from the sum of pairwise absolute differences.

    Values are shifted to be non-negative, then ``epsilon`` is added to each. Neither step changes
    the pairwise differences, so both affect only the denominator.
    """
    shifted_total = total_amount - count * least(min_value, lit(0.0)) + count * epsilon
    return snap_to_zero(
        try_divide(greatest(abs_diff_sum, lit(0.0)), count * shifted_total)
    )


def holder_count() -> Column:
    return F.max("all_holders")


def total() -> Column:
    return F.max("all_amount")


def gini(epsilon: float = GINI_EPSILON, of_shares: bool = False) -> Column:
    """Compute the Gini coefficient of values or shares; only the scale of ``epsilon`` differs."""
    abs_diff_sum = F.sum(gaps_below() * col("holders"))
    scaled_epsilon = total() * epsilon if of_shares else epsilon
    return gini_from_gaps(
        abs_diff_sum, holder_count(), total(), F.min("value"), scaled_epsilon
    )


def nakamoto(threshold: Column | float = BLOCKING_SHARE) -> Column:
    """Compute the Nakamoto coefficient: the fewest holders whose total share reaches ``threshold``.

    Return null when shares are undefined, i.e. the total is zero or any value is negative.
    """
    return when(
        (total() > 0) & (F.min("value") >= 0), F.sum(coalition_members(threshold))
    )


def top_share(n: int = 1) -> Column:
    """Compute the combined share of the top ``n`` holders."""
    holders_in_top_n = clamp(n - holders_above(), 0, col("holders"))
    return try_divide(F.sum(holders_in_top_n * col("value")), total())


def hhi() -> Column:
    """Compute the Herfindahl-Hirschman index (the sum of squared shares)."""
    return F.sum(col("holders") * share() * share())


def entropy_bits() -> Column:
    return F.sum(col("holders") * share() * log2(try_divide("all_amount", "value")))


def theil() -> Column:
    """Compute the Theil T index: zero for equal holdings, ``ln(n)`` if one holder has everything."""
    ratio_to_mean = try_divide(
        col("value").cast("double") * col("all_holders"), "all_amount"
    )
    return F.sum(col("holders") * share() * ln(ratio_to_mean))
