"""Re-estimate emission from incentive shares, since its reported units are unreliable."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide, when

from evenkeel.constants import DAILY_BUDGET, NETWORK_DAILY_MAX
from evenkeel.functions.numbers import format_metric, is_positive, sum_or_zero
from evenkeel.operators.distribution import exact_median
from evenkeel.operators.filters import filter_not_null
from evenkeel.operators.joins import join_lookup
from evenkeel.operators.shares import allocate_budget
from evenkeel.plans.rewards.history import filter_rewarded
from evenkeel.plans.rewards.records import SUBNET_DAY_KEYS

BUDGET_TOLERANCE = 1e-6


class BudgetError(ValueError):
    """Raised when a group's normalized emission does not sum to the budget."""


def normalized_emission(
    history: DataFrame,
    by: Sequence[str] = ("date",),
    budget: float = DAILY_BUDGET,
    max_trust: float | None = None,
) -> DataFrame:
    """Allocate the budget across each group's rewarded rows in proportion to incentive."""
    allocated = allocate_budget(
        filter_rewarded(history, max_trust), "incentive", by, budget
    )
    return allocated.withColumnsRenamed(
        {
            "total": "total_daily_incentive",
            "share": "network_share",
            "allocation": "normalized_emission",
        }
    )


def verify_budget(
    normalized: DataFrame, by: Sequence[str] = ("date",), budget: float = DAILY_BUDGET
) -> None:
    """Raise :class:`BudgetError` unless every group's emission sums to the budget."""
    sums = normalized.groupBy(*by).agg(
        sum_or_zero("normalized_emission").alias("emission")
    )
    mismatch = sums.where(
        F.abs(col("emission") - budget) > BUDGET_TOLERANCE * abs(budget)
    ).first()
    if mismatch is not None:
        raise BudgetError(
            f"normalized emission misses the budget of {budget}: {mismatch.asDict()}"
        )


def daily_emission_totals(
    history: DataFrame, budget: float = DAILY_BUDGET, by: Sequence[str] = ("date",)
) -> DataFrame:
    """Sum each date's reported emission over all rows and normalized emission over rewarded rows.

    The normalized metrics are null on dates with no rewarded miners.
    """
    weighted = history.withColumn(
        "claim", when(is_positive("incentive"), col("incentive"))
    )
    return (
        allocate_budget(weighted, "claim", by, budget)
        .groupBy(*by)
        .agg(
            count("*").alias("row_count"),
            sum_or_zero("emission_daily_tao").alias("raw_emission"),
            F.sum("allocation").alias("normalized_emission"),
            F.max("allocation").alias("largest_emission"),
        )
    )


def emission_series(
    history: DataFrame,
    budget: float = DAILY_BUDGET,
    network_max: float = NETWORK_DAILY_MAX,
) -> DataFrame:
    """Compare normalized and reported daily emission with the network maximum."""
    totals = daily_emission_totals(history, budget)
    return filter_not_null(totals, "normalized_emission").select(
        "date",
        "normalized_emission",
        "largest_emission",
        lit(float(network_max)).alias("network_max"),
        "raw_emission",
        (col("raw_emission") > network_max).alias("raw_over_max"),
    )


def emission_reconciliation(
    history: DataFrame, budget: float = DAILY_BUDGET
) -> DataFrame:
    """Return one row with the mean daily emission before and after normalization."""
    agg_exprs = []
    for prefix in ("raw", "normalized"):
        emission = col(f"{prefix}_emission")
        agg_exprs += [
            count(emission).alias(f"{prefix}_dates"),
            avg(emission).alias(f"{prefix}_mean"),
            format_metric(avg(emission), 2).alias(f"{prefix}_text"),
        ]
    return daily_emission_totals(history, budget).agg(*agg_exprs)


def emission_unit_outliers(history: DataFrame, factor: float = 100.0) -> DataFrame:
    """Find rows with emission per incentive over ``factor`` times off the subnet's daily median."""
    rate = col("emission_rate")
    median = col("median_rate")
    rates = (
        filter_rewarded(history)
        .where(is_positive("emission_daily_tao"))
        .withColumn("emission_rate", try_divide("emission_daily_tao", "incentive"))
        .select(*SUBNET_DAY_KEYS, "uid", "block", rate)
    )
    medians = exact_median(rates, rate, SUBNET_DAY_KEYS).withColumnRenamed(
        "median", "median_rate"
    )
    direction = when(rate > median * factor, "high").when(rate < median / factor, "low")
    classified = join_lookup(rates, medians, SUBNET_DAY_KEYS).withColumn(
        "direction", direction
    )
    return filter_not_null(classified, "direction")


def subnet_emission_means(
    history: DataFrame, budget: float = DAILY_BUDGET
) -> DataFrame:
    """Compute each subnet's mean daily emission, reported and normalized to a per-subnet budget."""
    means = (
        avg(f"{prefix}_emission").alias(f"{prefix}_mean")
        for prefix in ("raw", "normalized")
    )
    return (
        daily_emission_totals(history, budget, SUBNET_DAY_KEYS)
        .groupBy("netuid")
        .agg(*means)
    )
