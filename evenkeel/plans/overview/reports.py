"""Compare reward and stake concentration, and measure the concentration of arbitrary balances."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from evenkeel.calendars import STAKE_CALENDAR, Calendar
from evenkeel.functions.numbers import format_metric
from evenkeel.operators.distribution import concentration
from evenkeel.operators.timeline import forward_fill_daily
from evenkeel.operators.unions import union_with_label
from evenkeel.plans.rewards.inequality import incentive_gini
from evenkeel.plans.stake.concentration import (
    concentration_from_counts,
    stake_concentration,
)
from evenkeel.plans.stake.history import holding_histogram


def average_gini(series: DataFrame) -> DataFrame:
    """Return one row with the period count and unweighted mean of a Gini series."""
    return series.agg(
        count("*").alias("period_count"),
        avg("gini").alias("mean_gini"),
        format_metric(avg("gini"), 4).alias("mean_text"),
    )


def average_gini_report(
    miner_history: DataFrame, entity_history: DataFrame
) -> DataFrame:
    """Return the mean reward Gini over sampled dates and the mean stake Gini over all days."""
    return union_with_label(
        "side",
        reward=average_gini(incentive_gini(miner_history)),
        stake=average_gini(stake_concentration(entity_history)),
    )


def reward_stake_timeline(
    miner_history: DataFrame, validators: DataFrame, calendar: Calendar = STAKE_CALENDAR
) -> DataFrame:
    """Forward-fill both Gini series and join them by date; each is null outside its own range."""
    rewards = incentive_gini(miner_history).withColumnRenamed("gini", "reward_gini")
    stake = concentration_from_counts(holding_histogram(validators, calendar)).select(
        "date", col("gini").alias("stake_gini"), "entity_count"
    )
    return forward_fill_daily(rewards).join(forward_fill_daily(stake), "date", "full")


def balance_concentration(
    holders: DataFrame, amount_col: str, by: Sequence[str]
) -> DataFrame:
    """Measure concentration in any table with one row per holder. Amounts may be negative."""
    return concentration(holders, amount_col, by).select(
        *by,
        "holder_count",
        col("total").alias("total_balance"),
        col("smallest").alias("min_balance"),
        "gini",
        col("nakamoto").alias("nakamoto_33"),
    )
