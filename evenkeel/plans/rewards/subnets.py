"""Subnet-level reward concentration metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    try_divide,
    var_pop,
    when,
)

from evenkeel.calendars import REWARD_CALENDAR, Calendar
from evenkeel.constants import PRICES_START_DATE
from evenkeel.functions.numbers import (
    ZERO_TOLERANCE,
    correlation,
    is_finite,
    snap_to_zero,
)
from evenkeel.operators.distribution import concentration
from evenkeel.operators.timeline import forward_fill_daily
from evenkeel.plans.rewards.feeds import latest_daily_readings, with_observation_date
from evenkeel.plans.rewards.history import filter_rewarded
from evenkeel.plans.rewards.inequality import incentive_gini
from evenkeel.plans.rewards.records import SUBNET_DAY_KEYS

CORRELATED_SCORES = {
    "incentive_emission": ("incentive", "emission_daily_tao"),
    "stake_emission": ("stake_tao_value", "emission_daily_tao"),
    "incentive_stake": ("incentive", "stake_tao_value"),
    "incentive_consensus": ("incentive", "consensus"),
    "incentive_trust": ("incentive", "trust"),
}


def subnet_gini(history: DataFrame) -> DataFrame:
    """Compute ``gini`` and ``miner_count`` per date and subnet."""
    return incentive_gini(history, SUBNET_DAY_KEYS)


def subnet_concentration(history: DataFrame) -> DataFrame:
    """Compute the standard reward concentration metrics per date and subnet."""
    return concentration(
        filter_rewarded(history), "incentive", SUBNET_DAY_KEYS, of_shares=True
    ).select(
        *SUBNET_DAY_KEYS,
        col("holder_count").alias("miner_count"),
        col("total").alias("total_incentive"),
        "gini",
        "top_share",
        "hhi",
        col("nakamoto").alias("nakamoto_33"),
    )


def subnet_gini_daily_fill(history: DataFrame) -> DataFrame:
    """Forward-fill each subnet's Gini for every day from its first measurement through its last."""
    series = subnet_gini(history).select(
        "netuid", "date", col("date").alias("measured_on"), "gini", "miner_count"
    )
    return forward_fill_daily(series, by=["netuid"])


def pre_post_concentration(
    history: DataFrame, cutoff_date: date = PRICES_START_DATE
) -> DataFrame:
    """Compare each subnet's mean Gini and miner count before vs. on or after ``cutoff_date``."""
    is_pre = col("date") < lit(cutoff_date)
    gini = col("gini")
    miner_count = col("miner_count")
    return (
        subnet_gini(history)
        .groupBy("netuid")
        .agg(
            count_if(is_pre).alias("pre_dates"),
            count_if(~is_pre).alias("post_dates"),
            avg(when(is_pre, gini)).alias("pre_gini"),
            avg(when(~is_pre, gini)).alias("post_gini"),
            avg(when(is_pre, miner_count)).alias("pre_miners"),
            avg(when(~is_pre, miner_count)).alias("post_miners"),
        )
        .withColumn("gini_change", snap_to_zero(col("post_gini") - col("pre_gini")))
    )


def gini_participation_correlation(history: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and regression slope of Gini on miner count per subnet."""
    gini_varies = F.max("gini") - F.min("gini") > ZERO_TOLERANCE
    pearson = when(gini_varies, correlation("miner_count", "gini"))
    slope = try_divide(covar_pop("miner_count", "gini"), var_pop("miner_count"))
    return (
        subnet_gini(history)
        .groupBy("netuid")
        .agg(
            count("*").alias("date_count"),
            pearson.alias("correlation"),
            when(pearson.isNotNull(), slope).alias("slope"),
        )
    )


def sampling_day_bias(
    observations: DataFrame, calendar: Calendar = REWARD_CALENDAR
) -> DataFrame:
    """Compare each subnet's Gini on a sampled day with its mean and range over that week."""
    date_col = col("date")
    readings = latest_daily_readings(
        with_observation_date(observations).where(calendar.covers(date_col)),
        "incentive",
    )
    return (
        subnet_gini(readings)
        .groupBy(calendar.step_start(date_col).alias("week_start"), "netuid")
        .agg(
            count("*").alias("day_count"),
            F.max(when(calendar.contains(date_col), col("gini"))).alias("sampled_gini"),
            avg("gini").alias("mean_gini"),
            F.min("gini").alias("min_gini"),
            F.max("gini").alias("max_gini"),
        )
    )


def score_correlations(
    history: DataFrame, cutoff_date: date = PRICES_START_DATE
) -> DataFrame:
    """Correlate rewards with performance and stake per subnet and period.

    Dates before ``cutoff_date`` are in the ``pre`` period; the rest are in ``post``.
    """
    valid_rows = filter_rewarded(history)
    for score in ("consensus", "trust", "stake_tao_value", "emission_daily_tao"):
        valid_rows = valid_rows.where(is_finite(score))
    period = when(col("date") < lit(cutoff_date), "pre").otherwise("post")
    return valid_rows.groupBy("netuid", period.alias("period")).agg(
        count("*").alias("row_count"),
        *(correlation(x, y).alias(name) for name, (x, y) in CORRELATED_SCORES.items()),
    )
