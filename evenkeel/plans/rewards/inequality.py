"""Daily reward inequality metrics, pooled across all subnets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    ln,
    struct,
    try_divide,
    unix_date,
    when,
)

from evenkeel.constants import GINI_EPSILON, VALIDATOR_TRUST_THRESHOLD
from evenkeel.functions import measures
from evenkeel.functions.numbers import is_finite, snap_to_zero, integer_divide
from evenkeel.operators.distribution import gini, rank_amounts
from evenkeel.operators.filters import filter_not_null
from evenkeel.operators.joins import join_lookup, join_daily_lookup
from evenkeel.operators.timeline import calendar_window
from evenkeel.plans.rewards.history import filter_rewarded
from evenkeel.plans.rewards.records import SUBNET_DAY_KEYS
from evenkeel.sources.workspace import materialize


def incentive_gini(
    history: DataFrame,
    by: Sequence[str] = ("date",),
    max_trust: float | None = None,
    epsilon: float = GINI_EPSILON,
) -> DataFrame:
    """Compute the ``gini`` of incentive shares and the ``miner_count`` over rewarded rows."""
    metrics = gini(
        filter_rewarded(history, max_trust), "incentive", by, epsilon, of_shares=True
    )
    return metrics.select(*by, "gini", col("holder_count").alias("miner_count"))


def incentive_gini_low_trust(
    history: DataFrame, max_trust: float = VALIDATOR_TRUST_THRESHOLD
) -> DataFrame:
    """Compute the daily Gini excluding likely validators, plus their count and incentive share."""
    is_included = col("kept")
    is_low_trust = coalesce(col("trust") < max_trust, lit(False))
    rewarded = filter_rewarded(history).withColumn("kept", is_low_trust)
    gini_by_trust = gini(rewarded, "incentive", ["date", "kept"], of_shares=True)

    def sum_where(condition: Column, col_name: str) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    return gini_by_trust.groupBy("date").agg(
        F.max(when(is_included, col("gini"))).alias("gini"),
        sum_where(is_included, "holder_count").alias("miner_count"),
        sum_where(~is_included, "holder_count").alias("excluded_count"),
        (sum_where(~is_included, "total") / F.sum("total")).alias("excluded_share"),
    )


def reward_theil_decomposition(history: DataFrame) -> DataFrame:
    """Decompose each date's Theil index into between- and within-subnet components in one pass."""
    incentive = col("incentive")
    amount = col("amount")
    miner_count = col("miners")
    subnet_totals = (
        filter_rewarded(history)
        .groupBy(*SUBNET_DAY_KEYS)
        .agg(
            count("*").alias("miners"),
            F.sum(incentive).alias("amount"),
            F.sum(incentive * ln(incentive)).alias("weighted_logs"),
        )
    )
    weighted_log_mean = amount * ln(amount / miner_count)
    between = F.sum(weighted_log_mean) / F.sum(amount) - ln(
        F.sum(amount) / F.sum(miner_count)
    )
    within = F.sum(col("weighted_logs") - weighted_log_mean) / F.sum(amount)
    return subnet_totals.groupBy("date").agg(
        F.sum(miner_count).alias("miner_count"),
        count("*").alias("subnet_count"),
        snap_to_zero(between + within).alias("theil_total"),
        snap_to_zero(between).alias("theil_between"),
        snap_to_zero(within).alias("theil_within"),
    )


def rolling_reward_gini(history: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute the Gini of hotkeys' mean shares over a trailing window, alongside the daily Gini.

    If the top earners rotate between dates, the rolling Gini is well below the daily one.
    """
    rewarded = filter_not_null(filter_rewarded(history), "hotkey")
    hotkey_totals = rewarded.groupBy("date", "hotkey").agg(
        F.sum("incentive").alias("incentive")
    )

    # For each date, compute the total incentive and list the trailing windows that contain it.
    by_day = calendar_window(unix_date("date"))
    window = struct(col("date").alias("window_end"), "window_dates")
    date_lookup = (
        rewarded.groupBy("date")
        .agg(F.sum("incentive").alias("total"))
        .withColumn(
            "window_dates", count("*").over(by_day.rangeBetween(1 - window_days, 0))
        )
        .withColumn(
            "windows",
            collect_list(window).over(by_day.rangeBetween(0, window_days - 1)),
        )
        .drop("window_dates")
    )
    share = col("incentive") / col("total")
    # Each hotkey now has one row per date, so repartitioning before the explode does not risk skew.
    hotkey_shares = materialize(
        join_daily_lookup(hotkey_totals.repartition("hotkey"), date_lookup, "date")
        .select("*", inline("windows"))
        .groupBy("hotkey", "window_end", "window_dates")
        .agg(
            (F.sum(share) / col("window_dates")).alias("mean_share"),
            F.sum(when(col("date") == col("window_end"), share)).alias("day_share"),
        )
        .select(
            col("window_end").alias("date"), "window_dates", "mean_share", "day_share"
        )
    )

    rolling_gini = gini(hotkey_shares, "mean_share", ["date", "window_dates"]).select(
        "date",
        "window_dates",
        col("holder_count").alias("hotkey_count"),
        col("gini").alias("rolling_gini"),
    )
    daily_gini = gini(hotkey_shares, "day_share", ["date"]).select(
        "date", col("gini").alias("day_gini")
    )
    return join_lookup(rolling_gini, daily_gini, ["date"])


def stake_decile_reward_share(history: DataFrame) -> DataFrame:
    """Compute each date's stake and reward shares for each exact decile of miners by stake."""
    decile = 1 + integer_divide(10 * col("holders_below"), col("all_holders"))
    deciles = (
        _ranked_stakes(history)
        .groupBy("date", decile.alias("decile"))
        .agg(
            F.sum("holders").alias("miner_count"),
            F.min("value").alias("min_stake"),
            F.max("value").alias("max_stake"),
            F.sum(col("value") * col("holders")).alias("stake"),
            F.sum("incentive").alias("incentive"),
        )
    )
    date_window = Window.partitionBy("date")  # At most ten rows per partition.
    amount_cols = ("stake", "incentive")
    shares = {
        f"{name}_share": try_divide(name, F.sum(name).over(date_window))
        for name in amount_cols
    }
    return deciles.withColumns(shares).drop(*amount_cols)


def reward_progressivity(history: DataFrame) -> DataFrame:
    """Measure whether each date's rewards widen or narrow stake inequality among rewarded miners.

    ``reward_concentration`` is the concentration index of rewards with miners ranked by stake, from
    -1 (all to the lowest stake) to 1 (all to the highest). The Kakwani index is this value minus
    ``stake_gini``: if it is positive, staking the rewards would increase stake inequality.
    """
    centered_rank = col("holders_below") - measures.holders_above()
    weighted_mean_rank = F.sum(col("incentive") * centered_rank) / F.sum("incentive")
    return (
        _ranked_stakes(history)
        .groupBy("date")
        .agg(
            measures.holder_count().alias("miner_count"),
            measures.gini(epsilon=0.0).alias("stake_gini"),
            (weighted_mean_rank / measures.holder_count()).alias(
                "reward_concentration"
            ),
        )
        .withColumn("kakwani_index", col("reward_concentration") - col("stake_gini"))
    )


def _ranked_stakes(history: DataFrame) -> DataFrame:
    """Build a ranked histogram of rewarded miners' stakes per date, with summed ``incentive``."""
    stake = col("stake_tao_value")
    rewarded = filter_rewarded(history).where(is_finite(stake) & (stake >= 0))
    return rank_amounts(
        rewarded, stake, ["date"], F.sum("incentive").alias("incentive")
    )
