"""Reward concentration by owner (coldkey) and by operator (cluster of linked coldkeys)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from evenkeel.constants import BLOCKING_SHARE, MAJORITY_SHARE
from evenkeel.operators.components import (
    connected_components,
    build_edges_by_shared_value,
    with_component,
)
from evenkeel.operators.distribution import concentration
from evenkeel.operators.filters import filter_not_null
from evenkeel.operators.joins import join_lookup
from evenkeel.operators.overlap import find_similar_sets
from evenkeel.operators.shares import share_of_total
from evenkeel.plans.rewards.feeds import latest_daily_readings, with_observation_date
from evenkeel.plans.rewards.history import filter_rewarded
from evenkeel.plans.rewards.inequality import incentive_gini
from evenkeel.plans.rewards.records import SUBNET_DAY_KEYS
from evenkeel.sources.workspace import materialize


def owner_incentive_gini(observations: DataFrame) -> DataFrame:
    """Compute daily reward concentration at both the owner and the miner level."""
    readings = materialize(_rewards_with_known_owner(observations))
    owner_rewards = materialize(
        _aggregate_rewards(readings, ["date", "coldkey"]).drop("coldkey")
    )
    miner_metrics = incentive_gini(readings).withColumnRenamed("gini", "miner_gini")
    owner_metrics = concentration(owner_rewards, "incentive", ["date"], of_shares=True)
    return join_lookup(miner_metrics, owner_metrics, ["date"]).select(
        "date",
        "miner_count",
        col("holder_count").alias("owner_count"),
        "miner_gini",
        col("gini").alias("owner_gini"),
        col("top_share").alias("top_owner_share"),
        col("nakamoto").alias("owner_nakamoto_33"),
    )


def dominance_alerts(
    readings: DataFrame,
    blocking_share: float = BLOCKING_SHARE,
    majority_share: float = MAJORITY_SHARE,
) -> DataFrame:
    """Find owners with a blocking or majority share of a subnet's rewards in daily readings.

    Rewards without a known owner count towards the subnet's total but raise no alert.
    """
    owner_rewards = _aggregate_rewards(
        filter_rewarded(readings), [*SUBNET_DAY_KEYS, "coldkey"]
    )
    share = col("share")
    severity = when(share >= majority_share, "majority").otherwise("blocking")
    return (
        share_of_total(owner_rewards, "incentive", SUBNET_DAY_KEYS)
        .where(col("coldkey").isNotNull() & (share >= blocking_share))
        .select(
            *SUBNET_DAY_KEYS,
            "coldkey",
            share,
            "miner_count",
            severity.alias("severity")
        )
    )


def owner_links(observations: DataFrame) -> DataFrame:
    """Compute connected components of owners, linking those that have held the same hotkey."""
    return connected_components(
        build_edges_by_shared_value(observations, "coldkey", "hotkey")
    )


def clustered_keys(observations: DataFrame) -> DataFrame:
    """Return the distinct (hotkey, coldkey) pairs with the owner's ``cluster_id``."""
    key_pairs = materialize(
        filter_not_null(observations, "coldkey").select("hotkey", "coldkey").distinct()
    )
    return with_component(key_pairs, "coldkey", owner_links(key_pairs), "cluster_id")


def owner_clusters(observations: DataFrame) -> DataFrame:
    """Return each owner's cluster ID (the smallest coldkey in the cluster) and cluster size."""
    clustered = clustered_keys(observations)
    sizes = clustered.groupBy("cluster_id").agg(
        count_distinct("coldkey").alias("cluster_owners"),
        count_distinct("hotkey").alias("cluster_hotkeys"),
    )
    return join_lookup(
        clustered.select("coldkey", "cluster_id").distinct(), sizes, ["cluster_id"]
    )


def cluster_reward_concentration(observations: DataFrame) -> DataFrame:
    """Compute daily reward concentration among clusters of linked owners."""
    owner_rewards = _aggregate_rewards(
        _rewards_with_known_owner(observations), ["date", "coldkey"]
    )
    cluster_rewards = materialize(
        with_component(
            owner_rewards, "coldkey", owner_links(observations), "cluster_id"
        )
        .groupBy("date", "cluster_id")
        .agg(F.sum("incentive").alias("incentive"), count("*").alias("owners"))
        .drop("cluster_id")
    )
    owner_counts = cluster_rewards.groupBy("date").agg(
        F.sum("owners").alias("owner_count")
    )
    cluster_metrics = concentration(
        cluster_rewards, "incentive", ["date"], of_shares=True
    )
    return join_lookup(owner_counts, cluster_metrics, ["date"]).select(
        "date",
        "owner_count",
        col("holder_count").alias("cluster_count"),
        "top_share",
        "gini",
        col("nakamoto").alias("nakamoto_33"),
    )


def subnet_owner_overlap(
    observations: DataFrame, min_shared: int = 3, min_jaccard: float = 0.25
) -> DataFrame:
    """Find all subnet pairs whose owner sets meet the overlap and Jaccard similarity thresholds."""
    pairs = find_similar_sets(
        observations, "netuid", "coldkey", min_shared, min_jaccard
    )
    return pairs.withColumnsRenamed(
        {
            "set_a": "netuid_a",
            "set_b": "netuid_b",
            "size_a": "owners_a",
            "size_b": "owners_b",
            "shared": "shared_owners",
        }
    )


def _rewards_with_known_owner(observations: DataFrame) -> DataFrame:
    readings = latest_daily_readings(
        with_observation_date(observations), "coldkey", "incentive"
    )
    return filter_not_null(filter_rewarded(readings), "coldkey").select(
        "date", "coldkey", "incentive"
    )


def _aggregate_rewards(rewards: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rewards.groupBy(*keys).agg(
        F.sum("incentive").alias("incentive"), count("*").alias("miner_count")
    )
