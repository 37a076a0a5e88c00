"""Run the streaming jobs against the feeds stored in a data directory.

Each feed is replayed in several batches, restarting the query after each, into a new path in the
session's shared directory. Each job returns its table after the entire feed has been processed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from evenkeel.constants import UPDATES_END_DATE
from evenkeel.plans.rewards.records import daily_prices
from evenkeel.sources.tables import load_table
from evenkeel.sources.workspace import new_scratch_path, materialize
from evenkeel.streaming import current, daily, health
from evenkeel.streaming.runner import StoredFeed, replay_feeds


def _miner_feed(spark: SparkSession, data_dir: str) -> StoredFeed:
    return StoredFeed(load_table(spark, data_dir, "miner_observations"), "obs_id")


def stream_miner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the miner history and its token values as responses arrive."""
    table_factory = partial(
        daily.MinerHistory,
        prices=materialize(daily_prices(load_table(spark, data_dir, "price_pages"))),
        subnets=load_table(spark, data_dir, "tracked_subnets"),
    )
    responses = StoredFeed(load_table(spark, data_dir, "miner_pages"), "response_id")
    return replay_feeds(
        table_factory, new_scratch_path(spark, "live_miner_history"), responses
    )


def stream_latest_miner_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest miner and scores for each slot."""
    work_dir = new_scratch_path(spark, "live_miner_state")
    return replay_feeds(
        current.LatestMinerState, work_dir, _miner_feed(spark, data_dir)
    )


def stream_incentive_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each subnet's daily Gini coefficient, including late-arriving readings."""
    work_dir = new_scratch_path(spark, "live_subnet_gini")
    return replay_feeds(daily.SubnetGini, work_dir, _miner_feed(spark, data_dir))


def stream_subnet_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each subnet's daily value from the miner and price feeds."""
    ticks = StoredFeed(load_table(spark, data_dir, "price_ticks"), "tick_id")
    work_dir = new_scratch_path(spark, "live_subnet_value")
    return replay_feeds(
        daily.SubnetValue, work_dir, _miner_feed(spark, data_dir), ticks
    )


def stream_dominance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and retract alerts for owners that dominate a subnet."""
    work_dir = new_scratch_path(spark, "live_dominance_alerts")
    return replay_feeds(daily.DominanceAlerts, work_dir, _miner_feed(spark, data_dir))


def stream_reward_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each miner's sessions of continuous rewards."""
    work_dir = new_scratch_path(spark, "live_reward_sessions")
    return replay_feeds(daily.RewardSessions, work_dir, _miner_feed(spark, data_dir))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the miner feed's duplicate, late and incomplete readings by hour."""
    work_dir = new_scratch_path(spark, "live_feed_health")
    return replay_feeds(health.FeedHealth, work_dir, _miner_feed(spark, data_dir))


def stream_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each entity's validator count, initialized from the ``validators`` table."""

    def initialize_table(spark: SparkSession, path: str) -> current.EntityCounts:
        table = current.EntityCounts(spark, path, UPDATES_END_DATE)
        table.start_from(load_table(spark, data_dir, "validators"))
        return table

    updates = StoredFeed(load_table(spark, data_dir, "validator_updates"), "update_id")
    return replay_feeds(
        initialize_table, new_scratch_path(spark, "live_entity_counts"), updates
    )
