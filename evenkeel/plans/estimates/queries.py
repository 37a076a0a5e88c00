"""Run the estimation queries with default parameters on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.calendars import EPOCH_CONVERTER
from evenkeel.constants import VALIDATOR_SNAPSHOT_DATE
from evenkeel.plans.estimates import bootstrap, sketches
from evenkeel.plans.stake.history import is_active, filter_owned_validators
from evenkeel.sources.sinks import write_parquet
from evenkeel.sources.tables import load_table
from evenkeel.sources.workspace import new_scratch_path


def approx_incentive_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-date incentive summaries and estimate the daily and monthly Gini from them."""
    summaries = sketches.incentive_summaries(
        load_table(spark, data_dir, "miner_history")
    )
    stored_summaries = write_parquet(
        summaries, new_scratch_path(spark, "incentive_summaries")
    )
    return sketches.gini_from_summaries(stored_summaries)


def approx_distinct_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct hotkeys and owners per day and per week."""
    return sketches.approx_distinct_holders(
        load_table(spark, data_dir, "miner_observations")
    )


def approx_stake_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of miner stake."""
    return sketches.approx_stake_quantiles(load_table(spark, data_dir, "miner_history"))


def approx_heavy_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the entities with at least 1% of the validators active on the snapshot date."""
    validators = filter_owned_validators(load_table(spark, data_dir, "validators"))
    active_df = validators.where(
        is_active(EPOCH_CONVERTER.epoch_on(VALIDATOR_SNAPSHOT_DATE))
    )
    return sketches.approx_heavy_entities(active_df)


def gini_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each date's reward Gini."""
    return bootstrap.gini_bootstrap_interval(
        load_table(spark, data_dir, "miner_history")
    )
