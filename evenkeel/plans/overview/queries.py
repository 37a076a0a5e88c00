"""Overview reports, run with default parameters on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.plans.overview import effects, reports
from evenkeel.sources.tables import load_table


def average_gini_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average Gini of rewards and of stake."""
    return reports.average_gini_report(
        load_table(spark, data_dir, "miner_history"),
        load_table(spark, data_dir, "entity_history"),
    )


def reward_stake_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reward and stake concentration on a daily timeline."""
    return reports.reward_stake_timeline(
        load_table(spark, data_dir, "miner_history"),
        load_table(spark, data_dir, "validators"),
    )


def pricing_effect_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of subnet pricing on reward concentration, with stake as the control."""
    return effects.event_study(
        load_table(spark, data_dir, "miner_history"),
        load_table(spark, data_dir, "validators"),
    )


def signed_balance_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of customer balances in each market segment."""
    customers = load_table(spark, data_dir, "customer").withColumnRenamed(
        "c_mktsegment", "segment"
    )
    return reports.balance_concentration(customers, "c_acctbal", ["segment"])
