"""Entry points that run each model with default parameters on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.plans.models import (
    anomalies,
    classifiers,
    entities,
    lockstep,
    regression,
    trends,
)
from evenkeel.sources.tables import load_table


def incentive_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress incentive on consensus, trust and stake for each subnet."""
    return regression.incentive_regression(load_table(spark, data_dir, "miner_history"))


def validator_role_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify slots as validators or miners more accurately than a trust threshold."""
    return classifiers.validator_role_classifier(
        load_table(spark, data_dir, "miner_observations")
    )


def miner_dropout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which miners drop out of their subnet within a week."""
    return classifiers.miner_dropout_model(load_table(spark, data_dir, "miner_history"))


def entity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the staking entities into five segments."""
    return entities.entity_segments(load_table(spark, data_dir, "entity_history"))


def stake_tail_exponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly power-law tail exponent of the stake distribution."""
    return entities.stake_tail_exponent(load_table(spark, data_dir, "entity_history"))


def subnet_gini_change_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the main change point in each subnet's Gini series."""
    return trends.subnet_gini_change_point(load_table(spark, data_dir, "miner_history"))


def subnet_gini_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each subnet's last four Gini values, with actuals and a carry-forward baseline."""
    return trends.subnet_gini_forecast(load_table(spark, data_dir, "miner_history"))


def hidden_operator_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of seemingly unrelated miners that behave like a single operator."""
    return lockstep.hidden_operator_detection(
        load_table(spark, data_dir, "miner_history"),
        load_table(spark, data_dir, "miner_observations"),
    )


def miner_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every reading in the miner feed."""
    return anomalies.miner_anomaly_scores(
        load_table(spark, data_dir, "miner_observations")
    )
