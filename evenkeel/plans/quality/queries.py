"""Data quality checks, run with default parameters on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.plans.quality import downloads, histories
from evenkeel.sources.tables import load_table
from evenkeel.sources.workspace import new_scratch_path


def miner_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed miner records and return them without their JSON."""
    miner_pages = load_table(spark, data_dir, "miner_pages")
    stored = downloads.quarantine_miner_records(
        miner_pages, new_scratch_path(spark, "quarantine")
    )
    return stored.drop("record_json")


def snapshot_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every document in the validator snapshot."""
    return downloads.snapshot_validation(load_table(spark, data_dir, "snapshot_shards"))


def fetch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each fetch for missing pages or early termination."""
    return downloads.fetch_completeness(
        load_table(spark, data_dir, "miner_pages"),
        load_table(spark, data_dir, "price_pages"),
    )


def sampling_grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion status of each sampled date and tracked subnet."""
    return downloads.sampling_grid_coverage(
        load_table(spark, data_dir, "tracked_subnets"),
        load_table(spark, data_dir, "miner_pages"),
        load_table(spark, data_dir, "miner_history"),
    )


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary counts and missing weeks for both histories."""
    return histories.history_summary(
        load_table(spark, data_dir, "miner_history"),
        load_table(spark, data_dir, "entity_history"),
    )


def history_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the measure columns of both histories."""
    return histories.history_column_profile(
        load_table(spark, data_dir, "miner_history"),
        load_table(spark, data_dir, "entity_history"),
    )


def fallback_price_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each date's value that is based on the fallback price."""
    return histories.fallback_price_exposure(
        load_table(spark, data_dir, "miner_history")
    )


def history_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last rows of the entity history."""
    return histories.history_head_tail(load_table(spark, data_dir, "entity_history"))


def history_random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 rows from the entity history."""
    return histories.history_random_sample(
        load_table(spark, data_dir, "entity_history")
    )


def entity_week_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the latest week of the entity history."""
    return histories.entity_week_slice(load_table(spark, data_dir, "entity_history"))
