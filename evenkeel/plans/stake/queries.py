"""Entry points that run the stake analyses and jobs on a data directory with default parameters.

The data directory is never modified. Jobs write to new scratch paths in the session's shared
directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from evenkeel.calendars import STAKE_CALENDAR, Calendar
from evenkeel.constants import VALIDATOR_SNAPSHOT_DATE
from evenkeel.operators.unions import union_all
from evenkeel.plans.stake import (
    concentration,
    entities,
    flows,
    jobs,
    records,
    revisions,
)
from evenkeel.plans.stake.publishing import (
    POLICIES,
    PublishedHistoryTable,
    publish_snapshot,
)
from evenkeel.plans.stake.upkeep import EntityHistoryTable, ValidatorTable
from evenkeel.sources.sinks import write_parquet
from evenkeel.sources.snapshots import (
    Snapshot,
    snapshot_from_shards,
    extract_snapshot_records,
)
from evenkeel.sources.tables import load_table, read_entity_history, table_path
from evenkeel.sources.workspace import new_scratch_path, materialize

# The six months following the stake calendar. The two calendars overlap by one week.
FOLLOWING_CALENDAR = Calendar.through(date(2025, 2, 22), date(2025, 8, 24))


def _load_snapshot(
    spark: SparkSession, data_dir: str, as_text: bool = False
) -> Snapshot:
    return snapshot_from_shards(load_table(spark, data_dir, "snapshot_shards"), as_text)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_snapshot_records(load_table(spark, data_dir, "snapshot_shards"))


def snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the snapshot's documents into a JSON Lines archive."""
    output_path = new_scratch_path(spark, "snapshot_archive")
    return jobs.archive_snapshot(
        _load_snapshot(spark, data_dir, as_text=True), output_path
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between the newer snapshot and the stored validators."""
    snapshot_validators = records.deduplicate_validators(_records(spark, data_dir))
    return revisions.snapshot_diff(
        load_table(spark, data_dir, "validators"), snapshot_validators
    )


def stake_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly metrics rebuilt from the stored validators and from the newer snapshot."""
    snapshot_validators = records.deduplicate_validators(_records(spark, data_dir))
    return revisions.stake_restatement(
        load_table(spark, data_dir, "validators"), snapshot_validators
    )


def entity_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write weekly holdings from the snapshot, skipping invalid records."""
    output_path = new_scratch_path(spark, "entity_history")
    return jobs.build_entity_history(
        _load_snapshot(spark, data_dir), output_path, strict=False
    )


def entity_history_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load two six-month periods into a copy of the stored entity history."""
    table = EntityHistoryTable(spark, new_scratch_path(spark, "entity_history"))
    table.start_from(load_table(spark, data_dir, "entity_history"))
    parsed = records.parse_validators(_records(spark, data_dir), strict=False)
    validators = materialize(parsed.select(*records.OWNERSHIP_COLUMNS))
    for calendar in (STAKE_CALENDAR, FOLLOWING_CALENDAR):
        table.load_period(validators, calendar)
    return table.read()


def snapshot_publish_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to publish the snapshot to a copy of the stored history under each policy."""
    shards = load_table(spark, data_dir, "snapshot_shards")
    summaries = []
    for policy in POLICIES:
        table = PublishedHistoryTable(
            spark, new_scratch_path(spark, "published_history")
        )
        table.publish(load_table(spark, data_dir, "entity_history"))
        summaries.append(publish_snapshot(shards, table, policy))
    return union_all(*summaries)


def validators_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into a copy of the stored validators."""
    table = ValidatorTable(spark, new_scratch_path(spark, "validators"))
    table.start_from(load_table(spark, data_dir, "validators"))
    table.upsert(load_table(spark, data_dir, "validator_updates"))
    return table.read()


def validator_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each validator record with its effective epoch range."""
    inputs = (
        load_table(spark, data_dir, name)
        for name in ("validators", "validator_updates")
    )
    versions = revisions.validator_versions(*inputs)
    return write_parquet(versions, new_scratch_path(spark, "validator_versions"))


def stake_concentration_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored history's weekly concentration as a daily CSV series."""
    history = read_entity_history(spark, table_path(data_dir, "entity_history"))
    return jobs.export_stake_concentration(
        history, new_scratch_path(spark, "daily_concentration")
    )


def stake_report_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily stake concentration series from the snapshot's documents."""
    output_dir = new_scratch_path(spark, "stake_report")
    return jobs.stake_report(_load_snapshot(spark, data_dir), output_dir, strict=False)


def entity_holding_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each entity's full holding history as epoch ranges."""
    validators = load_table(spark, data_dir, "validators")
    return jobs.build_holding_spells(
        validators, new_scratch_path(spark, "holding_spells")
    )


def stake_concentration_true_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stake concentration at daily rather than weekly granularity."""
    return concentration.stake_concentration_true_daily(
        load_table(spark, data_dir, "validators")
    )


def balance_weighted_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare count-based and balance-weighted stake concentration."""
    validators = load_table(spark, data_dir, "validators")
    return concentration.balance_weighted_concentration(
        validators, VALIDATOR_SNAPSHOT_DATE
    )


def nakamoto_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum blocking and majority coalition sizes for each week."""
    return concentration.nakamoto_thresholds(
        load_table(spark, data_dir, "entity_history")
    )


def entity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities by validator count within each week."""
    return concentration.entity_ranking(load_table(spark, data_dir, "entity_history"))


def stake_lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each week's Lorenz curve."""
    return concentration.stake_lorenz_curve(
        load_table(spark, data_dir, "entity_history")
    )


def stake_concentration_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each week's HHI, entropy, Theil index and top shares."""
    return concentration.stake_concentration_indices(
        load_table(spark, data_dir, "entity_history")
    )


def gini_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each entity's influence on the weekly Gini."""
    return concentration.gini_leave_one_out(
        load_table(spark, data_dir, "entity_history")
    )


def entity_reward_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each entity's reward from its validator counts."""
    return entities.entity_reward_estimate(
        load_table(spark, data_dir, "entity_history")
    )


def holding_change_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the inequality of weekly gains and losses."""
    return entities.holding_change_gini(load_table(spark, data_dir, "entity_history"))


def entity_size_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entity transitions between size classes."""
    return entities.entity_size_transitions(
        load_table(spark, data_dir, "entity_history")
    )


def stake_gini_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the week-over-week Gini change into exit, growth and entry effects."""
    return entities.stake_gini_change_drivers(
        load_table(spark, data_dir, "entity_history")
    )


def nakamoto_coalition_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly membership turnover in the smallest blocking coalition."""
    return entities.coalition_turnover(load_table(spark, data_dir, "entity_history"))


def linked_entity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure stake concentration among groups of linked credentials."""
    return entities.linked_entity_concentration(
        load_table(spark, data_dir, "validators"),
        load_table(spark, data_dir, "validator_updates"),
    )


def active_validators_by_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active validators and entities per epoch."""
    return flows.active_validators_by_epoch(load_table(spark, data_dir, "validators"))


def validator_flows_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the weekly change in active validators into entries and exits."""
    return flows.validator_flows_weekly(load_table(spark, data_dir, "validators"))


def validator_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate validator survival curves by activation year cohort."""
    return flows.validator_survival(
        load_table(spark, data_dir, "validators"), VALIDATOR_SNAPSHOT_DATE
    )
