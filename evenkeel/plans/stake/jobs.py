"""Batch jobs for the stake pipeline. Each overwrites its outputs and returns the data read back."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, count_distinct

from evenkeel.calendars import STAKE_CALENDAR, Calendar
from evenkeel.constants import BLOCKING_SHARE
from evenkeel.plans.stake.concentration import stake_concentration
from evenkeel.plans.stake.history import entity_history, entity_holding_spells
from evenkeel.plans.stake.records import (
    OWNERSHIP_COLUMNS,
    summarize_archive_records,
    parse_validators,
)
from evenkeel.sources.sinks import write_csv, write_parquet
from evenkeel.sources.snapshots import Snapshot, read_archive, write_archive
from evenkeel.sources.workspace import materialize

log = logging.getLogger(__name__)


def archive_snapshot(snapshot: Snapshot, output_path: str) -> DataFrame:
    """Write a snapshot read with ``as_text`` to splittable JSON Lines, preserving all fields."""
    record_count = write_archive(snapshot.records, output_path)
    snapshot.report_broken()
    log.info("archived %d validator records in %s", record_count, output_path)
    archived = read_archive(snapshot.records.sparkSession, output_path, as_text=True)
    return summarize_archive_records(archived.records)


def build_entity_history(
    snapshot: Snapshot,
    output_path: str,
    calendar: Calendar = STAKE_CALENDAR,
    strict: bool = True,
) -> DataFrame:
    """Write active validator counts per entity and sample date to Parquet."""
    # Materialize to validate every document and record before overwriting the existing output.
    validators = materialize(
        parse_validators(snapshot.records, strict).select(*OWNERSHIP_COLUMNS)
    )
    snapshot.report_broken()
    stored = write_parquet(entity_history(validators, calendar), output_path)
    row_count, entity_count = stored.agg(
        count("*"), count_distinct("entity_id")
    ).first()
    log.info(
        "stored %d rows of %d distinct entities in %s",
        row_count,
        entity_count,
        output_path,
    )
    return stored


def export_stake_concentration(
    history: DataFrame, output_path: str, threshold: float = BLOCKING_SHARE
) -> DataFrame:
    """Write the daily stake concentration series to CSV."""
    return write_csv(stake_concentration(history, threshold), output_path, ["date"])


def stake_report(
    snapshot: Snapshot,
    output_dir: str,
    calendar: Calendar = STAKE_CALENDAR,
    strict: bool = True,
    threshold: float = BLOCKING_SHARE,
) -> DataFrame:
    """Run the stake pipeline end to end and return the daily series with its ``average_gini``.

    Also writes ``entity_history`` and ``daily_concentration`` under ``output_dir``.
    """
    history = build_entity_history(
        snapshot, f"{output_dir}/entity_history", calendar, strict
    )
    daily = export_stake_concentration(
        history, f"{output_dir}/daily_concentration", threshold
    )
    return daily.withColumn("average_gini", daily.agg(avg("gini")).scalar())


def build_holding_spells(validators: DataFrame, output_path: str) -> DataFrame:
    """Write each entity's full holding history to Parquet as epoch ranges."""
    return write_parquet(entity_holding_spells(validators), output_path)
