"""Compare two snapshots, each with one row per validator, and track record changes between them.

A snapshot contains only a validator's current owner. History rebuilt from it attributes the
validator's entire past to that owner, so a later snapshot can restate historical metrics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct, when

from evenkeel.calendars import STAKE_CALENDAR, Calendar
from evenkeel.functions.dates import utc_midnight
from evenkeel.operators.latest import first_per_key
from evenkeel.operators.unions import union_all
from evenkeel.plans.stake.concentration import concentration_from_counts
from evenkeel.plans.stake.history import holding_histogram
from evenkeel.plans.stake.records import OWNERSHIP_COLUMNS
from evenkeel.plans.stake.upkeep import RECORD_COLUMNS, VERSION_COLUMNS

WEEKLY_METRICS = ("gini", "entity_count", "total_validators", "nakamoto_33")


def snapshot_diff(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return validators that were added, are missing, or whose owner or active interval changed."""
    old, new = col("old"), col("new")
    difference = (
        when(old.isNull(), "added").when(new.isNull(), "missing").otherwise("changed")
    )
    return (
        _join_old_and_new(
            old_snapshot, new_snapshot, "validator_index", OWNERSHIP_COLUMNS
        )
        .where(~old.eqNullSafe(new))
        .select(
            "validator_index",
            difference.alias("difference"),
            *_flatten_old_and_new(OWNERSHIP_COLUMNS),
        )
    )


def stake_restatement(
    old_snapshot: DataFrame,
    new_snapshot: DataFrame,
    calendar: Calendar = STAKE_CALENDAR,
) -> DataFrame:
    """Compare the weekly concentration metrics computed from each snapshot."""
    old, new = (
        concentration_from_counts(holding_histogram(df, calendar))
        for df in (old_snapshot, new_snapshot)
    )
    return _join_old_and_new(old, new, "date", WEEKLY_METRICS).select(
        utc_midnight("date").alias("week"),
        *_flatten_old_and_new(WEEKLY_METRICS),
        (col("new.gini") - col("old.gini")).alias("gini_change"),
    )


def _join_old_and_new(
    old: DataFrame, new: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Full outer join on a unique key, with ``fields`` in structs ``old`` and ``new`` (null if absent)."""
    record = struct(*fields)
    left = old.select(key, record.alias("old"))
    right = new.select(key, record.alias("new"))
    return left.join(right, key, "full")


def _flatten_old_and_new(fields: Sequence[str]) -> list[Column]:
    return [
        col(side)[name].alias(f"{side}_{name}")
        for name in fields
        for side in ("old", "new")
    ]


def validator_versions(validators: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each validator's record, with each version's epoch range.

    Updates are first deduplicated to one per validator and epoch, so the number of epochs bounds
    the size of each window partition.
    """
    key = "validator_index"
    record = struct(*RECORD_COLUMNS)
    entity = col("entity_id")
    update_records = updates.select(key, *RECORD_COLUMNS, *VERSION_COLUMNS)
    history = union_all(
        validators, first_per_key(update_records, [key, "seen_epoch"], ["update_id"])
    )
    # The snapshot record has null version columns, so it sorts first.
    window = Window.partitionBy(key).orderBy(*VERSION_COLUMNS)
    flagged = history.withColumn("repeats", record.eqNullSafe(lag(record).over(window)))
    version = row_number().over(window).cast("long")
    return flagged.where(~col("repeats")).select(
        key,
        version.alias("version"),
        col("seen_epoch").alias("from_epoch"),
        lead("seen_epoch").over(window).alias("to_epoch"),
        *RECORD_COLUMNS,
        ((version > 1) & ~entity.eqNullSafe(lag(entity).over(window))).alias(
            "entity_changed"
        ),
    )
