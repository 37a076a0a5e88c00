"""Reconstruct historical holdings from validator activation and exit epochs.

Instead of joining validators to dates, each active interval is mapped to a range of calendar
positions and aggregated with a sweep line, so the cost is nearly independent of calendar length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from evenkeel.calendars import EPOCH_CONVERTER, STAKE_CALENDAR, Calendar, EpochConverter
from evenkeel.functions.dates import utc_midnight
from evenkeel.operators.filters import filter_not_null
from evenkeel.operators.intervals import explode_positions, constant_level_intervals


def is_active(epoch: int) -> Column:
    return (col("activation_epoch") <= epoch) & (col("exit_epoch") > epoch)


def filter_owned_validators(validators: DataFrame) -> DataFrame:
    """Return the validators with a non-null ``entity_id``."""
    return filter_not_null(validators, "entity_id")


def on_calendar(
    validators: DataFrame,
    calendar: Calendar,
    converter: EpochConverter = EPOCH_CONVERTER,
) -> DataFrame:
    """Add the range ``[start, end)`` of calendar positions at which each validator is active."""
    return validators.withColumns(
        {
            "start": calendar.index_from(
                converter.start_seconds(col("activation_epoch"))
            ),
            "end": calendar.index_from(converter.start_seconds(col("exit_epoch"))),
        }
    )


def entity_history(
    validators: DataFrame,
    calendar: Calendar = STAKE_CALENDAR,
    converter: EpochConverter = EPOCH_CONVERTER,
) -> DataFrame:
    """Count active validators per entity and sample date, omitting zero counts."""
    holding_intervals = constant_level_intervals(
        on_calendar(filter_owned_validators(validators), calendar, converter),
        ["entity_id"],
    )
    return explode_positions(holding_intervals).select(
        "entity_id",
        col("level").alias("validator_count"),
        utc_midnight(calendar.date_at(col("position"))).alias("week"),
    )


def holding_histogram(validators: DataFrame, calendar: Calendar) -> DataFrame:
    """Count entities (``holders``) by ``date`` and validator count (``value``).

    A second sweep counts the holding intervals for each validator count, which avoids building the
    much larger entity-by-date table.
    """
    holding_intervals = constant_level_intervals(
        on_calendar(filter_owned_validators(validators), calendar), ["entity_id"]
    )
    histogram_intervals = constant_level_intervals(
        holding_intervals.withColumnRenamed("level", "value"), ["value"]
    )
    return explode_positions(histogram_intervals).select(
        calendar.date_at(col("position")).alias("date"),
        "value",
        col("level").alias("holders"),
    )


def entity_holding_spells(validators: DataFrame) -> DataFrame:
    """Return each entity's full history as maximal epoch ranges with a constant validator count."""
    column_mapping = {"activation_epoch": "start", "exit_epoch": "end"}
    intervals = filter_owned_validators(validators).withColumnsRenamed(column_mapping)
    return constant_level_intervals(
        intervals, ["entity_id"], on_calendar=False
    ).withColumnsRenamed(
        {"start": "from_epoch", "end": "to_epoch", "level": "validator_count"}
    )
