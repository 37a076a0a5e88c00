"""Validator activations, exits and survival analysis."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    product,
    timestamp_seconds,
    year,
)

from evenkeel.calendars import EPOCH_CONVERTER, STAKE_CALENDAR, Calendar
from evenkeel.constants import DAYS_PER_WEEK, SECONDS_PER_DAY
from evenkeel.functions.dates import utc_date, utc_midnight
from evenkeel.functions.numbers import clamp, integer_divide
from evenkeel.operators.intervals import explode_boundaries, presence_changes
from evenkeel.operators.timeline import calendar_window
from evenkeel.operators.unions import union_all
from evenkeel.plans.stake.history import on_calendar, filter_owned_validators


def active_validators_by_epoch(
    validators: DataFrame, calendar: Calendar = STAKE_CALENDAR
) -> DataFrame:
    """Count active validators and entities for every epoch in the calendar's date range."""
    first_epoch = EPOCH_CONVERTER.epoch_on(calendar.start)
    last_epoch = EPOCH_CONVERTER.epoch_on(calendar.dates[-1])
    # Clamp out-of-range events to the epoch immediately before or after the range.
    intervals = validators.withColumns(
        {
            "start": clamp(
                col("activation_epoch"), first_epoch - 1, last_epoch + 1
            ).cast("long"),
            "end": clamp(col("exit_epoch"), first_epoch - 1, last_epoch + 1).cast(
                "long"
            ),
        }
    )
    flows = _compute_flows(intervals, range(first_epoch, last_epoch + 1))
    return flows.where(col("position").between(first_epoch, last_epoch)).select(
        col("position").alias("epoch"),
        "active_validators",
        "active_entities",
        col("entered").alias("activated"),
        "exited",
    )


def validator_flows_weekly(
    validators: DataFrame, calendar: Calendar = STAKE_CALENDAR
) -> DataFrame:
    """Count weekly entries, exits and validators active only between two consecutive samples."""
    intervals = on_calendar(_filter_ever_active(validators), calendar)
    unsampled_counts = (
        intervals.where(col("start") == col("end"))
        .groupBy(col("start").alias("position"))
        .agg(count("*").alias("unseen"))
    )
    flows = _compute_flows(intervals, range(calendar.size)).join(
        unsampled_counts, "position", "left"
    )
    return flows.where(col("position").between(1, calendar.size - 1)).select(
        utc_midnight(calendar.date_at(col("position"))).alias("week"),
        "active_validators",
        "entered",
        "exited",
        coalesce("unseen", lit(0)).alias("unseen"),
        "entities_entered",
        "entities_exited",
    )


def validator_survival(validators: DataFrame, cutoff: date) -> DataFrame:
    """Compute Kaplan-Meier survival curves for validators, by activation year cohort.

    A validator that has not exited by ``cutoff`` is right-censored at its age on that date.
    """
    cutoff_epoch = EPOCH_CONVERTER.epoch_on(cutoff)
    activation_epoch = col("activation_epoch")
    exit_epoch = col("exit_epoch")
    has_exited = exit_epoch <= cutoff_epoch
    cohort_year = year(
        utc_date(timestamp_seconds(EPOCH_CONVERTER.start_seconds(activation_epoch)))
    )
    age_epochs = (least(exit_epoch, lit(cutoff_epoch)) - activation_epoch).cast("long")
    age_weeks = integer_divide(
        age_epochs * EPOCH_CONVERTER.seconds_per_epoch, DAYS_PER_WEEK * SECONDS_PER_DAY
    )
    counts_by_age = (
        _filter_ever_active(validators)
        .where(activation_epoch <= cutoff_epoch)
        .groupBy(
            cohort_year.cast("long").alias("cohort_year"), age_weeks.alias("age_weeks")
        )
        .agg(
            count_if(has_exited).alias("exited"),
            count_if(~has_exited).alias("censored"),
        )
    )
    cohort_window = Window.partitionBy("cohort_year")
    at_risk = F.sum(col("exited") + col("censored")).over(
        cohort_window.orderBy(desc("age_weeks"))
    )
    survival = product(1 - col("exited") / col("at_risk")).over(
        cohort_window.orderBy("age_weeks")
    )
    return counts_by_age.select(
        "cohort_year", "age_weeks", at_risk.alias("at_risk"), "exited", "censored"
    ).withColumn("survival", survival)


def _filter_ever_active(validators: DataFrame) -> DataFrame:
    return validators.where(col("activation_epoch") < col("exit_epoch"))


def _compute_flows(intervals: DataFrame, positions: range) -> DataFrame:
    """Count entering, exiting and active validators and entities at each calendar position.

    Every value in ``positions`` gets a row, even if it has no events.
    """
    position_spine = intervals.sparkSession.range(positions.start, positions.stop).toDF(
        "position"
    )
    events = union_all(
        position_spine,
        explode_boundaries(intervals, []).withColumnRenamed("change", "validator"),
        presence_changes(
            filter_owned_validators(intervals), ["entity_id"]
        ).withColumnRenamed("change", "entity"),
    )
    event_counts = events.groupBy("position").agg(
        count_if(col("validator") > 0).alias("entered"),
        count_if(col("validator") < 0).alias("exited"),
        count_if(col("entity") > 0).alias("entities_entered"),
        count_if(col("entity") < 0).alias("entities_exited"),
    )

    def running_net_total(entries_col: str, exits_col: str) -> Column:
        return F.sum(col(entries_col) - col(exits_col)).over(
            calendar_window("position")
        )

    return event_counts.withColumns(
        {
            "active_validators": running_net_total("entered", "exited"),
            "active_entities": running_net_total("entities_entered", "entities_exited"),
        }
    )
