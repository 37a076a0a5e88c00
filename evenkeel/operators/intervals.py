"""Count overlapping half-open intervals with a sweep line instead of a range join.

An interval ``[start, end)`` becomes a +1 event at its start and a -1 event at its end. Summing
these per key and position before the shuffle leaves at most one row per position, even for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    sequence,
    signum,
    struct,
)

from evenkeel.operators.running import (
    next_value,
    sum_before,
    with_running,
    with_running_in_one_task,
)


def explode_boundaries(intervals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode each non-empty interval into two rows of ``position`` and ``change`` (+1, -1)."""
    start_event = struct(col("start").alias("position"), lit(1).alias("change"))
    end_event = struct(col("end").alias("position"), lit(-1).alias("change"))
    return intervals.where(col("start") < col("end")).select(
        *by, inline(array(start_event, end_event))
    )


def level_changes(
    intervals: DataFrame, by: Sequence[str], on_calendar: bool = True
) -> DataFrame:
    """Find the positions at which each key's number of open intervals changes.

    Returns ``by``, ``position``, ``level_before``, ``level`` and the key's ``next_position``.
    Set ``on_calendar`` if the positions come from a calendar, which bounds the rows per key;
    otherwise each key's positions are distributed across tasks.
    """
    change = col("change")
    events = explode_boundaries(intervals, by)
    changes = (
        events.groupBy(*by, "position")
        .agg(F.sum(change).alias("change"))
        .where(change != 0)
    )
    running_aggs = {
        "level_before": sum_before(change),
        "next_position": next_value(col("position")),
    }
    if on_calendar:
        levels = with_running_in_one_task(changes, by, ["position"], **running_aggs)
    else:
        levels = with_running(changes, by, ["position"], source=events, **running_aggs)
    return levels.withColumn("level", col("level_before") + change).drop("change")


def constant_level_intervals(
    intervals: DataFrame, by: Sequence[str], on_calendar: bool = True
) -> DataFrame:
    """Return each key's maximal ranges ``[start, end)`` with a constant, positive ``level``."""
    return (
        level_changes(intervals, by, on_calendar)
        .where(col("level") > 0)
        .select(
            *by,
            col("position").alias("start"),
            col("next_position").alias("end"),
            "level"
        )
    )


def presence_changes(intervals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each ``position`` where a key becomes active (``change`` +1) or inactive (-1)."""
    change = (signum("level") - signum("level_before")).cast("int")
    transitions = level_changes(intervals, by).where(change != 0)
    return transitions.select("position", change.alias("change"))


def explode_positions(intervals: DataFrame) -> DataFrame:
    """Explode each interval to one row per integer ``position``, like a point-in-interval join."""
    positions = explode(sequence("start", col("end") - 1))
    exploded = intervals.where(col("start") < col("end")).withColumn(
        "position", positions
    )
    return exploded.drop("start", "end")
