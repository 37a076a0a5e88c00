"""Sampling calendars and epoch conversion.

Both use arithmetic instead of lookup tables, so mapping a row to a sample date requires no join.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_add,
    date_sub,
    datediff,
    floor,
    lit,
    pmod,
)

from evenkeel.constants import (
    DAYS_PER_WEEK,
    GENESIS_TIME,
    SECONDS_PER_DAY,
    SECONDS_PER_EPOCH,
)
from evenkeel.functions.numbers import clamp


def _utc_midnight_epoch_seconds(day: date) -> int:
    return int(datetime.combine(day, time(), UTC).timestamp())


@dataclass(frozen=True)
class Calendar:
    """A series of ``size`` dates, every ``step_days`` from ``start``, sampled at midnight UTC."""

    start: date
    size: int
    step_days: int = DAYS_PER_WEEK

    @classmethod
    def through(
        cls, start: date, end: date, step_days: int = DAYS_PER_WEEK
    ) -> Calendar:
        """Create a calendar from ``start`` to ``end`` (inclusive)."""
        if step_days < 1:
            raise ValueError(f"step_days must be at least 1, not {step_days}")
        return cls(start, max((end - start).days // step_days + 1, 0), step_days)

    @classmethod
    def before(cls, start: date, end: date, step_days: int = DAYS_PER_WEEK) -> Calendar:
        """Create a calendar from ``start`` to ``end`` (exclusive)."""
        return cls.through(start, end - timedelta(days=1), step_days)

    @property
    def dates(self) -> list[date]:
        return [
            self.start + timedelta(days=self.step_days * index)
            for index in range(self.size)
        ]

    @property
    def stop(self) -> date:
        """The exclusive upper bound, one step after the last sample date."""
        return self.start + timedelta(days=self.step_days * self.size)

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return the calendar as a DataFrame with ``index`` (zero-based) and ``date`` columns."""
        index = col("id")
        return spark.range(self.size, numPartitions=1).select(
            index.alias("index"), self.date_at(index).alias("date")
        )

    def date_at(self, index: Column) -> Column:
        return date_add(lit(self.start), (index * self.step_days).cast("int"))

    def covers(self, day: Column) -> Column:
        """Check whether a date falls in any sampling interval, i.e. within ``[start, stop)``."""
        return (day >= lit(self.start)) & (day < lit(self.stop))

    def step_start(self, day: Column) -> Column:
        """Round a date within the calendar's range down to the nearest sample date."""
        return date_sub(day, pmod(datediff(day, lit(self.start)), self.step_days))

    def contains(self, day: Column) -> Column:
        """Check whether a date is one of the sample dates."""
        return self.covers(day) & (self.step_start(day) == day)

    def index_from(self, unix_seconds: Column) -> Column:
        """Return the index of the first sample at or after a Unix time, or ``size`` if none."""
        step_seconds = self.step_days * SECONDS_PER_DAY
        elapsed = clamp(
            unix_seconds - _utc_midnight_epoch_seconds(self.start),
            0,
            step_seconds * self.size,
        )
        return ceil(elapsed.cast("long") / step_seconds)


@dataclass(frozen=True)
class EpochConverter:
    """Converts between timestamps and the stake network's epochs."""

    genesis: int = GENESIS_TIME
    seconds_per_epoch: int = SECONDS_PER_EPOCH

    def epoch_of(self, timestamp: Column) -> Column:
        """Return the epoch containing a timestamp (negative before genesis)."""
        return floor(
            (F.unix_seconds(timestamp) - self.genesis) / self.seconds_per_epoch
        )

    def epoch_on(self, day: date) -> int:
        """Return the epoch containing midnight UTC on the given date."""
        return (
            _utc_midnight_epoch_seconds(day) - self.genesis
        ) // self.seconds_per_epoch

    def start_seconds(self, epoch: Column) -> Column:
        """Return an epoch's start time in Unix seconds.

        The result is a double because ``FAR_FUTURE_EPOCH`` overflows a bigint.
        """
        return epoch.cast("double") * self.seconds_per_epoch + self.genesis


# Default sampling periods: 26 Thursdays for rewards and 27 Saturdays for stake.
REWARD_CALENDAR_END = date(2025, 8, 13)
REWARD_CALENDAR = Calendar.before(date(2025, 2, 13), REWARD_CALENDAR_END)
STAKE_CALENDAR = Calendar.through(date(2024, 8, 24), date(2025, 2, 22))
EPOCH_CONVERTER = EpochConverter()
