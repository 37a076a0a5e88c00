"""Sensitivity of valuations to the choice of a single daily price."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    lead,
    lit,
    max_by,
    struct,
    unix_micros,
)

from evenkeel.constants import FALLBACK_PRICE
from evenkeel.functions.dates import utc_midnight
from evenkeel.operators.bands import BAND, with_bands
from evenkeel.operators.filters import filter_not_null
from evenkeel.operators.timeline import asof_join
from evenkeel.plans.rewards.feeds import with_observation_date, filter_valid_ticks
from evenkeel.plans.rewards.history import with_token_values
from evenkeel.plans.rewards.records import SUBNET_DAY_KEYS

_TICK_COLUMNS = ("tick_id", "netuid", "observed_at", "price")


def observation_asof_valuation(
    observations: DataFrame, ticks: DataFrame, max_age: timedelta = timedelta(days=1)
) -> DataFrame:
    """Value each observation at its as-of price, or the fallback if none is within ``max_age``."""
    valid_observations = filter_not_null(observations, "netuid", "observed_at")
    priced = asof_join(
        valid_observations.select(
            "obs_id", "netuid", "observed_at", "stake", "emission"
        ).distinct(),
        filter_valid_ticks(ticks).select(*_TICK_COLUMNS),
        keys=["netuid"],
        time="observed_at",
        arrival="tick_id",
        max_age=max_age,
        source=valid_observations,
    )
    valued = with_token_values(
        priced.withColumn("alpha_price", coalesce("price", lit(FALLBACK_PRICE)))
    )
    return valued.drop("stake", "emission", "price")


def price_arrival_audit(ticks: DataFrame) -> DataFrame:
    """Compute the last-received, closing and time-weighted prices per date and subnet.

    Ticks are aggregated by timestamp, then by time band, then by day, so that a single task never
    has to sort a full day of a high-volume subnet.
    """
    valid_ticks = with_observation_date(
        filter_valid_ticks(ticks).select(*_TICK_COLUMNS)
    )
    distinct_ticks = valid_ticks.distinct()
    observed_micros = unix_micros("observed_at")
    latest_tick = F.max(struct("tick_id", "price"))
    ticks_by_timestamp = distinct_ticks.groupBy(*SUBNET_DAY_KEYS, "observed_at").agg(
        count("*").alias("tick_count"),
        latest_tick.alias("arrived"),
        latest_tick.alias("closing"),
        observed_micros.alias("opens"),
        observed_micros.alias("closes"),
        lit(0.0).alias("area"),
    )
    banded = with_bands(
        ticks_by_timestamp, SUBNET_DAY_KEYS, ["observed_at"], source=valid_ticks
    )
    daily_stats = _merge_tick_intervals(
        _merge_tick_intervals(banded, [*SUBNET_DAY_KEYS, BAND]), SUBNET_DAY_KEYS
    )

    day_end_micros = unix_micros(utc_midnight(date_add("date", 1)))
    area = col("area") + col("closing.price") * (day_end_micros - col("closes"))
    return daily_stats.select(
        *SUBNET_DAY_KEYS,
        "tick_count",
        col("arrived.price").alias("arrived_price"),
        col("closing.price").alias("closing_price"),
        (col("arrived.tick_id") != col("closing.tick_id")).alias("out_of_order"),
        (area / (day_end_micros - col("opens"))).alias("time_weighted_price"),
    )


def _merge_tick_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive tick intervals per key.

    ``area`` is the integral of price over time from the first tick to the last.
    """
    next_start = lead("opens").over(Window.partitionBy(*keys).orderBy("opens"))
    gap_area = col("closing.price") * coalesce(next_start - col("closes"), lit(0))
    return (
        intervals.withColumn("area", col("area") + gap_area)
        .groupBy(*keys)
        .agg(
            F.sum("tick_count").alias("tick_count"),
            F.max("arrived").alias("arrived"),
            max_by("closing", "closes").alias("closing"),
            F.min("opens").alias("opens"),
            F.max("closes").alias("closes"),
            F.sum("area").alias("area"),
        )
    )
