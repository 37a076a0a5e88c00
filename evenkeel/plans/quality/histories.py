"""Summaries, column profiles and samples of the stored histories."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, try_divide, when

from evenkeel.calendars import EPOCH_CONVERTER
from evenkeel.constants import FALLBACK_PRICE
from evenkeel.functions.dates import format_iso_date, utc_date, utc_midnight
from evenkeel.functions.numbers import finite_or
from evenkeel.operators.inspection import (
    profile_columns,
    first_rows,
    last_rows,
    sample_rows,
    slice_period,
    summarize_table,
)
from evenkeel.operators.unions import union_with_label

MINER_MEASURES = (
    "stake_tao_value",
    "emission_daily_tao",
    "incentive",
    "consensus",
    "trust",
    "alpha_price",
)
ENTITY_ORDER = ("week", "entity_id")


def history_summary(miner_history: DataFrame, entity_history: DataFrame) -> DataFrame:
    """Summarize the rows, holders, dates and missing weeks of both histories."""
    return union_with_label(
        "table_name",
        miner_history=summarize_table(miner_history, "hotkey", "date"),
        entity_history=summarize_table(entity_history, "entity_id", utc_date("week")),
    )


def history_column_profile(
    miner_history: DataFrame, entity_history: DataFrame
) -> DataFrame:
    """Profile the range and missing values of every measure column in both histories."""
    return union_with_label(
        "table_name",
        miner_history=profile_columns(miner_history, MINER_MEASURES),
        entity_history=profile_columns(entity_history, ["validator_count"]),
    )


def fallback_price_exposure(miner_history: DataFrame) -> DataFrame:
    """Measure, per date, how much of the history is valued at the fallback price.

    The fallback is far above most real prices, so a few unpriced subnets can dominate daily totals.
    """
    uses_fallback = col("alpha_price") == FALLBACK_PRICE

    def fallback_share(col_name: str) -> Column:
        amount = finite_or(col_name, 0.0)
        return try_divide(
            F.sum(when(uses_fallback, amount).otherwise(0.0)), F.sum(amount)
        )

    return miner_history.groupBy("date").agg(
        F.count("*").alias("row_count"),
        count_if(uses_fallback).alias("fallback_rows"),
        count_distinct(when(uses_fallback, col("netuid"))).alias("fallback_subnets"),
        fallback_share("stake_tao_value").alias("stake_share"),
        fallback_share("emission_daily_tao").alias("emission_share"),
    )


def history_head_tail(
    entity_history: DataFrame, head: int = 5, tail: int = 20
) -> DataFrame:
    """Return the first and last rows ordered by week and entity, with their positions."""
    head_tail = union_with_label(
        "side",
        head=first_rows(entity_history, ENTITY_ORDER, head),
        tail=last_rows(entity_history, ENTITY_ORDER, tail),
    )
    return head_tail.select("side", "row_position", *ENTITY_ORDER, "validator_count")


def history_random_sample(
    entity_history: DataFrame, count: int = 20, seed: int = 42
) -> DataFrame:
    """Sample rows for spot checks. Deterministic for a given seed, regardless of storage layout."""
    rows = entity_history.select(*ENTITY_ORDER, "validator_count")
    return sample_rows(
        rows,
        ["entity_id", format_iso_date(utc_date("week"))],
        ENTITY_ORDER,
        count,
        seed,
    )


def entity_week_slice(entity_history: DataFrame, week: date | None = None) -> DataFrame:
    """Return the holdings for one week, defaulting to the latest."""
    week_timestamp = None if week is None else utc_midnight(lit(week))
    return slice_period(entity_history, "week", week_timestamp).select(
        "entity_id",
        "validator_count",
        format_iso_date(utc_date("week")).alias("week_label"),
        EPOCH_CONVERTER.epoch_of(col("week")).alias("epoch"),
    )
