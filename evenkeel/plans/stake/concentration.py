"""Stake concentration metrics.

Most metrics are computed from a histogram of validator counts. It is much smaller than the entity
history because most entities share a few small count values.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    last,
    lit,
    sequence,
    struct,
    when,
)

from evenkeel.calendars import EPOCH_CONVERTER, STAKE_CALENDAR, Calendar
from evenkeel.constants import BASE_UNITS_PER_TOKEN, BLOCKING_SHARE, GINI_EPSILON
from evenkeel.functions import measures
from evenkeel.functions.dates import utc_date, utc_midnight
from evenkeel.functions.numbers import integer_divide
from evenkeel.operators.distribution import (
    concentration,
    histogram,
    rank_counts,
    rank_holders,
)
from evenkeel.operators.joins import join_lookup
from evenkeel.operators.timeline import calendar_window, forward_fill_daily
from evenkeel.plans.stake.history import (
    holding_histogram,
    is_active,
    filter_owned_validators,
)
from evenkeel.sources.workspace import materialize


def filter_positive_holdings(history: DataFrame) -> DataFrame:
    """Return the entity history rows with a positive validator count."""
    return history.where(col("validator_count") > 0)


def ranked_holdings(history: DataFrame) -> DataFrame:
    """Build a ranked histogram of validator counts for each week."""
    return rank_counts(
        histogram(filter_positive_holdings(history), "validator_count", ["week"]),
        ["week"],
    )


def concentration_from_counts(
    counts: DataFrame, threshold: float = BLOCKING_SHARE
) -> DataFrame:
    """Compute Gini, participation and Nakamoto coefficient per ``date`` from a count histogram."""
    return (
        rank_counts(counts, ["date"])
        .groupBy("date")
        .agg(
            measures.gini().alias("gini"),
            measures.holder_count().alias("entity_count"),
            measures.total().alias("total_validators"),
            measures.nakamoto(threshold).alias(f"nakamoto_{round(100 * threshold)}"),
        )
    )


def stake_concentration(
    history: DataFrame, threshold: float = BLOCKING_SHARE, daily: bool = True
) -> DataFrame:
    """Compute weekly concentration metrics, forward-filled to a daily series by default."""
    counts = histogram(
        history.withColumn("date", utc_date("week")), "validator_count", ["date"]
    )
    weekly = concentration_from_counts(counts, threshold)
    series = forward_fill_daily(weekly) if daily else weekly
    return series.withColumn("date", utc_midnight("date"))


def stake_concentration_true_daily(
    validators: DataFrame, calendar: Calendar = STAKE_CALENDAR
) -> DataFrame:
    """Compute exact daily metrics alongside values forward-filled from the calendar's dates."""
    daily_calendar = Calendar.through(calendar.start, calendar.dates[-1], step_days=1)
    sampled = when(calendar.contains(col("date")), struct("gini", "nakamoto_33"))
    forward_filled = last(sampled, ignorenulls=True).over(calendar_window("date"))
    return concentration_from_counts(
        holding_histogram(validators, daily_calendar)
    ).withColumns(
        {
            "date": utc_midnight("date"),
            "filled_gini": forward_filled["gini"],
            "filled_nakamoto_33": forward_filled["nakamoto_33"],
        }
    )


def nakamoto_thresholds(
    history: DataFrame, percents: Sequence[int] = (33, 51)
) -> DataFrame:
    """Summarize the smallest coalition that reaches each given percentage of stake, per week."""
    percent = explode(lit(list(percents)).cast("array<bigint>"))
    threshold = col("threshold_percent") / 100
    member_count = measures.coalition_members(threshold)
    return (
        ranked_holdings(history)
        .withColumn("threshold_percent", percent)
        .groupBy("week", "threshold_percent")
        .agg(
            measures.nakamoto(threshold).alias("nakamoto"),
            F.sum(member_count * col("value")).alias("coalition_validators"),
            F.min(when(member_count > 0, col("value"))).alias("smallest_member"),
            measures.total().alias("total_validators"),
        )
    )


def entity_ranking(history: DataFrame, threshold: float = BLOCKING_SHARE) -> DataFrame:
    """Compute each entity's weekly rank, cumulative share and Nakamoto coalition membership."""
    count = col("validator_count")
    amount_ahead = col("amount_ahead")
    total = col("all_amount")
    return rank_holders(
        filter_positive_holdings(history), "validator_count", "entity_id", ["week"]
    ).select(
        "week",
        "entity_id",
        count,
        "holder_rank",
        (count / total).alias("share"),
        ((amount_ahead + count) / total).alias("cumulative_share"),
        (amount_ahead < measures.coalition_target(total, threshold)).alias(
            "in_coalition"
        ),
    )


def stake_lorenz_curve(history: DataFrame) -> DataFrame:
    """Compute the exact stake held by the bottom 0, 1, ..., 100 percent of entities each week."""
    holders_below = col("holders_below")

    def cutoff_rank(percent: Column) -> Column:
        return integer_divide(col("all_holders") * percent, 100)

    def is_cutoff_in_bin(percent: Column) -> Column:
        return greatest(cutoff_rank(percent), lit(1)).between(
            holders_below + 1, holders_below + col("holders")
        )

    percents = F.filter(
        sequence(lit(0), lit(100)).cast("array<bigint>"), is_cutoff_in_bin
    )
    entity_count = cutoff_rank(col("entity_percent"))
    validator_count = col("amount_below") + (entity_count - holders_below) * col(
        "value"
    )
    return (
        ranked_holdings(history)
        .withColumn("entity_percent", explode(percents))
        .select(
            "week",
            "entity_percent",
            entity_count.alias("entity_count"),
            validator_count.alias("validator_count"),
            (validator_count / col("all_amount")).alias("stake_share"),
        )
    )


def stake_concentration_indices(history: DataFrame) -> DataFrame:
    """Compute weekly HHI, entropy, Theil index and top-N shares to cross-check the Gini."""
    return (
        ranked_holdings(history)
        .groupBy("week")
        .agg(
            measures.holder_count().alias("entity_count"),
            measures.hhi().alias("hhi"),
            (1 / measures.hhi()).alias("effective_entities"),
            measures.entropy_bits().alias("entropy_bits"),
            measures.theil().alias("theil"),
            *(
                measures.top_share(count).alias(f"top_{count}_share")
                for count in (1, 10, 100)
            ),
        )
    )


def gini_leave_one_out(history: DataFrame) -> DataFrame:
    """Compute the weekly Gini with and without each entity.

    Excluding an entity removes only its pairwise differences from the others, so the result has a
    closed form that is evaluated once per distinct validator count.
    """
    total_holders = col("all_holders")
    total_amount = col("all_amount")
    total_gaps = F.sum(measures.gaps_below() * col("holders")).over(
        Window.partitionBy("week")
    )
    remaining_gaps = total_gaps - measures.gaps_below() - measures.gaps_above()

    def compute_gini(gaps: Column, count: Column, total: Column) -> Column:
        return measures.gini_from_gaps(gaps, count, total, lit(0), GINI_EPSILON)

    gini_by_count = ranked_holdings(history).select(
        "week",
        col("value").alias("validator_count"),
        compute_gini(total_gaps, total_holders, total_amount).alias("gini"),
        compute_gini(
            remaining_gaps, total_holders - 1, total_amount - col("value")
        ).alias("gini_without"),
    )
    entities = filter_positive_holdings(history).select(
        "week", "entity_id", "validator_count"
    )
    return join_lookup(entities, gini_by_count, ["week", "validator_count"])


def balance_weighted_concentration(
    validators: DataFrame, snapshot_date: date
) -> DataFrame:
    """Compute concentration by validator count and by balance on the balance snapshot date."""
    balance = col("effective_balance")
    staked = filter_owned_validators(validators).where(
        is_active(EPOCH_CONVERTER.epoch_on(snapshot_date)) & (balance > 0)
    )
    # Sum as decimal because totals in base units can overflow a bigint.
    tokens = F.sum(balance.cast("decimal(38, 0)")).cast("double") / BASE_UNITS_PER_TOKEN
    entity_totals = staked.groupBy("entity_id").agg(
        F.count("*").cast("double").alias("count"), tokens.alias("balance")
    )
    weighted = materialize(
        entity_totals.unpivot([], ["count", "balance"], "weighting", "holding")
    )
    return concentration(weighted, "holding", ["weighting"]).select(
        "weighting",
        col("holder_count").alias("entity_count"),
        col("total").alias("total_holding"),
        "top_share",
        "gini",
        col("nakamoto").alias("nakamoto_33"),
    )
