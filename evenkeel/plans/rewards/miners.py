"""Miner-level metrics over time: rewards, retention and turnover."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    pmod,
    row_number,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from evenkeel.constants import DAILY_BUDGET, DAYS_PER_WEEK
from evenkeel.functions.numbers import correlation, snap_to_zero
from evenkeel.operators.distribution import mean_ranks
from evenkeel.operators.filters import filter_not_null
from evenkeel.operators.joins import join_lookup
from evenkeel.operators.latest import first_per_key, desc_nulls_last_key
from evenkeel.operators.shares import allocate_budget
from evenkeel.operators.timeline import calendar_window, value_days_later
from evenkeel.plans.rewards.history import filter_rewarded
from evenkeel.plans.rewards.records import SLOT_DAY_KEYS, SUBNET_DAY_KEYS
from evenkeel.sources.workspace import materialize


def hotkey_reward_totals(history: DataFrame, budget: float = DAILY_BUDGET) -> DataFrame:
    """Compute total rewards and the longest weekly streak per hotkey.

    Each subnet allocates its own daily ``budget``.
    """
    allocated = allocate_budget(
        filter_rewarded(history), "incentive", SUBNET_DAY_KEYS, budget
    )
    hotkey_totals = (
        filter_not_null(allocated, "hotkey")
        .groupBy("hotkey")
        .agg(
            F.sum("allocation").alias("total_emission"),
            count_distinct("netuid").alias("subnet_count"),
            collect_set("date").alias("dates"),
        )
    )
    return hotkey_totals.withColumns(
        {
            "date_count": size("dates").cast("long"),
            "first_date": array_min("dates"),
            "last_date": array_max("dates"),
            "longest_streak": _longest_weekly_run(col("dates")),
        }
    ).drop("dates")


def top_miners_by_subnet(history: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top miners by incentive per date and subnet, with their share of the total."""
    rewarded = filter_not_null(filter_rewarded(history), "uid")
    slots = first_per_key(
        rewarded.select(*SLOT_DAY_KEYS, "block", "hotkey", "incentive"),
        SLOT_DAY_KEYS,
        [
            desc_nulls_last_key("block"),
            -col("incentive"),
            col("hotkey").isNull(),
            "hotkey",
        ],
    )
    totals = slots.groupBy(*SUBNET_DAY_KEYS).agg(F.sum("incentive").alias("total"))
    # Spark applies the row_number limit within each task, before the window shuffle.
    rank = row_number().over(
        Window.partitionBy(*SUBNET_DAY_KEYS).orderBy(desc("incentive"), "uid")
    )
    top_miners = slots.withColumn("miner_rank", rank).where(col("miner_rank") <= top_n)
    return join_lookup(top_miners, totals, SUBNET_DAY_KEYS).select(
        *SUBNET_DAY_KEYS,
        col("miner_rank").cast("long"),
        "uid",
        "hotkey",
        "incentive",
        (col("incentive") / col("total")).alias("share"),
    )


def slot_turnover(history: DataFrame) -> DataFrame:
    """Count the slots in each subnet that kept or changed their hotkey week over week."""
    valid_rows = filter_not_null(history, "uid", "hotkey").select(
        *SLOT_DAY_KEYS, "block", "hotkey"
    )
    holders = first_per_key(
        valid_rows, SLOT_DAY_KEYS, [desc_nulls_last_key("block"), "hotkey"]
    ).drop("block")
    previous_holders = holders.withColumn("date", date_add("date", DAYS_PER_WEEK))
    current_hotkey = col("hotkey")
    previous_hotkey = col("before")
    kept_count = col("kept")
    replaced_count = col("replaced")
    slot_counts = (
        holders.join(
            previous_holders.withColumnRenamed("hotkey", "before"),
            list(SLOT_DAY_KEYS),
            "full",
        )
        .groupBy(*SUBNET_DAY_KEYS)
        .agg(
            count_if(current_hotkey == previous_hotkey).alias("kept"),
            count_if(current_hotkey != previous_hotkey).alias("replaced"),
            count_if(previous_hotkey.isNull()).alias("appeared"),
            count_if(current_hotkey.isNull()).alias("vanished"),
        )
    )
    has_both_weeks = kept_count + replaced_count + least("appeared", "vanished") > 0
    return slot_counts.where(has_both_weeks).withColumn(
        "turnover", try_divide(replaced_count, kept_count + replaced_count)
    )


def miner_cohort_retention(history: DataFrame) -> DataFrame:
    """Compute retention of rewarded miners, with cohorts defined by first reward date."""
    rewarded = filter_not_null(filter_rewarded(history), "hotkey")
    miner_dates = rewarded.groupBy("netuid", "hotkey").agg(
        collect_set("date").alias("dates")
    )
    counts = (
        miner_dates.select(
            array_min("dates").alias("cohort_date"), explode("dates").alias("date")
        )
        .groupBy("cohort_date", "date")
        .count()
    )

    # Build one row per date listing all cohorts to date, so that zero counts are included.
    counts_by_cohort = map_from_entries(collect_list(struct("cohort_date", "count")))
    cohort_size = try_element_at("by_cohort", "date")
    new_cohort = when(
        cohort_size.isNotNull(),
        struct(col("date").alias("cohort_date"), cohort_size.alias("cohort_size")),
    )
    cohort_grid = (
        counts.groupBy("date")
        .agg(counts_by_cohort.alias("by_cohort"))
        .withColumn("cohorts", collect_list(new_cohort).over(calendar_window("date")))
        .select("date", "by_cohort", inline("cohorts"))
    )
    retained = coalesce(try_element_at("by_cohort", "cohort_date"), lit(0))
    return cohort_grid.select(
        "cohort_date",
        "date",
        datediff("date", "cohort_date").cast("long").alias("age_days"),
        "cohort_size",
        retained.alias("retained"),
        (retained / col("cohort_size")).alias("retention"),
    )


def incentive_rank_persistence(history: DataFrame) -> DataFrame:
    """Compute the week-over-week Spearman correlation of incentives per date and subnet."""
    rewarded = filter_not_null(filter_rewarded(history), "hotkey")
    scores = rewarded.groupBy(*SUBNET_DAY_KEYS, "hotkey").agg(
        F.max("incentive").alias("now")
    )
    previous_score = value_days_later(
        col("now"), -DAYS_PER_WEEK, by=["netuid", "hotkey"]
    )
    pairs = materialize(
        filter_not_null(scores.withColumn("before", previous_score), "before").drop(
            "hotkey"
        )
    )

    sides = ["now", "before"]
    unpivoted = filter_not_null(pairs, *SUBNET_DAY_KEYS).unpivot(
        list(SUBNET_DAY_KEYS), sides, "side", "value"
    )
    ranks = materialize(mean_ranks(unpivoted, "value", [*SUBNET_DAY_KEYS, "side"]))
    for side in sides:
        side_ranks = ranks.where(col("side") == side).select(
            *SUBNET_DAY_KEYS,
            col("value").alias(side),
            col("rank").alias(f"rank_{side}"),
        )
        pairs = join_lookup(pairs, side_ranks, [*SUBNET_DAY_KEYS, side])
    return pairs.groupBy(*SUBNET_DAY_KEYS).agg(
        count("*").alias("pair_count"),
        snap_to_zero(correlation("rank_now", "rank_before")).alias("rank_correlation"),
    )


def _longest_weekly_run(dates: Column) -> Column:
    """Return the length of the longest streak of dates one week apart. Dates must be distinct."""
    epoch_days = transform(dates, lambda day: unix_date(day))
    sorted_by_weekday = array_sort(
        transform(
            epoch_days, lambda day: struct(pmod(day, DAYS_PER_WEEK), day.alias("day"))
        )
    )

    def build_state(day: Column, streak: Column, longest_streak: Column) -> Column:
        return struct(
            day.alias("day"), streak.alias("run"), longest_streak.alias("best")
        )

    def update_state(acc: Column, day: Column) -> Column:
        streak = when(day - acc["day"] == DAYS_PER_WEEK, acc["run"] + 1).otherwise(1)
        return build_state(day, streak, greatest(acc["best"], streak))

    initial_state = build_state(lit(None).cast("int"), lit(0), lit(0))
    return aggregate(sorted_by_weekday["day"], initial_state, update_state)[
        "best"
    ].cast("long")
