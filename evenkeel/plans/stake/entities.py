"""Entity-level analyses over time: reward estimates, holding changes and entity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lag,
    lead,
    left,
    lit,
    lower,
    posexplode,
    right,
    struct,
    when,
)

from evenkeel.calendars import STAKE_CALENDAR, Calendar
from evenkeel.constants import BLOCKING_SHARE, UNKNOWN_ENTITY
from evenkeel.functions import measures
from evenkeel.functions.dates import utc_midnight
from evenkeel.operators.components import (
    connected_components,
    build_edges_by_shared_value,
    with_component,
)
from evenkeel.operators.distribution import histogram, rank_counts
from evenkeel.operators.joins import join_lookup, join_daily_lookup
from evenkeel.operators.timeline import calendar_window
from evenkeel.plans.stake.concentration import (
    entity_ranking,
    filter_positive_holdings,
    concentration_from_counts,
)
from evenkeel.plans.stake.history import holding_histogram
from evenkeel.sources.workspace import materialize

# Minimum validator counts for size classes 1 to 5. Class 0 means no validators.
SIZE_CLASS_LOWER_BOUNDS = (1, 2, 10, 100, 1000)

# Credentials with these prefixes end in a withdrawal address of this many hex digits.
ADDRESS_PREFIXES = ("0x01", "0x02")
ADDRESS_DIGITS = 40


def entity_reward_estimate(
    history: DataFrame, reward_per_validator_week: float = 0.02
) -> DataFrame:
    """Estimate each entity's total reward, assuming a flat rate per validator per stored week."""
    entity_totals = (
        filter_positive_holdings(history)
        .groupBy("entity_id")
        .agg(
            F.count("*").alias("week_count"),
            F.sum("validator_count").alias("validator_weeks"),
        )
    )
    total_validator_weeks = (
        filter_positive_holdings(history).agg(F.sum("validator_count")).scalar()
    )
    return entity_totals.withColumns(
        {
            "estimated_reward": col("validator_weeks")
            * float(reward_per_validator_week),
            "reward_share": col("validator_weeks") / total_validator_weeks,
        }
    )


def weekly_holding_changes(history: DataFrame) -> DataFrame:
    """Return each entity's ``before`` and ``now`` counts per pair of consecutive stored weeks.

    An entity is included if it has a row in either week. A missing count defaults to 0.
    """
    week_window = calendar_window("week")
    weeks = history.select("week").distinct()
    adjacent_weeks = weeks.withColumns(
        {
            "previous_week": lag("week").over(week_window),
            "next_week": lead("week").over(week_window),
        }
    )

    def build_change(
        week_col: str, previous_week_col: str, old_count: Column, new_count: Column
    ) -> Column:
        return struct(
            col(week_col).alias("week"),
            col(previous_week_col).alias("previous_week"),
            old_count.alias("before"),
            new_count.alias("now"),
        )

    entity_window = calendar_window("week", by=["entity_id"])
    count = col("validator_count")
    zero = lit(0).cast("long")
    in_previous_week = lag("week").over(entity_window) == col("previous_week")
    is_retained = lead("week").over(entity_window).eqNullSafe(col("next_week"))
    previous_count = when(in_previous_week, lag(count).over(entity_window)).otherwise(
        zero
    )
    current_change = build_change("week", "previous_week", previous_count, count)
    exit_change = when(~is_retained, build_change("next_week", "week", count, zero))
    changes = join_daily_lookup(history, adjacent_weeks, "week").select(
        "entity_id", array(current_change, exit_change).alias("moves")
    )
    return changes.select("entity_id", inline("moves")).where(
        col("previous_week").isNotNull()
    )


def holding_change_gini(history: DataFrame) -> DataFrame:
    """Compute the Gini of week-over-week changes in validator count across entities."""
    week_keys = ["week", "previous_week"]
    change_histogram = histogram(
        weekly_holding_changes(history), col("now") - col("before"), week_keys
    )
    change = col("value")
    entity_count = col("holders")
    return (
        rank_counts(change_histogram, week_keys)
        .groupBy(*week_keys)
        .agg(
            measures.holder_count().alias("entity_count"),
            F.sum(when(change > 0, entity_count).otherwise(0)).alias("gainers"),
            F.sum(when(change < 0, entity_count).otherwise(0)).alias("losers"),
            measures.total().alias("net_change"),
            F.min(change).alias("min_change"),
            measures.gini().alias("gini"),
        )
    )


def entity_size_transitions(history: DataFrame) -> DataFrame:
    """Compute week-over-week transition counts and probabilities between entity size classes."""

    def size_class(count_col: str) -> Column:
        return sum(
            (col(count_col) >= lower_bound).cast("long")
            for lower_bound in SIZE_CLASS_LOWER_BOUNDS
        )

    transitions = (
        weekly_holding_changes(filter_positive_holdings(history))
        .groupBy(
            size_class("before").alias("from_class"),
            size_class("now").alias("to_class"),
        )
        .agg(F.count("*").alias("move_count"))
    )
    from_class_total = F.sum("move_count").over(Window.partitionBy("from_class"))
    return transitions.withColumn("probability", col("move_count") / from_class_total)


def coalition_turnover(
    history: DataFrame, threshold: float = BLOCKING_SHARE
) -> DataFrame:
    """Count the entities that stayed in, joined or left the Nakamoto coalition each week."""
    members = entity_ranking(history, threshold).where("in_coalition")
    coalitions = materialize(members.select("week", "entity_id", "validator_count"))
    was_member = col("before") > 0
    is_member = col("now") > 0
    return (
        weekly_holding_changes(coalitions)
        .groupBy("week", "previous_week")
        .agg(
            count_if(is_member).alias("members"),
            count_if(was_member & is_member).alias("stayed"),
            count_if(~was_member).alias("joined"),
            count_if(~is_member).alias("departed"),
        )
    )


def linked_entity_concentration(
    validators: DataFrame, updates: DataFrame, calendar: Calendar = STAKE_CALENDAR
) -> DataFrame:
    """Compute weekly concentration after merging credentials that share an address or validator."""
    stored = _with_identity(validators)
    update_identities = (
        _with_identity(updates).select("validator_index", "identity").distinct()
    )
    # Each validator has one stored row, so only validators with updates can link two identities.
    stored_with_updates = join_lookup(
        stored, update_identities.select("validator_index"), ["validator_index"], "semi"
    )
    validator_identities = update_identities.unionByName(
        stored_with_updates.select(*update_identities.columns)
    )
    components = connected_components(
        build_edges_by_shared_value(validator_identities, "identity", "validator_index")
    )

    resolved = with_component(stored, "identity", components, "entity_id")
    return concentration_from_counts(holding_histogram(resolved, calendar)).select(
        utc_midnight("date").alias("week"),
        col("entity_count").alias("holder_count"),
        "total_validators",
        "gini",
        "nakamoto_33",
    )


def _with_identity(validators: DataFrame) -> DataFrame:
    credential = lower("entity_id")
    has_address = left(credential, lit(len(ADDRESS_PREFIXES[0]))).isin(
        *ADDRESS_PREFIXES
    )
    identity = when(has_address, right(credential, lit(ADDRESS_DIGITS))).otherwise(
        credential
    )
    return validators.where(col("entity_id") != UNKNOWN_ENTITY).withColumn(
        "identity", identity
    )


def stake_gini_change_drivers(history: DataFrame) -> DataFrame:
    """Decompose the week-over-week Gini change into exit, growth and entry effects.

    The two intermediate steps are the Ginis of the entities present in both weeks, computed from
    their previous and current counts.
    """
    week_keys = ["week", "previous_week"]
    previous_count = col("before")
    current_count = col("now")
    is_retained = (previous_count > 0) & (current_count > 0)
    steps = posexplode(
        array(
            previous_count,
            when(is_retained, previous_count),
            when(is_retained, current_count),
            current_count,
        )
    )
    counts = weekly_holding_changes(filter_positive_holdings(history)).select(
        *week_keys, steps.alias("step", "held")
    )
    group_keys = [*week_keys, "step"]
    step_metrics = (
        rank_counts(
            histogram(counts.where(col("held") > 0), "held", group_keys), group_keys
        )
        .groupBy(*group_keys)
        .agg(measures.gini().alias("gini"), measures.holder_count().alias("entities"))
    )
    ginis, entity_counts = (
        [F.max(when(col("step") == step, col(name))) for step in range(4)]
        for name in ("gini", "entities")
    )
    retained_count = coalesce(entity_counts[1], lit(0))
    return step_metrics.groupBy(*week_keys).agg(
        retained_count.alias("continuing"),
        (entity_counts[3] - retained_count).alias("entered"),
        (entity_counts[0] - retained_count).alias("exited"),
        ginis[0].alias("previous_gini"),
        ginis[3].alias("gini"),
        (ginis[1] - ginis[0]).alias("exit_effect"),
        (ginis[2] - ginis[1]).alias("growth_effect"),
        (ginis[3] - ginis[2]).alias("entry_effect"),
    )
