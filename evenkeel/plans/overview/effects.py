"""Estimate an event's effect on reward concentration using difference-in-differences.

The event, such as the start of subnet prices, affects every subnet at once, so no subnet can serve
as a counterfactual. The stake network is unaffected and is used as the control.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, bool_or, col, count, lit, sqrt, stddev_samp, when

from evenkeel.calendars import Calendar
from evenkeel.constants import PRICES_START_DATE
from evenkeel.operators.filters import filter_not_null
from evenkeel.operators.joins import join_daily_lookup
from evenkeel.plans.rewards.subnets import subnet_gini
from evenkeel.plans.stake.concentration import concentration_from_counts
from evenkeel.plans.stake.history import holding_histogram
from evenkeel.sources.workspace import materialize


def event_study(
    miner_history: DataFrame, validators: DataFrame, event: date = PRICES_START_DATE
) -> DataFrame:
    """Compute each date's change in subnet Gini from the pre-event baseline, net of the control.

    A subnet is included if it has a Gini both before and on or after ``event``, on dates that also
    have a control value. Its ``reward_change`` and ``stake_change`` are relative to the means over
    its own pre-event dates, so subnets that start late or have gaps remain comparable.
    ``effect`` is the mean difference of the two; ``standard_error`` is null for a single subnet.
    Pre-event dates are also reported: effects far from zero there suggest non-parallel trends.
    """
    ginis = materialize(subnet_gini(miner_history).select("date", "netuid", "gini"))
    panel = join_daily_lookup(
        ginis, _build_control_series(validators, ginis, event), "date"
    )

    # A subnet has at most one row per date, so the calendar bounds the window partition size.
    subnet_window = Window.partitionBy("netuid")
    is_pre = col("date") < lit(event)

    def change_from_baseline(metric: str) -> Column:
        return col(metric) - avg(when(is_pre, col(metric))).over(subnet_window)

    changes = panel.select(
        "date",
        change_from_baseline("gini").alias("reward"),
        change_from_baseline("control").alias("stake"),
        bool_or(~is_pre).over(subnet_window).alias("has_post"),
    )
    effect = col("reward") - col("stake")
    return (
        filter_not_null(changes.where("has_post"), "reward")
        .groupBy("date", when(is_pre, "pre").otherwise("post").alias("period"))
        .agg(
            count("*").alias("subnet_count"),
            avg("reward").alias("reward_change"),
            avg("stake").alias("stake_change"),
            avg(effect).alias("effect"),
            (stddev_samp(effect) / sqrt(count("*"))).alias("standard_error"),
        )
    )


def _build_control_series(
    validators: DataFrame, ginis: DataFrame, event: date
) -> DataFrame:
    """Compute the stake Gini on the coarsest calendar that covers every date in ``ginis``."""
    dates = sorted(
        row.date
        for row in filter_not_null(ginis, "date").select("date").distinct().collect()
    )
    start, end = (dates[0], dates[-1]) if dates else (event, event)
    step_days = math.gcd(*((day - start).days for day in dates)) or 1
    calendar = Calendar.through(start, end, step_days)
    stake_metrics = concentration_from_counts(holding_histogram(validators, calendar))
    return stake_metrics.select("date", col("gini").alias("control"))
