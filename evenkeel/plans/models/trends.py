"""Time series models of each subnet's Gini. Series length is bounded by the date range."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
)

from evenkeel.functions.numbers import ZERO_TOLERANCE, snap_to_zero
from evenkeel.operators.running import sum_before, sum_overall, with_running_in_one_task
from evenkeel.plans.rewards.subnets import subnet_gini
from evenkeel.sources.workspace import materialize

SMOOTHING_RATES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.65, 0.8)


def subnet_gini_change_point(
    history: DataFrame, min_segment_length: int = 3
) -> DataFrame:
    """Find the date that best splits each subnet's Gini series into two constant-mean segments."""
    gini = col("gini")
    series = with_running_in_one_task(
        subnet_gini(history),
        ["netuid"],
        ["date"],
        dates_before=sum_before(lit(1)),
        date_count=sum_overall(lit(1)),
        sum_before=sum_before(gini),
        sum_all=sum_overall(gini),
    )
    count_before = col("dates_before")
    count_after = col("date_count") - count_before
    mean_before = try_divide("sum_before", count_before)
    mean_after = snap_to_zero(
        try_divide(col("sum_all") - col("sum_before"), count_after)
    )
    # Reduction in the sum of squared errors from splitting at this date.
    gain = (
        count_before * count_after / col("date_count") * (mean_before - mean_after) ** 2
    )
    split = struct(
        "date_count",
        col("date").alias("change_date"),
        mean_before.alias("gini_before"),
        mean_after.alias("gini_after"),
    )
    return (
        series.where(least(count_before, count_after) >= min_segment_length)
        .withColumn("best_gain", F.max(gain).over(Window.partitionBy("netuid")))
        .where(gain >= col("best_gain") - ZERO_TOLERANCE)
        .groupBy("netuid")
        .agg(F.min(split).alias("split"))
        .select("netuid", "split.*")
    )


def subnet_gini_forecast(
    history: DataFrame, horizon: int = 4, min_periods: int = 8
) -> DataFrame:
    """Forecast the last ``horizon`` dates from the earlier ones using exponential smoothing.

    All subnets share the smoothing rate that minimizes squared error on the training dates.
    """
    series = materialize(subnet_gini(history))
    test_dates = series.select("date").distinct().orderBy(desc("date")).limit(horizon)
    is_test = col("date") >= test_dates.agg(F.min("date")).scalar()

    train_values = sort_array(collect_list(struct("date", "gini")))["gini"]
    fits = (
        series.where(~is_test)
        .groupBy("netuid")
        .agg(train_values.alias("past"))
        .where(size("past") >= min_periods)
        .withColumn("rate", explode(lit(list(SMOOTHING_RATES))))
        .withColumn(
            "fit", _apply_exponential_smoothing(col("past"), col("rate"), horizon)
        )
    )
    errors = fits.groupBy("rate").agg(F.sum("fit.error").alias("error"))
    best_rate = errors.agg(F.min(struct("error", "rate"))["rate"]).scalar()
    forecasts = fits.where(col("rate") == best_rate).select(
        "netuid",
        element_at("past", -1).alias("carried_gini"),
        col("fit.level").alias("forecast_gini"),
    )
    actual = series.where(is_test).select(
        "date", "netuid", col("gini").alias("actual_gini")
    )
    return actual.join(forecasts, "netuid").select(
        *actual.columns, "carried_gini", "forecast_gini"
    )


def _apply_exponential_smoothing(values: Column, rate: Column, horizon: int) -> Column:
    """Return the final smoothed ``level`` and the total squared in-sample forecast ``error``."""

    def update_state(state: Column, index: Column) -> Column:
        level = state["level"]
        actuals = F.slice(values, index + 1, horizon)
        squared_error = aggregate(
            actuals, lit(0.0), lambda acc, x: acc + (x - level) ** 2
        )
        # Start with a running mean to avoid overweighting the first value.
        weight = greatest(rate, 1 / (index + 1))
        return struct(
            (level + weight * (get(values, index) - level)).alias("level"),
            (state["error"] + squared_error).alias("error"),
        )

    initial_state = struct(get(values, 0).alias("level"), lit(0.0).alias("error"))
    return aggregate(sequence(lit(0), size(values) - 1), initial_state, update_state)
