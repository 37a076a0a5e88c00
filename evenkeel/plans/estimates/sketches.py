"""Single-pass approximate aggregations built on mergeable sketches."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    trunc,
    when,
    xxhash64,
)

from evenkeel.constants import DAYS_PER_WEEK
from evenkeel.functions.numbers import clamp, is_finite, log_bucket, integer_divide
from evenkeel.operators.distribution import merge_range_summaries
from evenkeel.operators.unions import union_with_label
from evenkeel.plans.rewards.feeds import with_observation_date
from evenkeel.plans.rewards.history import filter_rewarded

# Values in a bucket differ by at most 1.1%. Treating them as equal lowers the Gini by under 0.003.
GINI_BANDS_PER_DOUBLING = 64
# 2 ** 15 registers give distinct counts a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15
# The relative rank error is at most 1 / QUANTILE_ACCURACY + 1 / QUANTILE_POINTS.
QUANTILE_ACCURACY = 2_500
QUANTILE_POINTS = 1_000
# Enough counters to keep the error in a frequent item's count below 0.05% of the row count.
FREQUENT_ITEM_COUNTERS = 6_000
MERGE_GROUPS = 256

STAKE_PERCENTILES = (10, 25, 50, 75, 90, 99)


def incentive_summaries(history: DataFrame) -> DataFrame:
    """Return one row per date with the count and sum of rewarded incentives in each log bucket."""
    bucket = log_bucket("incentive", GINI_BANDS_PER_DOUBLING).alias("band")
    return (
        filter_rewarded(history)
        .groupBy("date", bucket)
        .agg(count("*").alias("holders"), F.sum("incentive").alias("amount"))
        .groupBy("date")
        .agg(
            sort_array(collect_list(struct("band", "holders", "amount"))).alias("bands")
        )
    )


def gini_from_summaries(summaries: DataFrame) -> DataFrame:
    """Estimate daily and pooled monthly Gini coefficients using only the summaries."""
    period_keys = ["grain", "period_start"]
    periods = union_with_label(
        "grain",
        day=summaries.withColumn("period_start", col("date")),
        month=summaries.withColumn("period_start", trunc("date", "month")),
    )
    buckets = (
        periods.select(*period_keys, inline("bands"))
        .groupBy(*period_keys, "band")
        .agg(F.sum("holders").alias("holders"), F.sum("amount").alias("amount"))
        .withColumns({"smallest": col("amount") / col("holders"), "gaps": lit(0.0)})
    )
    estimate = clamp(col("gaps") / (col("holders") * col("amount")), 0.0, 1.0)
    return merge_range_summaries(buckets, period_keys, "band").select(
        *period_keys,
        col("holders").alias("miner_count"),
        estimate.alias("gini_estimate"),
    )


def approx_distinct_holders(observations: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct hotkey and coldkey counts with HyperLogLog."""
    keys = ("hotkey", "coldkey")
    # Keys are hashed first, since the sketch would skip an empty string.
    hashes = {key: when(col(key).isNotNull(), xxhash64(key)) for key in keys}
    partial_sketches = _group_for_sketch_merge(
        with_observation_date(observations), "date"
    ).agg(
        count("*").alias("deliveries"),
        *(hll_sketch_agg(hashes[key], DISTINCT_SKETCH_BITS).alias(key) for key in keys),
    )
    daily_sketches = partial_sketches.groupBy("date").agg(
        F.sum("deliveries").alias("deliveries"),
        *(hll_union_agg(key).alias(key) for key in keys),
    )

    is_same_day = col("age") == 0
    daily_metrics = {"deliveries": col("deliveries")}
    daily_metrics |= {f"{key}s": hll_sketch_estimate(key) for key in keys}
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(DAYS_PER_WEEK - 1)))
        )
        .groupBy(date_add("date", col("age")).alias("date"))
        .agg(
            *(
                F.max(when(is_same_day, expr)).alias(name)
                for name, expr in daily_metrics.items()
            ),
            *(
                hll_sketch_estimate(hll_union_agg(key)).alias(f"{key}s_7d")
                for key in keys
            ),
        )
        .where(col("deliveries").isNotNull())
    )


def approx_stake_quantiles(
    history: DataFrame, percentiles: tuple[int, ...] = STAKE_PERCENTILES
) -> DataFrame:
    """Estimate daily percentiles of miner stake value, with a rank error below 0.15%.

    Each merge group reduces its sketch to evenly spaced quantiles weighted by its row count. Daily
    percentiles are computed from these points, whose number does not depend on the data.
    """
    fractions = ", ".join(
        f"{i / QUANTILE_POINTS}D" for i in range(1, QUANTILE_POINTS + 1)
    )
    quantiles = percentile_approx(
        "stake_tao_value", F.expr(f"array({fractions})"), QUANTILE_ACCURACY
    )
    summaries = _group_for_sketch_merge(
        history.where(is_finite("stake_tao_value")), "date"
    ).agg(count("*").alias("weight"), quantiles.alias("points"))
    date_window = Window.partitionBy("date")
    ranked = summaries.select(
        "date", "weight", explode("points").alias("stake")
    ).withColumns(
        {
            "reached": F.sum("weight").over(date_window.orderBy("stake")),
            "all": F.sum("weight").over(date_window),
        }
    )
    return (
        ranked.withColumn(
            "stake_percentile", explode(lit([*percentiles]).cast("array<long>"))
        )
        .where(col("reached") / col("all") >= col("stake_percentile") / 100)
        .groupBy("date", "stake_percentile")
        .agg(
            integer_divide(F.max("all"), QUANTILE_POINTS).alias("value_count"),
            F.min("stake").alias("stake_estimate"),
        )
    )


def approx_heavy_entities(validators: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find entities with at least ``min_share`` of the validators, using a frequent-items sketch.

    The threshold is 90% of ``min_share``, so that sketch error causes no false negatives.
    """
    threshold = 0.9 * min_share
    max_items = int(1 / threshold) + 1
    num_counters = max(FREQUENT_ITEM_COUNTERS, 50 * max_items)
    sketch = F.expr(f"approx_top_k_accumulate(entity_id, {num_counters})")
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {num_counters})")
    top_k = F.expr(f"approx_top_k_estimate(sketch, {max_items})")
    return (
        _group_for_sketch_merge(validators)
        .agg(sketch.alias("sketch"), count("*").alias("validators"))
        # Group by a constant, because Spark fails when there are no sketches to combine.
        .groupBy(lit("all"))
        .agg(
            merged_sketch.alias("sketch"), F.sum("validators").alias("total_validators")
        )
        .select(inline(top_k).alias("entity_id", "count_estimate"), "total_validators")
        .where(col("count_estimate") >= threshold * col("total_validators"))
    )


def _group_for_sketch_merge(df: DataFrame, *keys: str) -> GroupedData:
    """Salt the grouping keys so partial sketches first merge in parallel, not in a single task."""
    return df.withColumn("merger", spark_partition_id() % MERGE_GROUPS).groupBy(
        *keys, "merger"
    )
