"""A bootstrap confidence interval for each date's reward Gini.

Replicating every row hundreds of times would be too expensive. Instead, each date's sorted
incentives are grouped into narrow bins, and each resample is a multinomial draw of row counts per
bin. The cost of resampling is therefore independent of the number of rows.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from evenkeel.functions import measures
from evenkeel.functions.numbers import log_bucket, integer_divide
from evenkeel.operators.distribution import rank_amounts
from evenkeel.plans.rewards.history import filter_rewarded

# A bin holds either one distinct value, or at most 1/256 of the rows with values within 9% of each
# other. The row limit preserves resolution in narrow distributions, the value limit in long tails.
RANK_BINS = 256
BINS_PER_DOUBLING = 8

_RESULT_SCHEMA = (
    "date date, miner_count bigint, gini double, gini_low double, gini_high double"
)


def gini_bootstrap_interval(
    history: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 500,
    seed: int = 42,
) -> DataFrame:
    """Compute each date's exact Gini, without epsilon, and its percentile bootstrap interval."""
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    # Nested functions are pickled by value, so executors do not need this package installed.
    def compute_binned_gini(counts: np.ndarray, bin_means: np.ndarray) -> np.ndarray:
        count_below = np.cumsum(counts, axis=-1)[..., :-1]
        sample_size = counts.sum(axis=-1, keepdims=True)
        abs_diff_sum = (
            count_below * (sample_size - count_below) * np.diff(bin_means)
        ).sum(axis=-1)
        return abs_diff_sum / (sample_size * counts * bin_means).sum(axis=-1)

    def compute_interval(bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values("smallest")
        day = bins["date"].iloc[0]
        counts = bins["holders"].to_numpy(dtype=float)
        bin_means = bins["amount"].to_numpy() / counts
        sample_size = int(bins["holders"].sum())
        exact_gini = max(bins["gaps"].sum() / (sample_size * bins["amount"].sum()), 0.0)

        rng = np.random.default_rng([seed, day.toordinal()])
        resamples = rng.multinomial(
            sample_size, counts / sample_size, num_resamples
        ).astype(float)
        binning_error = exact_gini - compute_binned_gini(counts, bin_means)
        low, high = np.clip(
            np.quantile(compute_binned_gini(resamples, bin_means), quantiles)
            + binning_error,
            0,
            1,
        )
        return pd.DataFrame([(day, sample_size, exact_gini, low, high)])

    return (
        _bin_incentives(filter_rewarded(history))
        .groupBy("date")
        .applyInPandas(compute_interval, _RESULT_SCHEMA)
    )


def _bin_incentives(rewarded_df: DataFrame) -> DataFrame:
    count_below = col("holders_below")
    holders = col("holders")
    bin_key = struct(
        integer_divide(count_below * RANK_BINS, col("all_holders")).alias("first_rank"),
        integer_divide(
            (count_below + holders - 1) * RANK_BINS, col("all_holders")
        ).alias("last_rank"),
        log_bucket("value", BINS_PER_DOUBLING).alias("magnitude"),
    )
    return (
        rank_amounts(rewarded_df, "incentive", ["date"])
        .groupBy("date", bin_key.alias("bin"))
        .agg(
            F.min("value").alias("smallest"),
            F.sum(holders).alias("holders"),
            F.sum(col("value") * holders).alias("amount"),
            F.sum(measures.gaps_below() * holders).alias("gaps"),
        )
        .drop("bin")
    )
