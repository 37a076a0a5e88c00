"""Per-subnet ordinary least squares regression in a single pass.

One aggregation computes each subnet's means and covariances. The 3x3 normal equations are then
solved with Cramer's rule in column expressions, so a subnet's rows are never collected in one task.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    least,
    log1p,
    try_divide,
    when,
)

from evenkeel.functions.numbers import ZERO_TOLERANCE, is_finite, varies
from evenkeel.plans.rewards.history import filter_rewarded

FEATURE_COLUMNS = ("consensus", "trust", "stake")
TARGET_COLUMN = "incentive"


def incentive_regression(history: DataFrame, min_rows: int = 30) -> DataFrame:
    """Regress incentive on consensus, trust and log stake. Estimates are null if not unique."""
    stake = col("stake_tao_value")
    is_valid = (
        is_finite("consensus") & is_finite("trust") & is_finite(stake) & (stake >= 0)
    )
    valid_rows = (
        filter_rewarded(history).where(is_valid).withColumn("stake", log1p(stake))
    )

    variables = sorted([*FEATURE_COLUMNS, TARGET_COLUMN])
    pairs = combinations_with_replacement(variables, 2)
    moments = valid_rows.groupBy("netuid").agg(
        count("*").alias("row_count"),
        least(*map(varies, variables)).alias("all_vary"),
        *(avg(name).alias(f"mean_{name}") for name in variables),
        *(covar_pop(x, y).alias(f"{x}_{y}") for x, y in pairs),
    )

    determinant = _determinant(FEATURE_COLUMNS)
    x, y, z = (_covariance(name, name) for name in FEATURE_COLUMNS)
    has_unique_solution = col("all_vary") & (determinant > x * y * z * ZERO_TOLERANCE)
    weights = {
        f"{name}_weight": _determinant(
            [TARGET_COLUMN if other == name else other for other in FEATURE_COLUMNS]
        )
        / when(has_unique_solution, determinant)
        for name in FEATURE_COLUMNS
    }
    mean_fit = sum(
        col(f"{name}_weight") * col(f"mean_{name}") for name in FEATURE_COLUMNS
    )
    explained_variance = sum(
        col(f"{name}_weight") * _covariance(name, TARGET_COLUMN)
        for name in FEATURE_COLUMNS
    )
    return (
        moments.where(col("row_count") >= min_rows)
        .withColumns(weights)
        .select(
            "netuid",
            "row_count",
            (col(f"mean_{TARGET_COLUMN}") - mean_fit).alias("intercept"),
            *weights,
            try_divide(
                explained_variance, _covariance(TARGET_COLUMN, TARGET_COLUMN)
            ).alias("r_squared"),
        )
    )


def _covariance(*pair: str) -> Column:
    return col("_".join(sorted(pair)))


def _determinant(columns: Sequence[str]) -> Column:
    """Return the determinant of the 3x3 covariance matrix between the features and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance(row, column) for column in columns] for row in FEATURE_COLUMNS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
