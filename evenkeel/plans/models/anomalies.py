"""Anomaly scoring for the amounts and scores in miner readings.

The score has two components: the rarity of a reading's *pattern* (which fields are missing, zero,
positive or out of range), and the deviation of its *ratio features* from the subnet's typical
values. Both are expressed in standard deviations and combined as a Euclidean norm. The only
hard-coded rule is that an out-of-range value is always an anomaly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    lit,
    ln,
    percentile,
    rint,
    sqrt,
    struct,
    when,
)

from evenkeel.functions.numbers import is_positive
from evenkeel.operators.joins import join_lookup
from evenkeel.operators.shares import share_of_total
from evenkeel.plans.rewards.records import AMOUNT_FIELDS

SCORES = ("incentive", "consensus", "trust")
RATIO_FEATURES = {
    "emission_per_incentive": ("emission", "incentive"),
    "emission_per_stake": ("emission", "stake"),
    "consensus_per_incentive": ("consensus", "incentive"),
    "stake_size": ("stake", None),
}

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Standard deviation floor (natural log scale): a 25% difference has a z-score of at most 1.
_MIN_DEVIATION = 0.25
_LOG_STEP = 0.02


def miner_anomaly_scores(observations: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return one row per reading with its ``anomaly_score`` and that score's ``main_cause``."""
    id_columns = ["obs_id", "netuid", "uid", "observed_at"]
    readings = (
        observations.select(*id_columns, *AMOUNT_FIELDS)
        .distinct()
        .select(
            *id_columns,
            is_positive("incentive").eqNullSafe(True).alias("rewarded"),
            concat_ws(", ", *map(_irregularity_label, AMOUNT_FIELDS)).alias("pattern"),
            greatest(*map(_is_out_of_range, AMOUNT_FIELDS)).alias("out_of_range"),
            *(
                _log_ratio(*fields).alias(name)
                for name, fields in RATIO_FEATURES.items()
            ),
        )
    )
    patterns = share_of_total(readings.groupBy("pattern").count(), "count", [])
    peer_keys = ["netuid", "rewarded"]
    quartiles = readings.groupBy(*peer_keys).agg(*map(_quartiles, RATIO_FEATURES))

    deviations = {name: _robust_z_score(name) for name in RATIO_FEATURES}
    deviations["rare_pattern"] = sqrt(2 * ln(1 / col("share")))
    deviations["out_of_range"] = when(col("out_of_range"), float(threshold)).otherwise(
        0.0
    )
    score = sqrt(sum(col(name) ** 2 for name in deviations))
    causes = (
        struct(col(name).alias("size"), lit(name).alias("name")) for name in deviations
    )
    # Safe to broadcast: five fields with four states each give at most 1,024 patterns.
    joined = join_lookup(
        join_lookup(readings, quartiles, peer_keys), broadcast(patterns), ["pattern"]
    )
    return joined.withColumns(deviations).select(
        *id_columns,
        score.alias("anomaly_score"),
        (score >= threshold).alias("is_anomaly"),
        greatest(*causes)["name"].alias("main_cause"),
        "pattern",
    )


def _is_out_of_range(name: str) -> Column:
    return ~col(name).between(0, 1) if name in SCORES else col(name) < 0


def _irregularity_label(name: str) -> Column:
    """Label a missing, out-of-range or zero field, e.g. ``stake zero``; otherwise return null."""
    return (
        when(col(name).isNull(), f"{name} missing")
        .when(_is_out_of_range(name), f"{name} out of range")
        .when(col(name) == 0, f"{name} zero")
    )


def _log_ratio(numerator: str, denominator: str | None) -> Column:
    def safe_log(name: str) -> Column:
        return when(is_positive(name), ln(name))

    return (
        safe_log(numerator)
        if denominator is None
        else safe_log(numerator) - safe_log(denominator)
    )


def _quartiles(name: str) -> Column:
    # Quantize the log values to bound their cardinality, and with it the percentile's memory use.
    quantized = rint(col(name) / _LOG_STEP) * _LOG_STEP
    return percentile(quantized, [0.25, 0.5, 0.75]).alias(f"{name}_quartiles")


def _robust_z_score(name: str) -> Column:
    q1, median, q3 = (get(f"{name}_quartiles", i) for i in range(3))
    scale = greatest((q3 - q1) / _IQR_PER_STDDEV, lit(_MIN_DEVIATION))
    return coalesce(F.abs(col(name) - median) / scale, lit(0.0))
