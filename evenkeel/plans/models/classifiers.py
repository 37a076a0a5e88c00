"""Logistic regression models for validator classification and miner dropout prediction."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    exp,
    lit,
    ln,
    log1p,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from evenkeel.constants import DAYS_PER_WEEK, PRICES_START_DATE
from evenkeel.functions.numbers import clamp, finite_or, is_finite, is_positive
from evenkeel.operators.filters import filter_not_null
from evenkeel.operators.joins import join_lookup
from evenkeel.operators.timeline import calendar_window, value_days_later
from evenkeel.plans.rewards.feeds import SLOT_KEYS, latest_readings
from evenkeel.plans.rewards.records import AMOUNT_FIELDS, SUBNET_DAY_KEYS
from evenkeel.sources.workspace import materialize


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: str
) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Null and non-finite features are imputed as 0. If either class is missing from the training
    data, the smoothed base rate is returned for every row.
    """
    inputs = [finite_or(feature.cast("double"), 0.0) for feature in features]
    row_count, positive_count = train_df.agg(count("*"), count_if(label)).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))

    examples = train_df.select(
        array_to_vector(array(*inputs)).alias("features"),
        col(label).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4).fit(examples)
    weights = model.coefficients.toArray().tolist()
    terms = (value * weight for value, weight in zip(inputs, weights, strict=True))
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def validator_role_classifier(
    observations: DataFrame, test_modulus: int = 5
) -> DataFrame:
    """Predict the probability that each slot is a validator, fitting on the ``train`` split only."""
    label = "validator_permit"
    is_test = (
        col("netuid") % test_modulus + col("uid") % test_modulus
    ) % test_modulus == 0
    split = (
        when(col(label).isNull(), "unlabelled").when(is_test, "test").otherwise("train")
    )
    slots = materialize(
        latest_readings(observations, *AMOUNT_FIELDS, "active", label).withColumn(
            "split", split
        )
    )

    is_unrewarded = col("incentive") == 0
    features = [
        *(log1p(name) for name in ("stake", "emission")),
        *(sqrt(_clamp_score(name)) for name in ("incentive", "consensus", "trust")),
        *map(is_positive, AMOUNT_FIELDS),
        is_finite("trust"),
        is_unrewarded & is_positive("emission"),
        col("active"),
    ]
    probability = fit_logistic_regression(
        slots.where(col("split") == "train"), features, label
    )
    return slots.select(
        *SLOT_KEYS, "split", label, probability.alias("validator_probability")
    )


def miner_dropout_model(
    history: DataFrame, train_before: date = PRICES_START_DATE
) -> DataFrame:
    """Predict the probability that a miner is absent from its subnet one week later.

    The model is trained on dates before ``train_before`` and scores the remaining dates. Features
    only use data up to and including each row's date.
    """
    examples = materialize(_build_dropout_examples(history))
    relative_incentive = try_divide("incentive", "subnet_incentive")
    features = [
        is_positive("incentive"),
        col("incentive").isNull(),
        log1p(relative_incentive),
        log1p(try_divide("usual_incentive", "subnet_incentive")),
        (col("incentive") == 0) & is_positive("emission"),
        sqrt(_clamp_score("trust")),
        log1p("stake"),
        col("active"),
        ln("dates_present"),
    ]
    is_training = col("date") < lit(train_before)
    probability = fit_logistic_regression(
        examples.where(is_training), features, "dropped"
    )
    return examples.where(~is_training).select(
        *SUBNET_DAY_KEYS, "hotkey", "dropped", probability.alias("drop_probability")
    )


def _clamp_score(name: str) -> Column:
    return clamp(finite_or(name, 0.0), 0.0, 1.0)


def _build_dropout_examples(history: DataFrame) -> DataFrame:
    """Build one example per date, subnet and hotkey, for subnets sampled again a week later."""
    incentive = when(is_finite("incentive"), _clamp_score("incentive"))
    # Convert to subnet tokens so stakes are comparable before and after price data starts.
    stake = finite_or(try_divide("stake_tao_value", "alpha_price"), None)
    miners = (
        filter_not_null(history, "hotkey")
        .groupBy(*SUBNET_DAY_KEYS, "hotkey")
        .agg(
            F.max(incentive).alias("incentive"),
            F.max(stake).alias("stake"),
            F.max(finite_or("emission_daily_tao", None)).alias("emission"),
            F.max(finite_or("trust", None)).alias("trust"),
            bool_or("active").alias("active"),
        )
    )
    subnets = history.groupBy(*SUBNET_DAY_KEYS).agg(
        avg(incentive).alias("subnet_incentive")
    )

    def is_present_next_week(*keys: str) -> Column:
        return value_days_later(col("date"), DAYS_PER_WEEK, keys).isNotNull()

    miner_window = calendar_window(unix_date("date"), by=["netuid", "hotkey"])
    examples = miners.withColumns(
        {
            "dropped": ~is_present_next_week("netuid", "hotkey"),
            "dates_present": count("*").over(miner_window),
            "usual_incentive": avg("incentive").over(miner_window),
        }
    )
    resampled = subnets.withColumn("resampled", is_present_next_week("netuid")).where(
        "resampled"
    )
    return join_lookup(examples, resampled.drop("resampled"), SUBNET_DAY_KEYS)
