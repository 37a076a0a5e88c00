"""Test approximate queries against exact results computed in pandas."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from evenkeel.plans.estimates import bootstrap, queries, sketches
from tests.support.frames import DAY, frame, collect_sorted_rows, sorted_gini


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read(data_dir, table):
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def test_approx_gini_by_day_and_month(spark, data_dir):
    history = read(data_dir, "miner_history")
    rewarded = history[np.isfinite(history.incentive) & (history.incentive > 0)]
    periods = {
        "day": rewarded.date,
        "month": rewarded.date.map(lambda day: day.replace(day=1)),
    }
    assert collect_sorted_rows(queries.approx_incentive_gini(spark, data_dir)) == [
        (
            grain,
            start,
            len(values),
            pytest.approx(sorted_gini(values.to_numpy()), abs=0.003),
        )
        for grain, starts in periods.items()
        for start, values in rewarded.incentive.groupby(starts)
    ]


def test_sketch_size_does_not_grow_with_row_count(spark):
    def count_buckets(num_rows):
        incentive = (1 + col("id") / num_rows).alias("incentive")
        history_df = spark.range(num_rows).select(lit(DAY).alias("date"), incentive)
        return len(sketches.incentive_summaries(history_df).first().bands)

    assert (
        count_buckets(1_000)
        == count_buckets(300_000)
        == sketches.GINI_BANDS_PER_DOUBLING
    )


def test_approx_distinct_holders_by_day_and_trailing_week(spark, data_dir):
    observations = read(data_dir, "miner_observations")
    dates = observations.observed_at.dt.date
    expected = []
    for day, day_rows in observations.groupby(dates):
        week_rows = observations[dates.between(day - timedelta(days=6), day)]
        exact_counts = [
            rows[key].nunique()
            for rows in (day_rows, week_rows)
            for key in ("hotkey", "coldkey")
        ]
        expected.append(
            (
                day,
                len(day_rows),
                *(pytest.approx(count, rel=0.02) for count in exact_counts),
            )
        )
    assert (
        collect_sorted_rows(queries.approx_distinct_holders(spark, data_dir))
        == expected
    )


def test_stake_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    history = read(data_dir, "miner_history")
    finite_rows = history[np.isfinite(history.stake_tao_value)]
    stakes = {day: rows.stake_tao_value for day, rows in finite_rows.groupby("date")}
    estimates = collect_sorted_rows(queries.approx_stake_quantiles(spark, data_dir))
    assert len(estimates) == len(stakes) * len(sketches.STAKE_PERCENTILES)
    for day, percentile, count, estimate in estimates:
        values = stakes[day]
        rank = count * percentile / 100
        tolerance = 0.002 * count + 1
        assert count == len(values) and (values == estimate).any()
        assert (
            (values < estimate).sum() - tolerance
            <= rank
            <= (values <= estimate).sum() + tolerance
        )


def test_error_bounds_hold_when_input_exceeds_sketch_capacity(spark):
    num_rows = 600_000
    permuted_id = col("id") * 7919 % num_rows
    df = spark.range(num_rows, numPartitions=24).select(
        lit(DAY).alias("date"),
        timestamp_seconds(lit(0)).alias("observed_at"),
        permuted_id.cast("double").alias("stake_tao_value"),
        F.hex(permuted_id).alias("hotkey"),
        lit(None).cast("string").alias("coldkey"),
    )
    for _, percentile, _, estimate in collect_sorted_rows(
        sketches.approx_stake_quantiles(df)
    ):
        assert estimate / num_rows == pytest.approx(percentile / 100, abs=0.001)
    distinct_counts = collect_sorted_rows(
        sketches.approx_distinct_holders(df), "hotkeys_7d", "coldkeys"
    )
    assert distinct_counts == [(pytest.approx(num_rows, rel=0.02), 0)]


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    validators = read(data_dir, "validators")
    active = validators[
        (validators.activation_epoch <= 369562) & (validators.exit_epoch > 369562)
    ]
    counts = active.entity_id.value_counts()
    heavy_hitters = collect_sorted_rows(queries.approx_heavy_entities(spark, data_dir))
    assert set(counts[counts >= 0.01 * counts.sum()].index) <= {
        entity for entity, *_ in heavy_hitters
    }
    for entity, estimate, total in heavy_hitters:
        assert total == counts.sum() and counts[entity] >= 0.008 * total
        assert abs(estimate - counts[entity]) <= 0.002 * total


def test_heavy_hitters_with_more_entities_than_counters(spark):
    position = col("id") % 1000
    entity = when(position < 10, "heavy").when(position < 17, "light")
    validators_df = spark.range(400_000).select(
        entity.otherwise(F.hex("id")).alias("entity_id")
    )
    expected = [("heavy", pytest.approx(4000, abs=200), 400_000)]
    assert (
        collect_sorted_rows(sketches.approx_heavy_entities(validators_df)) == expected
    )


def test_bootstrap_interval_matches_row_resampling(spark):
    rng = np.random.default_rng(6)
    samples = [
        rng.lognormal(0, 1.5, 3000),
        rng.pareto(1.2, 150) + 1,
        1 + rng.random(2000) * 1e-4,
        np.concatenate([np.ones(1998), [0.99, 0.98]]),
        np.array([0.5]),
    ]
    rows = [
        (DAY + timedelta(days=i), x) for i, sample in enumerate(samples) for x in sample
    ]
    history_df = frame(
        spark, "date date, incentive double", [*rows, (DAY, None), (DAY, 0.0)]
    )
    intervals = collect_sorted_rows(bootstrap.gini_bootstrap_interval(history_df))

    for sample, (_, count, gini, *bounds) in zip(samples, intervals, strict=True):
        resampled_ginis = sorted_gini(rng.choice(sample, (2000, len(sample))))
        low, high = np.quantile(resampled_ginis, [0.025, 0.975])
        assert (count, gini) == (
            len(sample),
            pytest.approx(sorted_gini(sample), abs=1e-12),
        )
        assert bounds == pytest.approx([low, high], abs=0.2 * (high - low) + 1e-12)

    repartitioned_intervals = collect_sorted_rows(
        bootstrap.gini_bootstrap_interval(history_df.repartition(5))
    )
    assert [row[1:] for row in repartitioned_intervals] == [
        pytest.approx(row[1:], abs=1e-12) for row in intervals
    ]
