"""Tests for the models using brute-force references, held-out data and injected patterns."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, col, greatest, least, when

from evenkeel import schemas
from evenkeel.catalog import load_sql
from evenkeel.plans.models import (
    anomalies,
    classifiers,
    entities,
    lockstep,
    queries,
    regression,
    trends,
)
from evenkeel.sources.tables import load_table
from evenkeel.sources.workspace import materialize
from tests.support.compare import run_sql
from tests.support.frames import DAY, frame, utc_timestamp, collect_sorted_rows
from tests.support.graphs import connected_components


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read(data_dir, table):
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def roc_auc(labels, scores):
    labels = np.asarray(labels, dtype=bool)
    mean_rank = pd.Series(np.asarray(scores)).rank()[labels].mean()
    return (mean_rank - (labels.sum() + 1) / 2) / (~labels).sum()


def test_regression_matches_least_squares(spark, data_dir):
    history = read(data_dir, "miner_history")
    history = history.rename(columns={"stake_tao_value": "stake"})
    is_finite = np.isfinite(history[["incentive", "consensus", "trust", "stake"]]).all(
        axis=1
    )
    valid_rows = history[is_finite & (history.incentive > 0) & (history.stake >= 0)]
    expected = []
    for netuid, rows in valid_rows.groupby("netuid"):
        if len(rows) >= 30:
            features = [
                np.ones(len(rows)),
                rows.consensus,
                rows.trust,
                np.log1p(rows.stake),
            ]
            weights, ss_res, rank, _ = np.linalg.lstsq(
                np.column_stack(features), rows.incentive
            )
            ss_tot = rows.incentive.var(ddof=0) * len(rows)
            is_unique = rank == 4 and rows.incentive.nunique() > 1
            fit = [*weights, 1 - ss_res[0] / ss_tot] if is_unique else [None] * 5
            expected.append(
                pytest.approx((netuid, len(rows), *fit), rel=1e-8, abs=1e-12)
            )
    assert expected
    assert (
        collect_sorted_rows(queries.incentive_regression(spark, data_dir)) == expected
    )


def test_regression_without_a_unique_fit_is_null(spark):
    x, y, z = np.random.default_rng(7).random((3, 40))
    constant = np.full(40, 0.1)
    subnets = [(x, y, constant, z), (x, y, 0.3 * y + 0.1, z), (constant, x, y, z)]
    rows = [
        (i, *row)
        for i, columns in enumerate(subnets)
        for row in zip(*columns, strict=True)
    ]
    schema = "netuid int, incentive double, consensus double, trust double, stake_tao_value double"
    fits = regression.incentive_regression(frame(spark, schema, rows))
    assert collect_sorted_rows(fits) == [
        (netuid, 40, *[None] * 5) for netuid in range(3)
    ]


def test_role_classifier_beats_trust_baseline_without_label_leakage(
    spark, large_sample_dir
):
    feed = load_table(spark, large_sample_dir, "miner_observations")
    label = col("validator_permit")
    flipped_label = when((col("netuid") + col("uid")) % 5 == 0, ~label).otherwise(label)
    original, perturbed = (
        classifiers.validator_role_classifier(df).orderBy("netuid", "uid").toPandas()
        for df in (feed, feed.withColumn("validator_permit", flipped_label))
    )
    assert (
        original.validator_probability - perturbed.validator_probability
    ).abs().max() < 1e-6

    latest_ids = run_sql(load_sql("stream_latest_miner_state"), large_sample_dir)[
        "obs_id"
    ].to_pylist()
    observations = read(large_sample_dir, "miner_observations").drop_duplicates(
        "obs_id"
    )
    test = original[original.split == "test"].merge(
        observations[observations.obs_id.isin(latest_ids)]
    )
    assert (
        len(original) == len(latest_ids)
        and len(test) == (original.split == "test").sum()
    )
    baseline_auc = roc_auc(test.validator_permit, test.trust.fillna(0))
    assert (
        roc_auc(test.validator_permit, test.validator_probability) > baseline_auc + 0.01
    )


def test_role_classifier_scores_every_slot_in_edge_case_data(spark, odd_dir):
    slots = queries.validator_role_classifier(spark, odd_dir).toPandas()
    assert (
        len(slots) == run_sql(load_sql("stream_latest_miner_state"), odd_dir).num_rows
    )
    assert slots.validator_probability.between(0, 1).all()
    labelled_split = np.where((slots.netuid + slots.uid) % 5 == 0, "test", "train")
    assert (
        slots.split
        == np.where(slots.validator_permit.isna(), "unlabelled", labelled_split)
    ).all()


def test_single_class_training_set_predicts_base_rate(spark):
    training = frame(spark, "x double, label boolean", [(1.0, False), (2.0, False)])
    probability = classifiers.fit_logistic_regression(training, [col("x")], "label")
    assert collect_sorted_rows(training.select(probability)) == [(0.25,), (0.25,)]


def test_dropout_model_builds_expected_examples_and_labels(spark, odd_dir):
    history = read(odd_dir, "miner_history")
    sampled = set(zip(history.date, history.netuid, strict=True))
    present = set(
        history[["date", "netuid", "hotkey"]].dropna().itertuples(index=False)
    )
    week = timedelta(days=7)
    predictions = collect_sorted_rows(queries.miner_dropout_model(spark, odd_dir))
    assert all(0 <= probability <= 1 for *_, probability in predictions)
    assert [row[:-1] for row in predictions] == sorted(
        (day, netuid, hotkey, (day + week, netuid, hotkey) not in present)
        for day, netuid, hotkey in present
        if day >= DAY and (day + week, netuid) in sampled
    )


def test_dropout_model_predicts_later_dates_without_lookahead_bias(
    spark, large_sample_dir
):
    history = load_table(spark, large_sample_dir, "miner_history")
    predictions = classifiers.miner_dropout_model(history).toPandas()
    assert roc_auc(predictions.dropped, predictions.drop_probability) >= 0.65

    truncated_history = history.where(col("date") <= DAY + timedelta(days=14))
    early_predictions = classifiers.miner_dropout_model(truncated_history).toPandas()
    joined = early_predictions.merge(predictions, on=["date", "netuid", "hotkey"])
    assert len(joined) == len(early_predictions) > 0
    np.testing.assert_allclose(
        joined.drop_probability_x, joined.drop_probability_y, atol=1e-6
    )


def test_entity_segments_are_converged_clusters_of_expected_features(spark, data_dir):
    counts = read(data_dir, "entity_history").pivot(index="entity_id", columns="week")
    endpoints = counts.fillna(0).iloc[:, [0, -1]].to_numpy()
    growth = np.log1p(endpoints[:, 1]) - np.log1p(endpoints[:, 0])
    points = np.column_stack(
        [np.log(counts.mean(axis=1)), counts.notna().mean(axis=1), growth]
    )

    result = (
        queries.entity_segments(spark, data_dir).toPandas().sort_values("entity_id")
    )
    np.testing.assert_allclose(
        result[list(entities.FEATURE_COLUMNS)], points, atol=1e-12
    )
    assert set(result.segment) == set(range(5))
    centroids = (
        result.groupby("segment")[list(entities.FEATURE_COLUMNS)].mean().to_numpy()
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), result.segment]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.99
    assert assigned_distances.sum() <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()


def test_few_distinct_points_each_get_a_segment(spark):
    week = utc_timestamp("2024-02-17")
    rows = [("a", 9, week), ("b", 1, week), ("c", 1, week)]
    segments = entities.entity_segments(frame(spark, schemas.ENTITY_HISTORY, rows))
    assert collect_sorted_rows(segments, "entity_id", "segment") == [
        ("a", 1),
        ("b", 0),
        ("c", 0),
    ]


def test_forecast_beats_forward_fill_baseline(spark, data_dir):
    series = (
        run_sql(load_sql("subnet_concentration"), data_dir)
        .to_pandas()
        .sort_values("date")
    )
    is_test = series.date >= sorted(set(series.date))[-4]
    train_stats = (
        series[~is_test].groupby("netuid").gini.agg(["size", "last"]).query("size >= 8")
    )
    expected = (
        series[is_test].merge(train_stats, on="netuid").sort_values(["date", "netuid"])
    )

    result = (
        queries.subnet_gini_forecast(spark, data_dir)
        .orderBy("date", "netuid")
        .toPandas()
    )
    assert (
        result[["date", "netuid"]].values.tolist()
        == expected[["date", "netuid"]].values.tolist()
    )
    np.testing.assert_allclose(result.actual_gini, expected.gini, atol=1e-12)
    np.testing.assert_allclose(result.carried_gini, expected["last"], atol=1e-12)
    assert result.forecast_gini.between(0, 1).all()
    mse = (
        result[["forecast_gini", "carried_gini"]]
        .sub(result.actual_gini, axis=0)
        .pow(2)
        .mean()
    )
    assert mse.forecast_gini < mse.carried_gini


def test_forecast_does_not_leak_test_data(spark, sample_dir):
    history = load_table(spark, sample_dir, "miner_history")
    forecast = trends.subnet_gini_forecast(history).orderBy("date", "netuid").toPandas()
    incentive = col("incentive")
    cubed = when(col("date") >= forecast.date.min(), incentive**3).otherwise(incentive)
    perturbed = trends.subnet_gini_forecast(history.withColumn("incentive", cubed))
    perturbed = perturbed.orderBy("date", "netuid").toPandas()
    assert perturbed.actual_gini.mean() > forecast.actual_gini.mean()
    np.testing.assert_allclose(
        perturbed.forecast_gini, forecast.forecast_gini, atol=1e-12
    )


def test_detects_hidden_operator_and_excludes_known_operator(spark):
    # Synthetic miners: 150 independent ones, and two trios that each follow one latent signal.
    rng = np.random.default_rng(8)
    levels = {f"solo{i}": rng.normal(size=22) for i in range(150)}
    for group in ("hidden", "known"):
        signal = np.cumsum(rng.choice([-1, 1], 22) * rng.uniform(1, 2, 22))
        levels |= {f"{group}{i}": signal + rng.normal(0, 0.02, 22) for i in range(3)}
    levels["hidden1"][9] = np.nan
    levels["hidden2"][15] += 8
    rows = [
        (DAY + timedelta(weeks=week), i % 3, hotkey, np.exp(level))
        for i, (hotkey, series) in enumerate(levels.items())
        for week, level in enumerate(series)
    ]
    history = frame(
        spark, "date date, netuid bigint, hotkey string, incentive double", rows
    )
    owners = [
        ("hidden0", "a"),
        ("hidden1", "b"),
        *((f"known{i}", "c") for i in range(3)),
    ]
    feed = frame(spark, "hotkey string, coldkey string", owners)

    result = lockstep.hidden_operator_detection(history, feed)
    assert collect_sorted_rows(
        result.where("likely_one_operator"), "hotkey", "known_operator"
    ) == [
        ("hidden0", "a"),
        ("hidden1", "b"),
        ("hidden2", None),
    ]


def test_detects_groups_of_any_size_among_independent_miners(spark):
    # Synthetic miners over nine weeks. Each case has its own subnet and date range.
    rng, case_dfs = np.random.default_rng(9), []
    cases = [
        (size, num_independent)
        for size in (6, 30, 300)
        for num_independent in (0, 30, 10_000)
    ]
    for case, (size, num_independent) in enumerate(cases):
        injected = np.tile(rng.normal(size=9), (size, 1))
        levels = np.vstack([injected, rng.normal(size=(num_independent, 9))])
        hotkeys = [
            f"{'planted' if i < size else 'solo'}{case}-{i}" for i in range(len(levels))
        ]
        dates = [DAY + timedelta(weeks=case + week) for week in range(9)] * len(levels)
        columns = {"date": dates, "netuid": case, "hotkey": np.repeat(hotkeys, 9)}
        case_dfs.append(pd.DataFrame({**columns, "incentive": np.exp(levels).ravel()}))
    history = materialize(
        spark.createDataFrame(pa.table(pd.concat(case_dfs, ignore_index=True)))
    )
    feed = frame(spark, "hotkey string, coldkey string", [])

    result = lockstep.hidden_operator_detection(history, feed).toPandas()
    injected, num_independent = (
        result[result.hotkey.str.startswith(prefix)] for prefix in ("planted", "solo")
    )
    group_sizes = (
        injected[injected.likely_one_operator].groupby(["netuid", "group_id"]).size()
    )
    assert group_sizes.tolist() == [size for size, _ in cases]
    assert len(num_independent) < 0.01 * 30_000
    assert num_independent.likely_one_operator.sum() <= 2


def test_noisy_group_detection_matches_brute_force(spark, monkeypatch):
    # Synthetic miners over twelve weeks. All oscillate, and 100 trios each share a noisy signal.
    monkeypatch.setattr(lockstep, "_BLOCK_VIEWS", 700, raising=False)
    rng = np.random.default_rng(10)
    num_miners = 2000
    num_weeks = 12
    levels = rng.normal(size=(num_miners, num_weeks))
    levels += np.outer((-1) ** np.arange(num_miners), (-1) ** np.arange(num_weeks))
    levels[:300] = np.tile(levels[:100], (3, 1)) + rng.normal(0, 0.3, (300, num_weeks))
    hotkeys = [f"m{i:04}" for i in range(num_miners)]

    deltas = np.diff(levels)
    residuals = deltas - deltas.sum(axis=0) / (num_miners + 1)
    min_p_values = np.ones((num_miners, num_miners))
    for left_out in range(-1, num_weeks):
        view = residuals[
            :, [i for i in range(num_weeks - 1) if left_out not in (i, i + 1)]
        ]
        squared_norms = (view**2).sum(axis=1)
        distance = np.abs(
            1 - 2 * view @ view.T / np.add.outer(squared_norms, squared_norms)
        )
        min_p_values = np.minimum(
            min_p_values, (2 * distance) ** ((view.shape[1] - 1) / 2)
        )
    np.fill_diagonal(min_p_values, 1)
    links = np.argwhere(min_p_values <= 1e-6)
    groups = connected_components(np.unique(links), links)
    assert len(groups) > 150

    dates = [DAY + timedelta(weeks=week) for week in range(num_weeks)] * num_miners
    columns = {"date": dates, "netuid": 1, "hotkey": np.repeat(hotkeys, num_weeks)}
    table = pa.table(pd.DataFrame({**columns, "incentive": np.exp(levels).ravel()}))
    history = materialize(spark.createDataFrame(table))
    feed = frame(spark, "hotkey string, coldkey string", [])
    result = (
        lockstep.hidden_operator_detection(history, feed)
        .toPandas()
        .sort_values("hotkey")
    )
    assert result.hotkey.tolist() == [hotkeys[i] for i in groups]
    assert result.group_id.tolist() == [f"1/{hotkeys[i]}" for i in groups.values()]
    num_comparisons = num_miners * (num_weeks + 1) * num_miners / 2
    adjusted_p_values = 1 - np.exp(
        -num_comparisons * min_p_values.min(axis=1)[list(groups)]
    )
    np.testing.assert_allclose(result.chance, adjusted_p_values, atol=1e-9)


def test_tiling_prunes_comparisons_without_missing_links(scattered, monkeypatch):
    # Synthetic views of five deltas. The first 1,000 have a neighbour near the link threshold.
    monkeypatch.setattr(lockstep, "_BLOCK_VIEWS", 20)
    rng, num_views = np.random.default_rng(11), 4000
    deltas = rng.normal(size=(num_views, 5))
    deltas[1000:2000] = deltas[:1000] + rng.normal(0, 0.03, (1000, 5))
    squared_norms = (deltas**2).sum(axis=1)
    distance = 1 - 2 * deltas @ deltas.T / np.add.outer(squared_norms, squared_norms)
    links = np.argwhere(np.triu((2 * distance) ** 2 <= lockstep.MAX_COINCIDENCE, 1))
    assert 300 < len(links) < 900

    rows = [(miner, 0, vector) for miner, vector in enumerate(deltas.tolist())]
    views = frame(scattered, "miner int, dates bigint, sizes array<double>", rows)
    tiles_by_miner = [set() for _ in rows]
    for miner, *tile in collect_sorted_rows(
        lockstep._build_tiles(views), "miner", "low", "high"
    ):
        tiles_by_miner[miner].add(tuple(tile))
    assert all(tiles_by_miner[a] & tiles_by_miner[b] for a, b in links)
    assert len(set.union(*tiles_by_miner)) < 0.1 * (num_views / 20) ** 2 / 2


def test_tiling_skips_singletons_and_links_survive_small_arrow_batches(spark):
    # Synthetic views: one for each of 1,000 date sets; 100 also get an exact and a near duplicate.
    deltas = np.random.default_rng(12).normal(size=(1000, 7))
    vectors = [view[: 5 + dates % 3] for dates, view in enumerate(deltas)]
    rows = [(f"a{dates}", dates, view.tolist()) for dates, view in enumerate(vectors)]
    for prefix, factor in (("b", 1), ("c", 1.001)):
        rows += [
            (f"{prefix}{dates}", dates, (vectors[dates] * factor).tolist())
            for dates in range(100)
        ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    views = frame(session, "miner string, dates bigint, sizes array<double>", rows)

    assert lockstep._build_tiles(views).count() == 300
    links = (
        lockstep._links(views)
        .select(least("a", "b"), greatest("a", "b"))
        .toDF("a", "b")
    )
    assert collect_sorted_rows(links) == sorted(
        (f"a{n}", f"{prefix}{n}") for n in range(100) for prefix in "bc"
    )


def test_lockstep_groups_are_consistent(spark, data_dir):
    result = queries.hidden_operator_detection(spark, data_dir).toPandas()
    assert not result.duplicated(["netuid", "hotkey"]).any()
    for _, group in result.groupby("group_id"):
        assert (group.group_miners == len(group)).all()
        assert group.group_operators.between(2, len(group)).all()
        assert group.cohesion.between(-1, 1 + 1e-12).all()
        assert group.first_date.nunique() == group.last_date.nunique() == 1


def test_injected_errors_get_highest_anomaly_scores(spark, sample_dir):
    # Synthetic source errors, each injected into about 1 in 200 complete observations.
    is_complete = least(
        *((col(name) > 0).eqNullSafe(True) for name in anomalies.SCORES)
    )
    bucket = when(is_complete & (col("stake") > 0), col("obs_id") % 200)
    errors = {
        "emission": when(bucket == 0, col("emission") * 1000).when(bucket == 3, 0),
        "consensus": when(bucket == 1, col("consensus") / 100),
        "stake": when(bucket == 2, -col("stake")),
    }
    feed = load_table(spark, sample_dir, "miner_observations")
    corrupted_ids = {
        row.obs_id for row in feed.where(bucket <= 3).select("obs_id").collect()
    }
    corrupted = feed.withColumns(
        {name: coalesce(value, name) for name, value in errors.items()}
    )

    scores = anomalies.miner_anomaly_scores(corrupted).toPandas()
    is_corrupted = scores.obs_id.isin(corrupted_ids)
    assert roc_auc(is_corrupted, scores.anomaly_score) > 0.95
    assert scores[~is_corrupted].is_anomaly.mean() < 0.03
    causes = (
        scores[is_corrupted].groupby(scores.obs_id % 200).main_cause.agg(pd.Series.mode)
    )
    assert causes.tolist() == [
        "emission_per_incentive",
        "consensus_per_incentive",
        "out_of_range",
        "rare_pattern",
    ]


def test_every_edge_case_observation_gets_one_finite_anomaly_score(spark, odd_dir):
    scores = queries.miner_anomaly_scores(spark, odd_dir).toPandas()
    assert sorted(scores.obs_id) == sorted(
        set(read(odd_dir, "miner_observations").obs_id)
    )
    assert np.isfinite(scores.anomaly_score).all()
