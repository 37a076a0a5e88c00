"""Test concentration measures against known values and their textbook definitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from evenkeel.operators import distribution
from evenkeel.operators.shares import shift_nonnegative
from tests.support.frames import frame, pairwise_gini, collect_sorted_rows

# Each case is (values, Gini without epsilon, Gini with the default epsilon).
KNOWN_GINIS = [
    ([5], 0, 0),
    ([1, 1, 1, 1], 0, 0),
    ([0, 0, 0], None, 0),
    ([1, 2, 3, 4], 1 / 4, 0.249999990000),
    ([0.1, 0.2, 0.3, 0.4], 1 / 4, 0.249999900000),
    ([0, 0, 0, 10], 3 / 4, 0.749999970000),
    ([-1, 0, 1], 4 / 9, 0.444444400000),
]

parametrize_gini_measures = pytest.mark.parametrize(
    "measure", [distribution.gini, distribution.concentration]
)


def make_grouped_df(spark, groups):
    rows = [
        (group_id, float(value))
        for group_id, values in enumerate(groups)
        for value in values
    ]
    return frame(spark, "grp int, x double", rows)


def collect_by_group(df, column):
    return [value for _, value in collect_sorted_rows(df, "grp", column)]


@pytest.fixture(scope="module")
def awkward_groups():
    rng = np.random.default_rng(1)
    return [
        rng.pareto(1.1, 900),
        np.concatenate([np.full(800, 0.1), rng.random(40)]),
        1000 + rng.random(300) * 1e-6,
        rng.normal(0, 5, 201).round(),
        np.array([1e-300, 1e-3, 1e150]),
        np.array([7.0]),
    ]


@parametrize_gini_measures
def test_gini_matches_known_values(spark, measure):
    groups, without_epsilon, with_epsilon = zip(*KNOWN_GINIS, strict=True)
    df = make_grouped_df(spark, groups)
    assert collect_by_group(
        measure(df, "x", ["grp"], epsilon=0), "gini"
    ) == pytest.approx(without_epsilon, abs=1e-11)
    assert collect_by_group(measure(df, "x", ["grp"]), "gini") == pytest.approx(
        with_epsilon, abs=1e-11
    )


@parametrize_gini_measures
def test_epsilon_can_apply_to_shares(spark, measure):
    result_df = measure(make_grouped_df(spark, [[1, 2, 3, 4]]), "x", [], of_shares=True)
    assert result_df.first().gini == pytest.approx(0.249999900000, abs=1e-11)


@parametrize_gini_measures
def test_gini_of_groups_spanning_partitions(scattered, measure, awkward_groups):
    result_df = measure(
        make_grouped_df(scattered, awkward_groups).repartition(7), "x", ["grp"]
    )
    expected = [pairwise_gini(values, 1e-7) for values in awkward_groups]
    assert collect_by_group(result_df, "gini") == pytest.approx(expected, abs=1e-13)


@parametrize_gini_measures
def test_excludes_null_keys_and_null_or_non_finite_values(spark, measure):
    rows = [
        (1, 1.0),
        (1, 3.0),
        (1, None),
        (1, float("nan")),
        (1, float("inf")),
        (None, 2.0),
    ]
    result_df = measure(
        frame(spark, "grp int, x double", rows), "x", ["grp"], epsilon=0
    )
    assert collect_sorted_rows(result_df, "grp", "holder_count", "total", "gini") == [
        (1, 2, 4.0, 0.25)
    ]


@parametrize_gini_measures
def test_group_columns_do_not_collide_with_internal_columns(spark, measure):
    group_cols = ["source", "band", "piece", "position"]
    df = make_grouped_df(spark, [[1, 3], [2, 2]]).withColumns(
        dict.fromkeys(group_cols, col("grp") + 5)
    )
    actual = collect_sorted_rows(
        measure(df, "x", group_cols, epsilon=0), *group_cols, "gini"
    )
    assert actual == [(5, 5, 5, 5, 0.25), (6, 6, 6, 6, 0.0)]


def test_nakamoto_counts_ties_individually_with_inclusive_threshold(spark):
    groups = [
        [5],
        [33, 33, 33, 1],
        [99, 99, 99, 3],
        [1] * 10,
        [1, 2, 3, 4],
        [0, 0],
        [-1, 5],
    ]
    df = make_grouped_df(spark, groups)

    def compute_nakamoto(threshold):
        return collect_by_group(
            distribution.concentration(df, "x", ["grp"], threshold), "nakamoto"
        )

    assert compute_nakamoto(0.33) == [1, 1, 1, 4, 1, None, None]
    assert compute_nakamoto(0.51) == [1, 2, 2, 6, 2, None, None]
    assert compute_nakamoto(1.0) == [1, 4, 4, 10, 4, None, None]


@parametrize_gini_measures
def test_gini_without_epsilon_is_scale_invariant(spark, measure, awkward_groups):
    scaled = [awkward_groups[0] * scale for scale in (1.0, 1e-9, 1e18)]
    ginis = collect_by_group(
        measure(make_grouped_df(spark, scaled), "x", ["grp"], epsilon=0), "gini"
    )
    assert ginis == pytest.approx([ginis[0]] * 3, abs=1e-13)


def test_gini_from_shifted_values_and_ascending_ranks_matches_pairwise(spark):
    changes = [4, -3, 0, 4, 9, -3, 0]
    df = frame(spark, "holder int, x bigint", enumerate(changes))
    ranked_df = distribution.rank_holders(df, "x", "holder", [], largest_first=False)
    rank, x = np.transpose(
        collect_sorted_rows(shift_nonnegative(ranked_df, "x", []), "holder_rank", "x")
    )
    assert rank.tolist() == [1, 2, 3, 4, 5, 6, 7] and x[0] == 1e-7
    assert (2 * rank - 8) @ x / (7 * x.sum()) == pytest.approx(
        pairwise_gini(changes, 1e-7)
    )


def test_exact_median(scattered, awkward_groups):
    medians_df = distribution.exact_median(
        make_grouped_df(scattered, awkward_groups), "x", ["grp"]
    )
    assert collect_by_group(medians_df, "median") == [
        np.median(values) for values in awkward_groups
    ]


def test_tied_values_get_their_mean_rank(scattered, awkward_groups):
    df = make_grouped_df(scattered, awkward_groups)
    expected = df.toPandas().assign(rank=lambda pdf: pdf.groupby("grp").x.rank())
    assert collect_sorted_rows(distribution.mean_ranks(df, "x", ["grp"])) == sorted(
        set(expected.itertuples(index=False, name=None))
    )


def test_ranking_breaks_ties_between_holders_with_long_common_prefix(scattered):
    rows = [(1, f"{'0' * 30}{i * 37 % 500:03}", 1 + (i < 5)) for i in range(500)]
    df = frame(scattered, "week int, holder string, held bigint", rows)
    ranked_df = distribution.rank_holders(df, "held", "holder", ["week"])

    expected = pd.DataFrame(rows, columns=df.columns)
    expected = expected.sort_values(["held", "holder"], ascending=[False, True])
    exclusive_cumsum = expected.held.cumsum() - expected.held
    assert collect_sorted_rows(
        ranked_df, "holder_rank", "holder", "amount_ahead"
    ) == list(zip(range(1, 501), expected.holder, exclusive_cumsum, strict=True))
    assert ranked_df.where(col("all_amount") != 505).isEmpty()
