"""Tests for the general-purpose operators against brute-force references."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from evenkeel.calendars import Calendar
from evenkeel.operators import inspection, intervals, timeline
from evenkeel.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from evenkeel.operators.joins import join_lookup
from evenkeel.operators.latest import latest_by_arrival, latest_by_version
from evenkeel.operators.overlap import find_similar_sets
from evenkeel.operators.running import (
    max_before,
    next_value,
    sum_before,
    sum_overall,
    with_running,
    with_running_in_one_task,
)
from evenkeel.operators.shares import allocate_budget
from evenkeel.operators.unions import union_with_label
from tests.support.frames import DAY, frame, utc_timestamp, collect_sorted_rows


def test_running_columns_match_with_and_without_range_partitioning(scattered):
    rng = random.Random(2)
    rows, expected = [], []
    for group, size in [(None, 70), *enumerate([1, 3, 200, 2, 19, 20, 21, 1, 5, 90])]:
        positions = sorted(rng.sample(range(300), size))
        amounts = {pos: rng.choice([None, -3, 1, 8, pos]) for pos in positions}
        non_null = {
            pos: amount for pos, amount in amounts.items() if amount is not None
        }
        total = sum(non_null.values()) if non_null else None
        for pos, next_pos in pairwise([*positions, None]):
            preceding = [
                amount for other_pos, amount in non_null.items() if other_pos < pos
            ]
            rows.append((group, pos, amounts[pos]))
            expected.append(
                (
                    group,
                    pos,
                    sum(preceding),
                    total,
                    max(preceding, default=None),
                    next_pos,
                )
            )

    df = frame(scattered, "grp int, at int, amount bigint", rows)
    amount = col("amount")
    columns = {
        "before": sum_before(amount),
        "overall": sum_overall(amount),
        "peak": max_before(amount),
        "following": next_value(col("at")),
    }
    for operator in (with_running, with_running_in_one_task):
        assert (
            collect_sorted_rows(
                operator(df, ["grp"], ["at"], **columns), "grp", "at", *columns
            )
            == expected
        )


def test_deduplication_keeps_entire_latest_row(spark):
    rows = [
        (1, 5, 2, "tied but later"),
        (1, 5, 1, None),
        (1, 4, 0, "older"),
        (2, None, 3, "no version"),
        (2, -(2**63), 4, "lowest version"),
        (None, None, 6, "second"),
        (None, None, 5, "first"),
    ]
    df = frame(spark, "key int, version bigint, arrival bigint, note string", rows)
    assert collect_sorted_rows(
        latest_by_version(df, ["key"], "version", ["arrival"]), "key", "note"
    ) == [
        (None, "first"),
        (1, None),
        (2, "lowest version"),
    ]
    assert collect_sorted_rows(
        latest_by_arrival(df, ["key"], ["arrival"]), "arrival"
    ) == [(2,), (4,), (6,)]


def test_join_lookup_is_null_safe(spark):
    df = frame(spark, "key int", [(None,), (0,), (1,)])
    lookup = frame(spark, "key int, name string", [(None, "none"), (1, "one")])
    assert collect_sorted_rows(join_lookup(df, lookup, ["key"], "left")) == [
        (None, "none"),
        (0, None),
        (1, "one"),
    ]


def test_budget_is_allocated_per_group_or_globally(spark):
    df = frame(spark, "grp int, x double", [(1, 1.0), (1, 3.0), (2, 4.0), (3, 0.0)])
    per_group = collect_sorted_rows(
        allocate_budget(df, "x", ["grp"], 100), "x", "allocation"
    )
    assert per_group == [(0, None), (1, 25), (3, 75), (4, 100)]
    overall = collect_sorted_rows(allocate_budget(df, "x", [], 80), "x", "allocation")
    assert overall == [(0, 0), (1, 10), (3, 30), (4, 40)]


def test_union_with_label_keeps_duplicates(spark):
    df = frame(spark, "x int", [(1,), (1,)])
    assert collect_sorted_rows(union_with_label("part", a=df, b=df)) == [
        ("a", 1),
        ("a", 1),
        ("b", 1),
        ("b", 1),
    ]


@pytest.mark.parametrize("on_calendar", [True, False])
def test_constant_level_intervals_count_overlaps_and_are_maximal(
    scattered, on_calendar
):
    rng = random.Random(3)
    rows = [
        (rng.choice("aab"), rng.randrange(40), rng.randrange(40)) for _ in range(120)
    ]
    df = frame(scattered, "key string, start bigint, end bigint", rows)
    level_intervals = intervals.constant_level_intervals(df, ["key"], on_calendar)

    expected = defaultdict(int)
    for key, start, end in rows:
        for position in range(start, end):
            expected[key, position] += 1
    actual = collect_sorted_rows(
        intervals.explode_positions(level_intervals), "key", "position", "level"
    )
    assert actual == sorted(
        (*key_position, level) for key_position, level in expected.items()
    )
    for (key, _, end, level), (next_key, start, _, next_level) in pairwise(
        collect_sorted_rows(level_intervals)
    ):
        assert (key, end, level) != (next_key, start, next_level)


def test_forward_fill_copies_entire_rows_and_stops_at_last_observation(spark):
    days = [DAY + timedelta(days=offset) for offset in range(5)]
    rows = [
        ("a", days[0], 1.0),
        ("a", days[2], None),
        ("a", days[4], 3.0),
        ("b", days[1], 9.0),
    ]
    series = frame(spark, "key string, date date, x double", rows)
    filled = timeline.forward_fill_daily(series, by=["key"])
    expected_a = [
        ("a", day, x) for day, x in zip(days, [1.0, 1.0, None, None, 3.0], strict=True)
    ]
    assert collect_sorted_rows(filled) == [*expected_a, ("b", days[1], 9.0)]


def test_sample_windows_are_half_open(spark):
    times = [
        "02-12T23:59:59",
        "02-13T00:00",
        "02-13T23:59:59.9",
        "02-14T00:00",
        "02-20T12:00",
    ]
    df = frame(
        spark,
        "id int, at timestamp",
        enumerate(utc_timestamp(f"2025-{ts}") for ts in times),
    )
    calendar = Calendar.through(DAY, date(2025, 2, 20))

    def collect_samples(**kwargs):
        return collect_sorted_rows(
            timeline.sample_windows(df, calendar, "at", **kwargs), "id", "date"
        )

    assert collect_samples() == [(1, DAY), (2, DAY), (4, date(2025, 2, 20))]
    assert collect_samples(seconds=3600) == [(1, DAY)]
    assert (3, DAY) in collect_samples(seconds=2 * 86400)
    with pytest.raises(ValueError, match="does not fit"):
        collect_samples(seconds=8 * 86400)


def test_asof_join_matches_latest_quote_within_tolerance(scattered):
    start = utc_timestamp("2025-02-13T10:30")
    quotes = [
        (1, start, 7, 1.0),
        (1, start, 8, 2.0),
        (1, start + timedelta(days=3), 2, 3.0),
    ]
    offsets = [-1, 0, 5 * 3600, 86399.999999, 86400, 3 * 86400 + 1]
    rows = [(1, start + timedelta(seconds=offset)) for offset in offsets]
    rows += [(2, start), (None, start)]
    events_df = frame(scattered, "key int, at timestamp", rows)
    quotes_df = frame(scattered, "key int, at timestamp, id int, price double", quotes)
    joined = timeline.asof_join(
        events_df, quotes_df, ["key"], "at", "id", timedelta(days=1)
    )
    prices = [price for *_, price in collect_sorted_rows(joined, "key", "at", "price")]
    assert prices == [None, None, 2.0, 2.0, 2.0, None, 3.0, None]


def test_asof_join_handles_skewed_timestamp_spanning_many_partitions(scattered):
    event_time = timestamp_seconds(
        when(col("id") % 3 > 0, 500).otherwise(col("id") % 1000)
    )
    events_df = scattered.range(6000).select(
        "id", lit(1).alias("key"), event_time.alias("at")
    )
    quotes_df = scattered.range(0, 1000, 100).selectExpr(
        "1 AS key", "timestamp_seconds(id) AS at", "id AS tick"
    )
    joined = timeline.asof_join(
        events_df, quotes_df, ["key"], "at", "tick", timedelta(days=1)
    )
    expected = [(i, 500 if i % 3 else i % 1000 // 100 * 100) for i in range(6000)]
    assert collect_sorted_rows(joined, "id", "tick") == expected


def test_connected_components_of_chains_stars_and_cycles(spark):
    nodes = [f"n{i}" for i in random.Random(4).sample(range(1000), 130)]
    chain = nodes[:90]
    star = nodes[90:125]
    cycle = nodes[125:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(cycle + cycle),
        ("alone", "alone"),
    ]
    result = connected_components(frame(spark, "a string, b string", edges))
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    ]
    assert collect_sorted_rows(result) == sorted(expected)


def test_connected_components_cleans_up_intermediate_checkpoints(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    chain = session.range(40).selectExpr("id AS a", "id + 1 AS b")
    assert collect_sorted_rows(connected_components(chain)) == [
        (node, 0) for node in range(41)
    ]
    assert len(list(tmp_path.iterdir())) == 1


def test_shared_value_produces_one_edge_per_member(spark):
    rows = [(member, "shared") for member in range(50)] + [
        (60, None),
        (61, None),
        (None, "shared"),
    ]
    edges = build_edges_by_shared_value(
        frame(spark, "member int, key string", rows * 2), "member", "key"
    )
    assert collect_sorted_rows(edges) == [(0, member) for member in range(1, 50)]


@pytest.mark.parametrize(("min_shared", "min_jaccard"), [(3, 0.25), (1, 0.5), (2, 0.1)])
def test_find_similar_sets_returns_every_pair(
    scattered, monkeypatch, min_shared, min_jaccard
):
    monkeypatch.setattr("evenkeel.operators.overlap.TILE_SETS", 8)
    rng = random.Random(5)
    sets = [
        {0, *(int(rng.paretovariate(0.6)) for _ in range(rng.randrange(25)))}
        for _ in range(70)
    ]
    rows = [
        (set_id, member)
        for set_id, members in enumerate(sets)
        for member in [*members, None]
    ]
    df = frame(scattered, "grp int, who bigint", rows + rows[:99])

    expected = [
        (i, j, len(a), len(b), len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if len(a & b) >= min_shared and len(a & b) / len(a | b) >= min_jaccard
    ]
    assert expected
    assert (
        collect_sorted_rows(
            find_similar_sets(df, "grp", "who", min_shared, min_jaccard)
        )
        == expected
    )


def test_first_and_last_rows_return_all_rows_of_small_table(spark):
    df = frame(spark, "x string", [("b",), ("a",), ("B",)])
    expected = [("B", 1), ("a", 2), ("b", 3)]
    assert collect_sorted_rows(inspection.first_rows(df, ["x"])) == expected
    assert collect_sorted_rows(inspection.last_rows(df, ["x"])) == expected
    assert [
        tuple(row) for row in inspection.last_rows(df, ["x"], 2).collect()
    ] == expected[1:]


def test_slice_period_selects_given_period_or_defaults_to_latest(spark):
    df = frame(spark, "period int", [(1,), (2,), (2,)])
    assert collect_sorted_rows(inspection.slice_period(df, "period")) == [(2,), (2,)]
    assert collect_sorted_rows(inspection.slice_period(df, "period", lit(1))) == [(1,)]
