import random
from collections import Counter

import pytest

from evenkeel.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from tests.llm import plain
from tests.llm.corpus import with_conflicting_columns
from tests.support.frames import frame, collect_sorted_rows

DOCS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def make_corpus(**doc_counts_by_source):
    rng = random.Random(6)
    sources = [
        source for source, count in doc_counts_by_source.items() for _ in range(count)
    ]
    return [
        (doc_id, source, "w " * rng.randint(1, 19))
        for doc_id, source in enumerate(sources)
    ]


def test_assigns_weights_round_robin_in_code_point_order(spark):
    docs_df = frame(
        spark, "source string", zip([None, "a", "B", "\U00010000", "\uffff", "a", ""])
    )
    expected = {"": 1, "B": 2, "a": 3, "\uffff": 1, "\U00010000": 2, None: 3}
    assert (
        dict(collect_sorted_rows(assign_cyclic_weights(docs_df, (1, 2, 3)))) == expected
    )


def test_redistributes_all_excess_budget_from_small_sources(spark):
    doc_counts = {"tiny": 1, "small": 9, "large": 50, None: 30, "unweighted": 10}
    rows = [
        (None, source, "one\ttwo")
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    weights = [
        ("tiny", 1),
        ("small", 1),
        ("large", 0.5),
        (None, 1.5),
        ("empty", 9),
        ("absent", 9),
    ]
    docs_df = frame(spark, DOCS_SCHEMA, [*rows, (1, "empty", None), (2, "large", " ")])
    plan_df = plan_mix(docs_df, frame(spark, WEIGHTS_SCHEMA, weights))
    totals = collect_sorted_rows(
        plan_df.groupBy("source", "source_size", "target").sum("taken")
    )
    assert [row[:3] for row in totals] == [
        (None, 60, 105.0),
        ("empty", 0, 0.0),
        ("large", 100, 35.0),
        ("small", 18, 54.0),
        ("tiny", 2, 6.0),
        ("unweighted", 20, 0.0),
    ]
    assert all(abs(sampled_words - target) <= 1 for *_, target, sampled_words in totals)
    assert plan_df.count() == len(rows) + 2


def test_mix_is_deterministic_and_every_prefix_respects_weights(spark, scattered):
    rows = make_corpus(hot=1500, b=300, c=400)
    weights = [("hot", 1), ("b", 2), ("c", 3)]
    shuffled = random.Random(0).sample(rows, len(rows))
    plan, rerun_plan = (
        collect_sorted_rows(
            plan_mix(
                frame(session, DOCS_SCHEMA, docs),
                frame(session, WEIGHTS_SCHEMA, weights),
                MixSettings(budget_share=0.8),
            )
        )
        for session, docs in ((scattered, rows), (spark, shuffled))
    )
    assert plan == rerun_plan

    stream = sorted(
        (position, source, size)
        for _, source, size, *_, positions in plan
        for position in positions
    )
    word_counts = Counter()
    for position, source, size in stream:
        assert position == word_counts.total()
        word_counts[source] += size
        assert all(
            abs(word_counts[name] - word_counts.total() * weight / 6) <= 19
            for name, weight in weights
        )
    assert 0 <= 0.8 * sum(row[2] for row in plan) - word_counts.total() < 19

    copy_counts = {
        source: {len(row[-1]) for row in plan if row[1] == source}
        for source, _ in weights
    }
    assert copy_counts == {"hot": {0, 1}, "b": {1, 2}, "c": {2, 3}}
    assert (
        600
        < sum(row[0] for row in plan[:1500] if row[-1]) / (word_counts["hot"] / 10)
        < 900
    )


@pytest.mark.parametrize("long_words", [1, 900])
def test_mix_matches_reference_fair_queue_for_short_and_long_documents(
    scattered, long_words
):
    rows = [*make_corpus(a=200, b=90, small=25), (999, "small", "w " * long_words)]
    weights = {"a": 3, "b": 2, "small": 1}
    plan_df = plan_mix(
        frame(scattered, DOCS_SCHEMA, rows),
        frame(scattered, WEIGHTS_SCHEMA, weights.items()),
    )
    plan_rows = collect_sorted_rows(plan_df, "doc_id", "source", "taken", "positions")
    budget = sum(len(plain.words(text)) for *_, text in rows)
    targets = {source: weight * (budget / 6) for source, weight in weights.items()}
    stream = sorted(
        (position, doc_id)
        for doc_id, *_, positions in plan_rows
        for position in positions
    )
    assert stream == plain.fair_queue_order(rows, targets, budget)
    for source, target in targets.items():
        sampled_words = sum(row[2] for row in plan_rows if row[1] == source)
        assert abs(sampled_words - target) <= max(long_words, 19)


def test_mix_repeats_full_rows_in_planned_order(spark):
    rows = [
        *make_corpus(a=40, b=6),
        *[(7, "b", "the same row")] * 3,
        (None, None, "x"),
        (99, "a", None),
    ]
    docs_df = with_conflicting_columns(frame(spark, DOCS_SCHEMA, rows))
    weights_df = assign_cyclic_weights(docs_df, (1, 2, 3))
    plan_rows = collect_sorted_rows(
        plan_mix(docs_df, weights_df).selectExpr("explode(positions)", "doc_id")
    )
    mixed_df = mix_sources(docs_df, weights_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert mixed_df.toArrow()["doc_id"].to_pylist() == [
        doc_id for _, doc_id in plan_rows
    ]


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="at least one epoch"):
        MixSettings(max_epochs=0)
