import random

import numpy as np
import pytest

from evenkeel.llm import ngrams
from evenkeel.llm.classifiers import SampleLimits, collect_training_sample, with_score
from evenkeel.llm.quality import SubwordModel, SubwordSettings, drop_low_quality
from evenkeel.llm.toxicity import FtrlModel, FtrlSettings
from tests.llm import plain
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    with_conflicting_columns,
)
from tests.support.frames import frame, collect_sorted_rows


def stutter(seed: int) -> str:
    return " ".join(word for word in random_text(seed, 6).split() for _ in range(8))


def make_toxic_text(seed: int) -> str:
    """Build synthetic text whose two markers are toxic only in this order and one word apart."""
    return f"{random_text(seed, 20)} Zork {random_text(seed + 5000, 1)} blag! {random_text(-seed, 20)}"


@pytest.fixture(scope="module")
def quality():
    texts = [
        random_text(seed, 50) if seed % 2 else stutter(seed) for seed in range(100)
    ]
    return SubwordModel.fit(texts, np.arange(100) % 2, SubwordSettings(min_steps=2000))


@pytest.fixture(scope="module")
def toxicity():
    texts = [
        make_toxic_text(seed) if seed % 5 == 0 else f"blag {random_text(seed, 40)} zork"
        for seed in range(300)
    ]
    return FtrlModel.fit(texts, np.arange(300) % 5 == 0, FtrlSettings(min_steps=3000))


def test_quality_model_generalizes_to_unseen_words(quality):
    unseen_seeds = range(1000, 1040)
    assert quality.probabilities(map(stutter, unseen_seeds), 40).max() < 0.3
    assert (
        quality.probabilities(
            (random_text(seed, 50) for seed in unseen_seeds), 40
        ).min()
        > 0.7
    )


def test_toxicity_model_is_sparse_and_detects_skip_gram_at_any_position(toxicity):
    assert len(toxicity.weights) < 20
    padding = random_text(77, 70_000)
    texts = [
        make_toxic_text(999),
        f"{padding} {make_toxic_text(998)}",
        "zork blag",
        "blag x zork",
        padding,
        "",
    ]
    assert (toxicity.probabilities(texts, 6) >= 0.7).tolist() == [True] * 2 + [
        False
    ] * 4


def test_toxicity_model_distinguishes_repeated_word_from_single_occurrence():
    # Synthetic data: every text contains the marker word; toxic texts contain it three times.
    def make_text(seed, repeats):
        return " grok ".join(
            random_text(seed * 10 + part, 8) for part in range(repeats + 1)
        )

    labels = np.arange(200) % 4 == 0
    texts = [make_text(seed, 3 if label else 1) for seed, label in enumerate(labels)]
    model = FtrlModel.fit(texts, labels, FtrlSettings(min_steps=3000))
    single_score, triple_score, saturated_score = model.probabilities(
        ["grok " * repeats for repeats in (1, 3, 500)], 3
    )
    assert single_score < 0.3 and 0.7 < triple_score == saturated_score


def test_quality_scores_match_reference_gradient_descent():
    settings = SubwordSettings(bucket_bits=22, dimensions=2, min_steps=0)
    texts = [random_text(1, 9), stutter(2), random_text(3, 7), "", "Ab ab ab é"]
    labels = [1, 0, 1, 0, 0]
    eval_texts = [*texts, f"{random_text(1, 4)}\n{stutter(4)}"]
    scores = SubwordModel.fit(texts, np.array(labels), settings).probabilities(
        eval_texts, len(eval_texts)
    )
    assert scores == pytest.approx(
        plain.subword_scores(texts, labels, settings, eval_texts), abs=1e-5
    )


def test_toxicity_scores_match_reference_ftrl_over_all_windows():
    # Synthetic data from a small vocabulary; toxic texts use the words at the start of the list.
    rng = random.Random(3)
    words = "Grokking grokked blag mellow meadow a be".split()
    labels = [i % 3 == 0 for i in range(45)]
    texts = [
        " ".join(rng.choices(words[:4] if is_toxic else words[2:], k=9))
        for is_toxic in labels
    ]
    eval_texts = [
        *texts[:9],
        "",
        *(", ".join(rng.choices(words, k=60)) for _ in range(9)),
    ]
    settings = FtrlSettings(
        window_words=12, alpha=0.1, l1=0.5, l2=0.3, saturation=2, min_steps=0
    )
    model = FtrlModel.fit(texts, np.array(labels), settings)
    assert 10 < len(model.weights) < 60
    expected = plain.ftrl_scores(texts, labels, settings, eval_texts)
    assert model.probabilities(eval_texts, len(eval_texts)) == pytest.approx(expected)


def test_extracts_expected_ngrams():
    (chunk,) = ngrams.iter_character_chunks(["ab c", "", "c\tabcde ab"])
    in_word = ngrams.is_non_whitespace(chunk)
    words, stems = ngrams.words(chunk, in_word, [2])
    assert words.rows.tolist() == [0, 0, 2, 2, 2]
    assert np.unique(words.values, return_index=True)[1].size == 3
    assert stems.rows.tolist() == [2] and stems.values[0] not in words.values
    bigram_rows = [
        ngrams.hash_skip_bigrams(words, skip).rows.tolist() for skip in (0, 1, 9)
    ]
    assert bigram_rows == [[0, 2, 2], [2], []]
    trigrams, fourgrams = ngrams.hash_subwords(chunk, in_word, range(3, 5))
    assert np.bincount(trigrams.rows).tolist() == [3, 0, 8]
    assert np.bincount(fourgrams.rows).tolist() == [1, 0, 5]


@pytest.mark.parametrize("settings", [SubwordSettings(), FtrlSettings()])
@pytest.mark.parametrize("slab_chars", [1, 2, 7, 64])
def test_features_are_independent_of_chunk_boundaries(
    monkeypatch, settings, slab_chars
):
    texts = [
        random_text(1, 80),
        stutter(2),
        f"far{' ' * 200}apart",
        *(text[:300] for text in EDGE_CASE_TEXTS),
    ]

    def extract_features():
        return [
            sorted(row)
            for row in ngrams.group_buckets_by_text(
                settings.features(texts), len(texts)
            )
        ]

    expected = extract_features()
    monkeypatch.setattr(ngrams, "SLAB_CHARS", slab_chars)
    assert extract_features() == expected


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_score_is_independent_of_other_rows(request, spark, name):
    model = request.getfixturevalue(name)
    rows = [
        (None, None),
        *enumerate([*EDGE_CASE_TEXTS, make_toxic_text(1), "x" * 300_000]),
        *[(99, "again")] * 2,
    ]
    scored = with_score(
        with_conflicting_columns(frame(spark, DOCS_SCHEMA, rows)), model
    )
    expected = [model.probabilities([text or ""], 1)[0] for _, text in rows]
    assert [
        score for _, score in collect_sorted_rows(scored, "doc_id", "score")
    ] == pytest.approx(expected)
    assert all(0 <= score <= 1 for score in expected)


@pytest.mark.parametrize("kind", [SubwordModel, FtrlModel])
def test_fit_handles_empty_and_single_class_data(kind):
    assert kind.fit([], np.empty(0, int)).probabilities(["a", ""], 2).tolist() == [
        0.5,
        0.5,
    ]
    assert kind.fit(["", "a"], np.zeros(2, int)).probabilities(["a"], 1) < 0.1


def test_drops_low_quality_rows_and_leaves_others_unchanged(spark, quality):
    docs = with_conflicting_columns(
        frame(spark, DOCS_SCHEMA, [(1, stutter(500)), (2, random_text(501, 50))])
    )
    assert collect_sorted_rows(
        drop_low_quality(docs, quality, 0.7)
    ) == collect_sorted_rows(docs.where("doc_id = 2"))


def test_training_sample_respects_limits_without_truncating_texts(spark, scattered):
    rows = [(doc_id, random_text(doc_id, 30)) for doc_id in range(400)]
    rows += [(0, "x" * 9000), (None, "no id")]
    label_rows = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(-400, 400)]
    label_rows += [(None, 1), (1, None), (2, 7)]

    def collect_sample(session, limits):
        labels = frame(session, "doc_id bigint, good int", label_rows * 2)
        return collect_training_sample(
            frame(session, DOCS_SCHEMA, rows * 2), labels, "good", limits
        )

    texts, labels = collect_sample(
        spark, SampleLimits(rows_per_label=50, text_bytes=30_000)
    )
    assert np.bincount(labels).tolist() == [50, 40]
    assert set(zip(texts, labels, strict=True)) <= {
        (text, doc_id % 10 == 0) for doc_id, text in rows[:400]
    }

    small_sample, _ = collect_sample(
        scattered, SampleLimits(rows_per_label=50, text_bytes=4000)
    )
    assert 3700 < sum(map(len, small_sample)) <= 4000
    assert small_sample == texts[: len(small_sample)]
