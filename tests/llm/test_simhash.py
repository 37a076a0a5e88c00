import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from evenkeel.llm import simhash
from evenkeel.llm.hamming import buckets, covering_masks
from tests.llm import plain
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support.frames import frame, collect_sorted_rows
from tests.support.graphs import connected_components


def make_clustered_fingerprints(size: int, most_flips: int) -> list[int]:
    """Generate signed 64-bit fingerprints, most of them clustered around one centre."""
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randint(0, most_flips)) for _ in range(size))
    values = {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    return sorted(
        value - 2**63 for value in values | {rng.getrandbits(64) for _ in range(50)}
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_every_bit_difference_within_radius(radius):
    masks = covering_masks(range(64), radius)
    for bits in combinations(range(64), radius):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(not mask & diff_mask for mask in masks)


def test_splits_oversized_buckets_without_losing_edges(scattered):
    fingerprints = make_clustered_fingerprints(900, most_flips=5)
    fingerprints_df = frame(scattered, "fingerprint bigint", zip(fingerprints))
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if plain.hamming_distance(*pair) <= 2
    ]
    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert (
        dict(
            collect_sorted_rows(
                simhash.cluster_fingerprints(fingerprints_df, bucket_size=32)
            )
        )
        == expected
    )

    bucket_sizes_df = (
        buckets(fingerprints_df, covering_masks, 2, bucket_size=32)
        .groupBy("bucket")
        .count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= 32


@pytest.mark.parametrize("size", [1, 2, 3, 5])
def test_chunked_simhash_matches_reference(monkeypatch, size):
    monkeypatch.setattr(simhash, "_WORDS_AT_ONCE", 4)
    for text in [
        *EDGE_CASE_TEXTS,
        *(random_text(length, length) + " " for length in range(14)),
    ]:
        assert simhash._simhash(text.encode(), size) % 2**64 == plain.simhash(
            text, size
        )


@pytest.mark.parametrize(("size", "distance"), [(3, 2), (1, 3)])
def test_clusters_match_brute_force(scattered, size, distance):
    chain = [random_text(1, 400)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step))
    texts = [
        *chain,
        chain[3].upper(),
        None,
        *EDGE_CASE_TEXTS,
        *(random_text(seed, 30) for seed in range(20)),
    ]
    docs = list(
        zip(random.Random(1).sample(range(-50, 50), len(texts)), texts, strict=True)
    )

    result_df = simhash.find_near_duplicates(
        frame(scattered, DOCS_SCHEMA, docs), shingle_words=size, max_distance=distance
    )
    expected = plain.simhash_groups(docs, size, distance)
    assert [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in collect_sorted_rows(result_df)
    ] == expected
    assert len({component_id for *_, component_id in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    text = random_text(1, 50)
    rows = [
        (7, text),
        (7, text),
        (8, text.upper()),
        (None, text),
        (8, "other"),
        (None, "lone"),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, DOCS_SCHEMA, [*rows, (2, None), (1, " "), *[(4, "twice")] * 2])
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(None, "lone"), (1, " "), (4, "twice"), (7, text), (8, "other")]
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == expected

    components = collect_sorted_rows(
        simhash.find_near_duplicates(docs_df), "doc_id", "component_id"
    )
    assert components[:4] == [(None, None), (None, 7), (1, 1), (2, 1)]
    assert components[4:] == [(4, 4), (4, 4), (7, 7), (7, 7), (8, 7), (8, 8)]
