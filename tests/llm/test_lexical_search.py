import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from evenkeel.llm.lexical_search import (
    Bm25,
    Postings,
    score_top_k_candidates,
    build_index,
    search,
)
from evenkeel.sources.workspace import materialize
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    with_conflicting_columns,
)
from tests.support.frames import frame, collect_sorted_rows

QUERIES_SCHEMA = "query_id bigint, text string"


def terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lowered)


def brute_force_search(docs, queries, k):
    term_freqs = [
        (doc_id, Counter(terms(text)))
        for doc_id, text in docs
        if doc_id is not None and terms(text)
    ]
    num_docs = len(term_freqs)
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)

    def score(query_terms, tf):
        length_norm = 10 + 90 * tf.total() * num_docs // total_terms
        idf_ratios = {
            t: (2 * num_docs + 2) / (2 * doc_freqs[t] + 1) for t in query_terms
        }
        weights = {
            t: math.floor(1000 * math.log(ratio)) for t, ratio in idf_ratios.items()
        }
        return sum(
            weights[t] * (10**9 * tf[t] // (1000 * tf[t] + 8 * length_norm))
            for t in query_terms
        )

    results = []
    for query_id in {query_id for query_id, _ in queries} - {None}:
        query_terms = {
            term
            for row_id, text in queries
            if row_id == query_id
            for term in terms(text)
        }
        top_k = sorted((-score(query_terms, tf), doc_id) for doc_id, tf in term_freqs)[
            :k
        ]
        results += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sorted(results)


@pytest.mark.parametrize("k", [1, 10])
def test_search_matches_brute_force_with_many_shards_stripes_and_ties(scattered, k):
    rng = random.Random(k)
    words = random_text(1, 300).split()

    def make_text(max_words):
        zipf_weights = [1 / rank for rank in range(1, 301)]
        return " ".join(rng.choices(words, zipf_weights, k=rng.randint(1, max_words)))

    # A third of the documents are identical, so their ties must be broken by id.
    texts = [make_text(60) for _ in range(400)] + [make_text(20)] * 200
    docs = list(zip(rng.sample(range(-(2**62), 2**62 - 1), 600), texts, strict=True))
    queries = list(enumerate([texts[-1], *(make_text(12) for _ in range(40))]))
    index = build_index(frame(scattered, DOCS_SCHEMA, docs), shard_bytes=2000)
    queries_df = frame(scattered, QUERIES_SCHEMA, queries)
    result = search(index, queries_df, k, stripe_postings=1500, batch_rows=200)
    assert collect_sorted_rows(result) == brute_force_search(docs, queries, k)


def test_search_handles_edge_case_rows(spark):
    docs = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                None,
                "?!",
                f"{random_text(2, 200_000)} Needle",
                "x " * 300_000,
            ]
        ),
        *[(50, "Listed TWICE, straße")] * 2,
        (None, "needle"),
    ]
    queries = [*enumerate([*EDGE_CASE_TEXTS, None, "needle NEEDLE", "unknown"])]
    queries += [(None, "x"), (3, "twice")]
    index = materialize(
        build_index(with_conflicting_columns(frame(spark, DOCS_SCHEMA, docs)))
    )
    queries_df = with_conflicting_columns(frame(spark, QUERIES_SCHEMA, queries))
    assert collect_sorted_rows(search(index, queries_df, 3)) == brute_force_search(
        docs, queries, 3
    )
    assert search(index, queries_df.limit(0), 3).isEmpty()
    assert search(
        build_index(frame(spark, DOCS_SCHEMA, [(1, None), (2, "")])), queries_df, 3
    ).isEmpty()


def test_term_in_every_document_scores_zero(spark):
    docs = frame(
        spark,
        DOCS_SCHEMA,
        [(doc_id, "the rare" if doc_id == 7 else "the") for doc_id in range(1000)],
    )
    result = search(
        build_index(docs),
        frame(spark, QUERIES_SCHEMA, [(1, "the"), (2, "the rare")]),
        5,
    )
    assert collect_sorted_rows(result, "query_id", "doc_id") == [(2, 7)]


def test_common_terms_create_no_accumulators_and_candidate_scores_are_exact():
    rng, num_docs = np.random.default_rng(4), 50_000
    posting_lists = []
    exact_scores = np.zeros(num_docs, np.int64)
    for doc_freq in (40_000, 30, 25_000, 60, 5_000, 200):
        docs = np.sort(rng.choice(num_docs, doc_freq, replace=False))
        impacts = rng.integers(1, 1000, doc_freq)
        weight = int(1000 * math.log(num_docs / doc_freq))
        posting_lists.append((weight, Postings(docs, impacts, impacts.max())))
        exact_scores[docs] += weight * impacts

    docs, scores = score_top_k_candidates(posting_lists, 10)
    assert (scores == exact_scores[docs]).all()
    assert set(np.flatnonzero(exact_scores >= np.sort(exact_scores)[-10])) <= set(docs)
    assert set(docs) <= {
        doc
        for _, postings in posting_lists
        if len(postings.docs) <= 200
        for doc in postings.docs
    }


def test_length_normalization_avoids_int64_overflow():
    assert Bm25().dampers(np.array([10**9]), 10**11, 10**14).tolist() == [
        8 * (10 + 9 * 10**7)
    ]
