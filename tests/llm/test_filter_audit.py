import random
from collections import Counter
from itertools import pairwise, permutations

import pytest
from pyspark.sql.functions import col, concat_ws, lit, when

from evenkeel.llm.filter_audit import (
    FILTERS,
    audit_filter_orders,
    evaluate_filters,
    with_label_flags,
)
from evenkeel.llm.term_matrix import build_term_matrix
from tests.llm import plain
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    with_conflicting_columns,
)
from tests.support.frames import frame, collect_sorted_rows


def make_numbered_words(count):
    return " ".join(f"w{i}" for i in range(count))


@pytest.mark.parametrize("bucket_words", [300, 10**9])
def test_term_matrix_decodes_to_word_counts_per_document(scattered, bucket_words):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        *(f"the {random_text(seed % 50, 40)} The the" for seed in range(150)),
    ]
    if bucket_words > 300:
        # Add enough words for a single dictionary bucket to span multiple batches.
        texts += [
            make_numbered_words(400_000),
            make_numbered_words(500_000),
            make_numbered_words(450_000),
        ]
    docs = frame(scattered, DOCS_SCHEMA, enumerate(texts))
    matrix = build_term_matrix(
        docs, col("doc_id"), shard_bytes=2000, bucket_words=bucket_words
    )

    words, columns = matrix.dictionary.toArrow().to_pydict().values()
    word_by_column = dict(zip(columns, words, strict=True))
    assert len(word_by_column) == len(set(words)) == len(words)
    shards = matrix.shards.toArrow().to_pylist()
    decoded = {}
    for shard in shards:
        for doc_id, (start, end) in zip(
            shard["rows"], pairwise(shard["offsets"]), strict=True
        ):
            doc_words = map(word_by_column.get, shard["columns"][start:end])
            decoded[doc_id] = dict(
                zip(doc_words, shard["counts"][start:end], strict=True)
            )
    assert len(shards) > 10
    assert decoded == {
        doc_id: dict(Counter(plain.words(text))) for doc_id, text in enumerate(texts)
    }


def test_filters_handle_threshold_boundaries_and_edge_cases(spark):
    valid_text = make_numbered_words(200).ljust(1000, "x")
    cases = [
        (1, valid_text, ""),
        (1, valid_text, ""),
        (2, valid_text, "E"),
        (None, valid_text, ""),
        (3, make_numbered_words(199), "A"),
        (4, f"{make_numbered_words(100)}\t{make_numbered_words(100)}", ""),
        (5, f"{make_numbered_words(100)}\x0b{make_numbered_words(100)}\rw0", "B"),
        (6, valid_text[:-20] + "X" * 20, ""),
        (7, valid_text[:-30] + "É" * 9 + "X" * 20, "C"),
        (8, valid_text + "@!^", ""),
        (9, make_numbered_words(300_000) + "|", "D"),
        (10, None, "A"),
        (11, "", "AE"),
        (12, "A# " * 3, "ABCD"),
    ]
    docs = with_conflicting_columns(
        frame(spark, DOCS_SCHEMA, [case[:2] for case in cases])
    )
    failures = evaluate_filters(docs.withColumn("a", lit(1)), lit("all"))
    failed_filters = concat_ws("", *(when(col(name), name) for name in FILTERS))
    expected = Counter((doc_id, failed) for doc_id, _, failed in cases)
    assert (
        Counter(collect_sorted_rows(failures.select("doc_id", failed_filters)))
        == expected
    )


def test_audit_counts_match_brute_force_for_all_filter_orders(scattered):
    rng = random.Random(8)
    parts = ["hot"] * 300 + ["small"] * 3 + [None] * 20
    docs = [
        (doc_id, part, {f for f in FILTERS if rng.random() < 0.3})
        for doc_id, part in enumerate(parts)
    ]
    good_ids = set(range(0, len(docs), 3))

    expected = {}
    for part in set(parts):
        part_docs, shapley = [
            (doc_id, failed) for doc_id, doc_part, failed in docs if doc_part == part
        ], Counter()
        for order in map("".join, permutations(FILTERS)):
            remaining = {doc_id for doc_id, _ in part_docs}
            for step, name in enumerate(order, 1):
                failing = {doc_id for doc_id, failed in part_docs if name in failed}
                removed = remaining & failing
                remaining = remaining - failing
                shapley[name] += len(removed)
                exclusive_failures = [
                    doc_id for doc_id, failed in part_docs if failed == {name}
                ]
                counts = map(
                    len,
                    (
                        remaining,
                        removed,
                        failing - removed,
                        exclusive_failures,
                        removed & good_ids,
                    ),
                )
                expected[part, order, step] = [*counts, shapley, name]

    schema = ", ".join(
        ["doc_id bigint, part string", *(f"{name} boolean" for name in FILTERS)]
    )
    rows = [
        (doc_id, part, *(name in failed or None for name in FILTERS))
        for doc_id, part, failed in docs
    ]
    label_rows = [
        (None, 1),
        (1, 0),
        (2, None),
        (0, 0),
        *[(doc_id, 1) for doc_id in good_ids] * 2,
    ]
    labels = frame(scattered, "doc_id bigint, quality int", label_rows)
    flagged = with_label_flags(
        frame(scattered, schema, rows), labels, good=col("quality") == 1
    )
    actual = collect_sorted_rows(
        audit_filter_orders(flagged, losses={"good_lost": col("good")})
    )
    assert len(actual) == len(expected) == 3 * 600
    for part, order, step, *values in actual:
        *counts, shapley, name = expected[part, order, step]
        assert values == [*counts, shapley[name], name]


def test_rejects_too_many_filters(spark):
    with pytest.raises(ValueError, match="1 to 7 filters"):
        audit_filter_orders(spark.range(1), "ABCDEFGH")
