import numpy as np
import pytest

from evenkeel.llm import vector_search
from evenkeel.llm.vector_search import TopKMatches, VABlock, build_va_file, top_k
from evenkeel.sources.workspace import materialize
from tests.llm.corpus import with_conflicting_columns
from tests.support.frames import frame, collect_sorted_rows

INTEGER_VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_search(rows, queries, k):
    results = []
    for query_id, query in queries:
        scored = [
            (sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        ]
        top_matches = sorted(scored, key=lambda match: (-match[0], match[1]))[:k]
        results += [
            (query_id, rank, i, score) for rank, (score, i) in enumerate(top_matches, 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("cell_bits", [1, 6])
def test_top_k_matches_brute_force_with_many_blocks_and_ties(scattered, cell_bits):
    matrix = np.random.default_rng(1).integers(-4, 5, (900, 6))
    matrix[::3] = matrix[0]
    rows = list(
        zip(
            np.random.default_rng(2).permutation(900).tolist(),
            matrix.tolist(),
            strict=True,
        )
    )
    va_file = materialize(
        build_va_file(
            frame(scattered, INTEGER_VECTORS_SCHEMA, rows),
            cell_bits=cell_bits,
            block_values=400,
        )
    )
    result_df = top_k(
        va_file,
        frame(scattered, INTEGER_VECTORS_SCHEMA, rows[::20]),
        7,
        batch_values=200,
    )
    assert collect_sorted_rows(result_df) == brute_force_search(rows, rows[::20], 7)


def test_handles_large_values_and_ragged_or_duplicate_vectors(spark):
    rows = [
        (1, [2**53 + 1, 1]),
        (2, [2**53, 1]),
        (3, []),
        (4, [1]),
        (4, [1]),
        (5, [-(2**62), 0, 9]),
    ]
    va_file = materialize(
        build_va_file(
            with_conflicting_columns(frame(spark, INTEGER_VECTORS_SCHEMA, rows))
        )
    )
    queries = [(4, [1, 1, 1]), (3, [])]
    result_df = top_k(
        va_file, frame(spark, INTEGER_VECTORS_SCHEMA, [*queries, (4, [0, 5])]), 20
    )
    assert collect_sorted_rows(result_df) == brute_force_search(rows, queries, 20)

    overflow_df = top_k(
        va_file, frame(spark, INTEGER_VECTORS_SCHEMA, [(0, [2**40])]), 2
    )
    assert collect_sorted_rows(overflow_df) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 2, 2**63 - 1),
    ]


def test_ignores_rows_with_null_or_non_finite_values(spark):
    valid_rows = [(1, [0.5, 0.25]), (2, [-1.5, 2.0]), (3, [0.125, 0.0])]
    invalid_rows = [
        (None, [9.0, 9.0]),
        (4, None),
        (5, [9.0, None]),
        (6, [np.nan, 1.0]),
        (7, [np.inf, 1.0]),
    ]
    vectors_df = frame(
        spark, "vec_id int, embedding array<float>", valid_rows + invalid_rows
    )
    assert collect_sorted_rows(
        top_k(materialize(build_va_file(vectors_df)), vectors_df, 5)
    ) == brute_force_search(valid_rows, valid_rows, 5)


def test_score_bounds_prune_most_exact_vector_reads():
    class CountingVABlock(VABlock):
        read = 0

        def scores(self, queries, rows, dtype):
            self.read += rows.size
            return super().scores(queries, rows, dtype)

    matrix = np.random.default_rng(3).normal(size=(4000, 32))
    block = CountingVABlock(
        np.arange(4000), *vector_search._quantise(matrix, 6), matrix
    )
    lower, upper = block.bounds(matrix[:50])
    assert (lower <= matrix[:50] @ matrix.T).all() and (
        matrix[:50] @ matrix.T <= upper
    ).all()

    TopKMatches(np.arange(50), matrix[:50], 10, matrix.dtype).search(block)
    assert block.read < 0.02 * 50 * 4000


def test_fetches_exact_vectors_only_for_candidate_blocks(scattered, monkeypatch):
    original_fetch = vector_search._fetch
    fetch_counts = []

    def spy_fetch(va_file, candidate_blocks):
        fetch_counts.append(original_fetch(va_file, candidate_blocks).count())
        return original_fetch(va_file, candidate_blocks)

    monkeypatch.setattr(vector_search, "_fetch", spy_fetch)
    rows = list(
        enumerate(np.random.default_rng(4).integers(-99, 99, (20_000, 8)).tolist())
    )
    va_file = materialize(
        build_va_file(frame(scattered, INTEGER_VECTORS_SCHEMA, rows), block_values=800)
    )
    queries = rows[::400]
    result_df = top_k(
        va_file, frame(scattered, INTEGER_VECTORS_SCHEMA, queries), 2, batch_values=20
    )
    assert collect_sorted_rows(result_df) == brute_force_search(rows, queries, 2)
    # Replicating every block to all 25 query batches would transfer 5,000 blocks.
    assert va_file.count() >= 200 and fetch_counts[0] <= 5 * len(queries)
