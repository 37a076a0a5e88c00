"""Exact top-k inner product search using vector-approximation (VA) files (Weber et al., 1998).

Each vector component is quantised to a cell index. Vectors are stored in blocks of bounded size,
each with its own cell boundaries. A search has three phases. Each task holds one stripe of blocks
and one batch of queries, so neither side is ever broadcast or fully loaded into memory.

1. Scan: use only the cells to compute lower and upper bounds on each vector's score per query.
2. Prune: a query's threshold is its kth highest lower bound. A block remains a candidate only if
   one of its upper bounds meets the threshold, which usually leaves a small multiple of k blocks.
3. Refine: queries are shuffled to their candidate blocks. Exact vectors are scored in order of
   upper bound (the lower bound on their distance) until none can beat the kth result.

A row is skipped if its id or vector is null, or if a component is null, NaN or at least 1e150 in
magnitude. Shorter vectors are treated as zero-padded. Integer vectors produce exact integer scores,
clamped to the bigint range; other vectors produce doubles.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from evenkeel.llm.blobs import from_blob, to_blob
from evenkeel.llm.tiles import Grid, top_k_per_query
from evenkeel.operators.joins import join_lookup
from evenkeel.sources.workspace import materialize, store

CELL_BITS = 6

# Per-task memory limits: components per block and per query batch, blocks per stripe without and
# with their exact vectors, and score bounds held in memory at once.
BLOCK_VALUES = 1 << 18
BATCH_VALUES = 1 << 21
_SCANNED_BLOCKS = 128
_FETCHED_BLOCKS = 32
_MAX_BOUNDS_PER_CHUNK = 1 << 20

_BLOCK_COLUMNS = ("ids", "marks", "cells", "exact")
_SCAN_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "worst": pa.list_(pa.float64()),
        "blocks": pa.list_(pa.struct({"block": pa.int64(), "best": pa.float64()})),
    }
)
_RESULT_COLUMNS = ["query_id", "vec_id", "score"]
_TILE_KEYS = ("stripe", "batch")
_LONG_MAX = np.iinfo(np.int64).max


def build_va_file(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    cell_bits: int = CELL_BITS,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Build a VA file from the vectors without a shuffle. Store the result before searching it.

    Each row is one block: its ``ids``, cell boundaries (``marks``), cell indices (``cells``) and
    ``exact`` vectors, each serialized in NumPy's file format.
    """
    if not 1 <= cell_bits <= 8:
        raise ValueError(f"a cell's number must take 1 to 8 bits, not {cell_bits}")
    schema = ", ".join(
        ["integral boolean", *(f"{name} binary" for name in _BLOCK_COLUMNS)]
    )
    build_blocks = partial(
        _build_va_blocks, cell_bits=cell_bits, block_values=block_values
    )
    blocks = _filter_valid_vectors(vectors, id_column, vector_column).mapInArrow(
        build_blocks, schema
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def top_k(
    va_file: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    batch_values: int = BATCH_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ranks start at 1, ties go to the smaller id, and a query never matches a row with its own id.
    Duplicate rows are separate matches; queries are deduplicated by id, keeping the greatest
    vector. Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    valid_queries = _filter_valid_vectors(queries, id_column, vector_column)
    valid_queries = materialize(
        valid_queries.groupBy("id").agg(F.max("vector").alias("vector"))
    )
    num_batches_expr = F.sum(size("vector") + k) / batch_values
    (num_batches,) = valid_queries.agg(num_batches_expr).first()
    num_blocks, is_integral = va_file.agg(count("*"), bool_and("integral")).first()
    is_integral = is_integral is not False and _is_integral(valid_queries, "vector")
    spark = queries.sparkSession
    score_dtype = np.dtype(np.int64 if is_integral else np.float64)

    def scan(stripe: pa.Table, batch: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _scan_tile(stripe, batch, k, score_dtype), _SCAN_SCHEMA
        )

    def refine(stripe: pa.Table, batch: pa.Table) -> pa.Table:
        return _refine_tile(stripe, batch, k, score_dtype)

    grid = Grid.of(spark, num_blocks / _SCANNED_BLOCKS, num_batches or 0, num_blocks)
    tiles = grid.tiles(va_file.drop("exact"), "block", valid_queries, "id")
    scan_results = store(tiles.applyInArrow(scan, from_arrow_schema(_SCAN_SCHEMA)))
    num_stripes = Grid.of(spark, num_blocks / _FETCHED_BLOCKS, 1, num_blocks).stripes
    probes = materialize(
        _select_candidate_blocks(scan_results.rows, k, num_stripes).join(
            valid_queries, "id"
        )
    )
    scan_results.discard()

    # Split the queries for a hot stripe into several batches.
    batch_counts = probes.groupBy("stripe").agg(ceil(num_batches_expr).alias("batches"))
    probes = join_lookup(probes, batch_counts, ["stripe"]).withColumn(
        "batch", pmod(F.hash("id"), "batches")
    )
    tiles = (
        _fetch(va_file, probes)
        .groupBy(*_TILE_KEYS)
        .cogroup(probes.groupBy(*_TILE_KEYS))
    )
    schema = (
        f"query_id bigint, vec_id bigint, score {'bigint' if is_integral else 'double'}"
    )
    top_matches = top_k_per_query(
        tiles.applyInArrow(refine, schema), k, desc("score"), "vec_id"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _is_integral(df: DataFrame, vector_column: str) -> bool:
    return isinstance(
        df.select(vector_column).schema[0].dataType.elementType, IntegralType
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    element_type = "bigint" if _is_integral(df, vector_column) else "double"
    vectors = df.select(
        col(id_column).cast("bigint").alias("id"),
        col(vector_column).cast(f"array<{element_type}>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < 1e150)
    return vectors.where(col("id").isNotNull() & is_finite)


def _select_candidate_blocks(
    scan_results: DataFrame, k: int, num_stripes: int
) -> DataFrame:
    """Return candidate ``blocks`` and the score threshold (``assured``) per query and stripe."""
    lower_bounds = scan_results.select("query_id", explode("worst").alias("assured"))
    thresholds = top_k_per_query(lower_bounds, k, desc("assured")).where(
        col("rank") == k
    )
    blocks = scan_results.join(thresholds, "query_id").select(
        "query_id", "assured", inline("blocks")
    )
    stripe = pmod(F.hash("block"), lit(num_stripes)).alias("stripe")
    return (
        blocks.where(col("best") >= col("assured"))
        .groupBy(col("query_id").alias("id"), "assured", stripe)
        .agg(collect_list("block").alias("blocks"))
    )


def _fetch(va_file: DataFrame, visits: DataFrame) -> DataFrame:
    """Fetch each candidate block with its exact vectors, once per query batch that probes it."""
    candidates = visits.select(
        struct(*_TILE_KEYS).alias("tile"), explode("blocks").alias("block")
    )
    return va_file.join(candidates.distinct(), "block").select(
        "tile.*", "block", *_BLOCK_COLUMNS
    )


def _iter_matrices_by_dimension(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Group rows by vector dimension and yield each group with its vectors as a matrix."""
    dims = pc.list_value_length(rows["vector"]).to_numpy()
    for dim in np.unique(dims):
        group = pa.table(rows).filter(dims == dim)
        yield group, pc.list_flatten(group["vector"]).to_numpy().reshape(
            len(group), dim
        )


def _build_va_blocks(
    batches: Iterator[pa.RecordBatch], cell_bits: int, block_values: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group, matrix in _iter_matrices_by_dimension(batch):
            ids = group["id"].to_numpy()
            num_blocks = min(len(ids), math.ceil((matrix.size + 1) / block_values))
            for rows in np.array_split(np.arange(len(ids)), num_blocks):
                arrays = ids[rows], *_quantise(matrix[rows], cell_bits), matrix[rows]
                blobs = {
                    name: [to_blob(array)]
                    for name, array in zip(_BLOCK_COLUMNS, arrays, strict=True)
                }
                yield pa.record_batch({"integral": [matrix.dtype.kind == "i"], **blobs})


def _quantise(matrix: np.ndarray, cell_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin each dimension by quantile. Cell ``c`` spans boundaries ``c`` to ``c + 1``."""
    num_rows, num_cells = len(matrix), 1 << cell_bits
    order = np.argsort(matrix, axis=0)
    cell_by_rank = np.arange(num_rows) * num_cells // num_rows
    first_ranks = np.searchsorted(cell_by_rank, np.arange(num_cells + 1)).clip(
        max=num_rows - 1
    )
    cells = np.empty(matrix.shape, np.uint8)
    np.put_along_axis(cells, order, cell_by_rank[:, None], axis=0)
    return (
        np.take_along_axis(matrix, order[first_ranks], axis=0).astype(np.float64),
        cells,
    )


class VABlock:
    """One block of a vector-approximation file, loaded with or without its exact vectors."""

    def __init__(
        self,
        ids: np.ndarray,
        boundaries: np.ndarray,
        cells: np.ndarray,
        exact: np.ndarray | None = None,
    ) -> None:
        self.ids, self._exact = ids, exact
        low = np.take_along_axis(boundaries[:-1], cells, axis=0)
        high = np.take_along_axis(boundaries[1:], cells, axis=0)
        # Widen the cells by more than any rounding error so that the bounds always hold.
        tolerance = (
            (cells.shape[1] + 8) * 2.0**-51 * np.maximum(np.abs(low), np.abs(high))
        )
        self._centres = (low + high) / 2
        self._radii = (high - low) / 2 + tolerance

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute lower and upper score bounds from each vector's cells, one row per query."""
        dim = min(queries.shape[1], self._centres.shape[1])
        queries = queries[:, :dim].astype(np.float64)
        approx_scores = queries @ self._centres[:, :dim].T
        max_error = np.abs(queries) @ self._radii[:, :dim].T
        return approx_scores - max_error, approx_scores + max_error

    def match_bounds(
        self, ids: np.ndarray, queries: np.ndarray, kind: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return :meth:`bounds` clipped to the range of ``kind``, with self-matches set to -inf."""
        bounds = self.bounds(queries)
        limit = -float(_lowest(kind))
        is_self_match = ids[:, None] == self.ids
        for bound in bounds:
            bound.clip(-limit, limit, out=bound)
            bound[is_self_match] = -np.inf
        return bounds

    def scores(
        self, queries: np.ndarray, rows: np.ndarray, kind: np.dtype
    ) -> np.ndarray:
        """Score each query against the exact vectors indexed by its row of ``rows``."""
        dim = min(queries.shape[1], self._exact.shape[1])
        factors = queries[:, None, :dim].astype(kind), self._exact[rows, :dim].astype(
            kind
        )
        max_magnitudes = (
            max(float(f.max(initial=0)), -float(f.min(initial=0))) for f in factors
        )
        if kind == np.int64 and math.prod(max_magnitudes) * dim >= 2.0**62:
            unclipped = (factors[0].astype(object) * factors[1].astype(object)).sum(
                axis=2
            )
            return unclipped.clip(-_LONG_MAX, _LONG_MAX).astype(kind)
        return (factors[0] * factors[1]).sum(axis=2)


class TopKMatches:
    """Tracks each query's top ``k`` matches, lowest first, ignoring scores below ``min_score``."""

    def __init__(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        kind: np.dtype,
        min_score: np.ndarray | float = -np.inf,
    ) -> None:
        self._query_ids = ids
        self._queries = queries
        self._k = k
        self._unfilled = _lowest(kind)
        self._assured = np.broadcast_to(min_score, len(ids))
        self._scores = np.full((len(ids), k), self._unfilled, kind)
        self._ids = np.zeros((len(ids), k), np.int64)

    def search(self, block: VABlock, query_indices: np.ndarray | None = None) -> None:
        """Search a block for the queries at ``query_indices``, or for all queries by default."""
        query_indices = (
            np.arange(len(self._queries)) if query_indices is None else query_indices
        )
        for chunk in _iter_chunks(
            query_indices, max(len(block.ids), self._k * self._queries.shape[1])
        ):
            self._search_some(block, chunk)

    def table(self) -> pa.Table:
        is_match = (self._scores != self._unfilled) & (
            self._scores >= self._assured[:, None]
        )
        query_ids = np.repeat(self._query_ids, is_match.sum(axis=1))
        return pa.table(
            [query_ids, self._ids[is_match], self._scores[is_match]], _RESULT_COLUMNS
        )

    def _to_reach(self, query_indices: np.ndarray) -> np.ndarray:
        return np.maximum(self._scores[query_indices, 0], self._assured[query_indices])

    def _search_some(self, block: VABlock, query_indices: np.ndarray) -> None:
        order, upper_bounds = self._reading_order(block, query_indices)
        active = np.arange(len(query_indices))
        for start in range(0, order.shape[1], self._k):
            active = active[
                upper_bounds[active, start] >= self._to_reach(query_indices[active])
            ]
            if not len(active):
                return
            self._read(
                block, query_indices[active], order[active, start : start + self._k]
            )

    def _reading_order(
        self, block: VABlock, query_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate rows and their upper bounds, sorted by descending upper bound."""
        queries = self._query_ids[query_indices], self._queries[query_indices]
        lower_bounds, upper_bounds = block.match_bounds(*queries, self._scores.dtype)
        kth = max(0, len(block.ids) - self._k)
        thresholds = np.maximum(
            np.partition(lower_bounds, kth, axis=1)[:, kth],
            self._to_reach(query_indices),
        )
        num_candidates = max(1, (upper_bounds >= thresholds[:, None]).sum(axis=1).max())

        rows = np.argpartition(upper_bounds, -num_candidates, axis=1)[
            :, -num_candidates:
        ]
        order = np.argsort(-np.take_along_axis(upper_bounds, rows, axis=1), axis=1)
        rows = np.take_along_axis(rows, order, axis=1)
        return rows, np.take_along_axis(upper_bounds, rows, axis=1)

    def _read(
        self, block: VABlock, query_indices: np.ndarray, rows: np.ndarray
    ) -> None:
        scores = block.scores(self._queries[query_indices], rows, self._scores.dtype)
        scores[block.ids[rows] == self._query_ids[query_indices, None]] = self._unfilled
        scores = np.hstack([self._scores[query_indices], scores])
        ids = np.hstack([self._ids[query_indices], block.ids[rows]])
        top_indices = np.lexsort((~ids, scores), axis=1)[:, -self._k :]
        self._scores[query_indices] = np.take_along_axis(scores, top_indices, axis=1)
        self._ids[query_indices] = np.take_along_axis(ids, top_indices, axis=1)


def _lowest(kind: np.dtype) -> int | float:
    return -_LONG_MAX - 1 if kind == np.int64 else -np.inf


def _iter_chunks(indices: np.ndarray, values_per_row: int) -> Iterator[np.ndarray]:
    chunk_size = max(1, _MAX_BOUNDS_PER_CHUNK // values_per_row)
    return (
        indices[start : start + chunk_size]
        for start in range(0, len(indices), chunk_size)
    )


def _iter_blocks(stripe: pa.Table) -> Iterator[VABlock]:
    columns = (stripe[name] for name in _BLOCK_COLUMNS if name in stripe.column_names)
    return (VABlock(*map(from_blob, blobs)) for blobs in zip(*columns, strict=True))


def _scan_tile(
    stripe: pa.Table, batch: pa.Table, k: int, kind: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` lower bounds (``worst``) and ``blocks`` that may reach them."""
    for rows, queries in _iter_matrices_by_dimension(batch):
        ids = rows["id"].to_numpy()
        top_lower = np.full((len(ids), k), -np.inf)
        max_upper = np.empty((len(ids), len(stripe)))
        for block_index, block in enumerate(_iter_blocks(stripe)):
            for chunk in _iter_chunks(np.arange(len(ids)), len(block.ids) + k):
                bounds = block.match_bounds(ids[chunk], queries[chunk], kind)
                top_lower[chunk] = np.partition(
                    np.hstack([top_lower[chunk], bounds[0]]), -k
                )[:, -k:]
                max_upper[chunk, block_index] = bounds[1].max(axis=1)

        is_candidate = max_upper >= top_lower.min(axis=1, keepdims=True)
        fields = (
            stripe["block"].to_numpy()[is_candidate.nonzero()[1]],
            max_upper[is_candidate],
        )
        blocks = pa.StructArray.from_arrays(fields, ["block", "best"])
        list_columns = (
            pa.ListArray.from_arrays(k * np.arange(len(ids) + 1), top_lower.ravel()),
            pa.ListArray.from_arrays(
                np.append(0, is_candidate.sum(axis=1).cumsum()), blocks
            ),
        )
        yield pa.record_batch([ids, *list_columns], schema=_SCAN_SCHEMA)


def _refine_tile(stripe: pa.Table, batch: pa.Table, k: int, kind: np.dtype) -> pa.Table:
    results = [
        pa.table(
            [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, kind)],
            _RESULT_COLUMNS,
        )
    ]
    for rows, queries in _iter_matrices_by_dimension(batch):
        matches = TopKMatches(
            rows["id"].to_numpy(), queries, k, kind, rows["assured"].to_numpy()
        )
        candidates = rows["blocks"].combine_chunks()
        query_indices = pc.list_parent_indices(candidates).to_numpy()
        block_ids = candidates.flatten().to_numpy()
        for block_id, block in zip(
            stripe["block"].to_numpy(), _iter_blocks(stripe), strict=True
        ):
            matches.search(block, query_indices[block_ids == block_id])
        results.append(matches.table())
    return pa.concat_tables(results)
