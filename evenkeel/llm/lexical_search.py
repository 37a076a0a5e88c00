"""Exact term-at-a-time BM25 ranking with accumulator pruning (Moffat and Zobel, 1996).

The index is sharded by document, without a shuffle, so frequent terms do not cause skew. A search
keeps only the postings of the query terms. Statistics are computed over the whole corpus, and each
task then ranks one stripe (a group of shards) against one batch of queries.

Query terms are processed rarest first. New accumulators are created only while the remaining terms
could give an unseen document the current kth best score. After that, the long posting lists of
common terms are only probed for the remaining candidates, so their final scores are exact.

A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
Scores are integers, so they do not depend on summation order.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    ln,
    regexp_extract_all,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from evenkeel.llm.rows import valid_utf8_or_empty
from evenkeel.llm.terms import (
    SHARD_BYTES,
    as_list,
    build_csr_matrix,
    shards,
    split_terms,
)
from evenkeel.llm.tiles import Grid, top_k_per_query
from evenkeel.llm.workers import use_small_batches
from evenkeel.operators.joins import join_lookup
from evenkeel.sources.workspace import LARGE_ROW_PARQUET_OPTIONS, materialize, store

# Bound task memory by limiting postings per stripe, and query terms plus results per batch.
STRIPE_POSTINGS = 1 << 20
BATCH_ROWS = 1 << 18

# Terms are delimited by non-alphanumeric ASCII characters.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# Sentinel that never occurs as a real term. It marks a shard's header row, which stores document
# ids in ``docs`` and document lengths in ``counts``.
_HEADER_TERM = ""
_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "size": pa.int32(),
        "docs": pa.list_(pa.int64()),
        "counts": pa.list_(pa.int32()),
    }
)
_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25: an IDF weight (scaled by 1e3) times a TF impact (scaled by 1e6)."""

    k1_tenths: int = 8
    b_percent: int = 90

    def weight(self, doc_freq: Column, documents: int) -> Column:
        return floor(1000 * ln(lit(2.0 * documents + 2) / (2 * doc_freq + 1)))

    def dampers(
        self, lengths: np.ndarray, documents: int, total_length: int
    ) -> np.ndarray:
        """Return each document's length normalisation term for the impact denominator."""
        # Use Python integers, because length times document count can overflow 64 bits.
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * documents) // total_length
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )

    def impacts(self, term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        term_freqs = term_freqs.astype(np.int64)
        return 10**9 * term_freqs // (1000 * term_freqs + length_norms)


class Postings(NamedTuple):
    """A term's posting list: documents in ascending order, their impacts and the maximum impact."""

    docs: np.ndarray
    impacts: np.ndarray
    top_impact: int


def build_index(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Build an inverted index without truncating texts. Materialize it for repeated searches.

    Each row is the posting list of one ``term`` in one ``shard``: shard-local document indices
    (``docs``), document frequency (``size``) and term frequencies (``counts``). Input rows with a
    null id, null text or no terms are skipped. Duplicate rows are indexed as separate documents,
    and other columns are ignored.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(
        col(id_column).cast("bigint"), valid_utf8_or_empty(text_column)
    ).toDF("id", "text")
    build_shards = partial(_build_index_shards, shard_bytes=shard_bytes)
    return texts.where(col("id").isNotNull()).mapInArrow(
        build_shards, from_arrow_schema(_INDEX_SCHEMA)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "query_id",
    text_column: str = "text",
    scoring: Bm25 = Bm25(),
    stripe_postings: int = STRIPE_POSTINGS,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Return the top ``k`` documents per query as ``query_id``, ``rank``, ``doc_id`` and ``score``.

    Ranks start at 1. Only positive scores are returned, and ties go to the smaller document id.
    Query terms are deduplicated, and rows with the same id form one query. Queries with a null id,
    null text or no indexed terms return no rows. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = queries.sparkSession
    is_header = col("term") == _HEADER_TERM
    query_terms = store(_extract_query_terms(queries, id_column, text_column))
    lookup_terms = query_terms.rows.select("term").union(
        spark.range(1).select(lit(_HEADER_TERM))
    )
    postings = store(
        join_lookup(index, materialize(lookup_terms.distinct()), ["term"], "semi"),
        LARGE_ROW_PARQUET_OPTIONS,
    ).rows

    shard_length = aggregate(
        "counts", lit(0).cast("bigint"), lambda total, count: total + count
    )
    header_stats = (when(is_header, value) for value in (1, col("size"), shard_length))
    sums = (coalesce(F.sum(value), lit(0)) for value in (*header_stats, "size"))
    shard_count, doc_count, total_length, posting_count = postings.agg(*sums).first()
    weight = scoring.weight(F.sum("size"), doc_count).alias("weight")
    weights = (
        postings.where(~is_header).groupBy("term").agg(weight).where(col("weight") > 0)
    )
    weighted_terms = store(join_lookup(query_terms.rows, weights, ["term"]))
    query_terms.discard()

    def rank_tile(stripe: pa.Table, batch: pa.Table) -> pa.Table:
        if not (len(stripe) and len(batch)):
            return _MATCHES_SCHEMA.empty_table()
        return _Stripe(stripe, scoring, doc_count, total_length).rank(batch, k)

    estimated_rows = (
        weighted_terms.count
        + k * weighted_terms.rows.select("query_id").distinct().count()
    )
    grid = Grid.of(
        spark, posting_count / stripe_postings, estimated_rows / batch_rows, shard_count
    )
    tiles = grid.tiles(postings, "shard", weighted_terms.rows, "query_id")
    matches = tiles.applyInArrow(rank_tile, from_arrow_schema(_MATCHES_SCHEMA))
    top_matches = top_k_per_query(matches, k, desc("score"), "doc_id")
    return top_matches.select("query_id", "rank", "doc_id", "score")


def score_top_k_candidates(
    terms: Sequence[tuple[int, Postings]], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate documents and exact scores, including all that reach the kth best score.

    ``terms`` contains one ``(weight, postings)`` pair per query term.
    """
    docs = np.empty(0, np.int64)
    scores = np.empty(0, np.int64)
    max_remaining_score = sum(
        weight * postings.top_impact for weight, postings in terms
    )
    for weight, postings in sorted(terms, key=lambda term: -term[0]):
        threshold = np.partition(scores, -k)[-k] if len(scores) >= k else 0
        # An unseen document that can only tie the threshold may still win the tie-break on id.
        if max_remaining_score >= threshold:
            previous_docs = docs
            docs = np.union1d(docs, postings.docs)
            previous_scores = scores
            scores = np.zeros(len(docs), np.int64)
            scores[docs.searchsorted(previous_docs)] = previous_scores
        else:
            can_reach_top_k = scores + max_remaining_score >= threshold
            docs = docs[can_reach_top_k]
            scores = scores[can_reach_top_k]
        positions = np.minimum(postings.docs.searchsorted(docs), len(postings.docs) - 1)
        scores += (
            weight * postings.impacts[positions] * (postings.docs[positions] == docs)
        )
        max_remaining_score -= weight * postings.top_impact
    return docs, scores


class _Stripe:
    """A group of index shards, merged into one posting list per term."""

    def __init__(
        self, rows: pa.Table, scoring: Bm25, documents: int, total_length: int
    ) -> None:
        rows = rows.sort_by([("term", "ascending"), ("shard", "ascending")])
        shard_ids = rows["shard"].to_numpy()
        sizes = rows["size"].to_numpy()
        docs, counts = (
            pc.list_flatten(rows[name]).to_numpy() for name in ("docs", "counts")
        )
        row_offsets = np.append(0, sizes.cumsum())
        terms = pc.run_end_encode(rows["term"].combine_chunks())
        term_ends = row_offsets[terms.run_ends.to_numpy()]

        # Header rows sort first, so a document's index in the stripe is also its array position.
        header_count = terms.run_ends[0].as_py()
        self._ids = docs[: term_ends[0]]
        length_norms = scoring.dampers(counts[: term_ends[0]], documents, total_length)
        shard_offsets = row_offsets[
            shard_ids[:header_count].searchsorted(shard_ids[header_count:])
        ]
        doc_indices = docs[term_ends[0] :] + np.repeat(
            shard_offsets, sizes[header_count:]
        )
        impacts = scoring.impacts(counts[term_ends[0] :], length_norms[doc_indices])
        spans = map(slice, term_ends[:-1] - term_ends[0], term_ends[1:] - term_ends[0])
        self._postings = {
            term: Postings(doc_indices[span], impacts[span], int(impacts[span].max()))
            for term, span in zip(terms.values.to_pylist()[1:], spans, strict=True)
        }

    def rank(self, batch: pa.Table, k: int) -> pa.Table:
        queries = batch.group_by("query_id").aggregate(
            [("weight", "list"), ("term", "list")]
        )
        matches = [np.empty((3, 0), np.int64)]
        for query in queries.to_pylist():
            query_terms = zip(
                query["weight_list"], map(self._postings.get, query["term_list"])
            )
            docs, scores = score_top_k_candidates(
                [term for term in query_terms if term[1] is not None], k
            )
            top_indices = np.lexsort((self._ids[docs], -scores))[:k]
            query_ids = np.full(len(top_indices), query["query_id"])
            matches.append(
                np.stack([query_ids, self._ids[docs[top_indices]], scores[top_indices]])
            )
        return pa.table(list(np.hstack(matches)), schema=_MATCHES_SCHEMA)


def _build_index_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(
        shard: int, terms: pa.Array, docs: pa.Array, counts: pa.Array
    ) -> pa.RecordBatch:
        columns = np.full(len(terms), shard), terms, docs.value_lengths(), docs, counts
        return pa.record_batch(list(columns), _INDEX_SCHEMA.names).cast(_INDEX_SCHEMA)

    for shard, batch in shards(batches, shard_bytes):
        tokens = split_terms(batch["text"], _NORMALISATION_TABLE)
        lengths = np.bincount(tokens.texts, minlength=len(batch))
        doc_indices = np.cumsum(lengths > 0) - 1
        offsets, *values = build_csr_matrix(
            tokens.terms, doc_indices[tokens.texts], len(tokens.vocabulary)
        )
        header = (
            as_list(column[lengths > 0]) for column in (batch["id"].to_numpy(), lengths)
        )
        yield to_record_batch(shard, pa.array([_HEADER_TERM]), *header)
        postings = (pa.ListArray.from_arrays(offsets, column) for column in values)
        yield to_record_batch(shard, tokens.vocabulary, *postings)


def _extract_query_terms(
    queries: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    lowercased = translate(
        valid_utf8_or_empty(text_column), string.ascii_uppercase, string.ascii_lowercase
    )
    terms = explode(regexp_extract_all(lowercased, lit(_TERM_PATTERN), 0))
    query_terms = queries.select(col(id_column).cast("bigint"), terms).toDF(
        "query_id", "term"
    )
    return query_terms.where(col("query_id").isNotNull()).distinct()
