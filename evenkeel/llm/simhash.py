"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

Text is split into words on ASCII whitespace, with A to Z lowercased. Each word shingle is joined
with spaces and hashed with XXH64. A fingerprint bit is set if it is set in more than half of the
hashes. Documents whose fingerprints are within a small Hamming distance share an edge, and the
connected components are the near-duplicate clusters. The covering masks never miss an edge.

A text with fewer words than the shingle size forms a single shingle. A null text, or one with no
words, has fingerprint zero and is clustered like any other. A cluster's id is null only if all of
its documents have null ids.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_list, count

from evenkeel.llm.bloom import BloomFilter
from evenkeel.llm.hamming import BUCKET_SIZE, buckets, covering_masks
from evenkeel.llm.rows import (
    row_key,
    deduplicate_by_key,
    pack_row,
    text_or_empty,
    unpack_row,
)
from evenkeel.llm.workers import use_small_batches
from evenkeel.operators.components import connected_components
from evenkeel.operators.joins import join_lookup
from evenkeel.sources.workspace import materialize, store

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Bound task memory by limiting how many words of a text, and how many buckets, are handled at once.
_WORDS_AT_ONCE = 1 << 17
_BUCKETS_PER_BATCH = 256


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` and ``component_id`` (its cluster's smallest id).

    Long texts are not truncated: every shingle contributes to the fingerprint. Other columns are
    ignored, and empty input produces an empty result.
    """
    clustered = _cluster_documents(
        docs, id_column, text_column, shingle_words, max_distance
    )
    return clustered.select(
        col("document.id").alias(id_column),
        "fingerprint",
        coalesce("head", "document")["id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, with all of its columns.

    Documents that belong to no cluster pass through without a shuffle.
    """
    clustered = _cluster_documents(
        docs, id_column, text_column, shingle_words, max_distance
    )
    members = store(clustered.where(col("head").isNotNull()).select("document", "head"))
    to_drop = (
        members.rows.where(col("document") != col("head")).select("document").distinct()
    )

    packed = pack_row(docs, document=row_key(id_column, text_column))
    candidates, unique_docs = BloomFilter.of(members, "document").split(
        packed, "document"
    )
    canonical = deduplicate_by_key(candidates, "document").join(
        to_drop, "document", "left_anti"
    )
    return unpack_row(unique_docs.unionByName(canonical))


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a non-null text as a signed 64-bit integer."""

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Find the connected components of a materialized table of distinct fingerprints."""
    candidates = (
        buckets(fingerprints, covering_masks, max_distance, bucket_size)
        # Nearly all buckets have one member, so map-side aggregation would gain nothing.
        .repartition("bucket")
        .groupBy("bucket")
        .agg(collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )
    edges = candidates.mapInArrow(
        partial(_links, max_distance=max_distance), "a bigint, b bigint"
    )
    return connected_components(edges)


def _cluster_documents(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each ``document``, its ``fingerprint`` and its cluster's ``head`` (null if unique)."""
    use_small_batches(docs.sparkSession)
    simhash = fingerprint(text_or_empty(text_column), shingle_words).alias(
        "fingerprint"
    )
    doc_fingerprints = materialize(
        docs.select(row_key(id_column, text_column).alias("document"), simhash)
    )
    # Deduplicate fingerprints so that each is searched once, however many documents share it.
    aggregates = F.min("document").alias("head"), count("*").alias("size")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(*aggregates)
    )

    components = cluster_fingerprints(distinct_fingerprints, max_distance)
    component_lookup = components.select(col("node").alias("fingerprint"), "component")
    clustered = (
        distinct_fingerprints.join(component_lookup, "fingerprint", "left")
        .where((col("size") > 1) | col("component").isNotNull())
        .select(
            "fingerprint",
            "head",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    clustered = materialize(clustered)
    heads = clustered.groupBy("component").agg(F.min("head").alias("head"))
    head_lookup = join_lookup(clustered.drop("head"), heads, ["component"]).drop(
        "component"
    )
    return join_lookup(doc_fingerprints, head_lookup, ["fingerprint"], "left")


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for shingles in _iter_shingle_chunks(text.lower(), shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(hashes)
    return int(np.packbits(2 * bit_counts > shingle_count).view("<i8")[0])


def _iter_shingle_chunks(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of a text in chunks."""
    words: list[bytes] = []
    chunk_size = max(_WORDS_AT_ONCE, size)
    while chunk := text.split(maxsplit=chunk_size):
        text = chunk.pop() if len(chunk) > chunk_size else b""
        words = words[len(words) - size + 1 :] + chunk
        shifted = (words[offset:] for offset in range(min(size, len(words))))
        yield map(b" ".join, zip(*shifted, strict=False))


def _links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Reduce the buckets' close pairs to at most one edge per member, preserving connectivity."""
    for batch in batches:
        for start in range(0, len(batch), _BUCKETS_PER_BATCH):
            pairs = _close_pairs(
                batch["members"].slice(start, _BUCKETS_PER_BATCH), max_distance
            )
            nodes, endpoints = np.unique(pairs, return_inverse=True)
            roots = nodes[_find_component_roots(len(nodes), *endpoints.reshape(2, -1))]
            yield pa.record_batch(
                {"a": roots[roots != nodes], "b": nodes[roots != nodes]}
            )


def _close_pairs(member_lists: pa.ListArray, max_distance: int) -> np.ndarray:
    members = member_lists.flatten().to_numpy()
    sizes = member_lists.value_lengths().to_numpy()
    bucket_end = np.repeat(sizes.cumsum(), sizes)
    left, pairs = np.arange(len(members)), []
    for offset in range(1, sizes.max()):
        left = left[left + offset < bucket_end[left]]
        distances = np.bitwise_count(
            (members[left] ^ members[left + offset]).view(np.uint64)
        )
        matches = left[distances <= max_distance]
        pairs.append(np.stack([members[matches], members[matches + offset]]))
    return np.hstack(pairs)


def _find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Map each node to the smallest node in its connected component, given edges ``(a, b)``."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root
