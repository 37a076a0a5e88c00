"""Exact deduplication by two-pass Bloom filtering.

The first pass inserts each text's hash into a counting Bloom filter whose counters saturate at two.
The second pass probes the filter: if any of a text's counters is below two, the text is guaranteed
to be unique and its row skips the shuffle. Only the remaining candidates are shuffled and compared
by SHA-256.

The counters scale with the corpus and stay distributed across tasks. Only saturated counters are
folded into the size-limited broadcast filter, so unique texts use almost none of its capacity.

Texts are compared without normalization, and nulls are treated as empty. Each duplicate group keeps
the row with the largest ID. Null IDs rank lowest, and exactly one row is kept when IDs tie.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from evenkeel.llm.bloom import (
    BLOCK_BITS,
    MAX_FILTER_BYTES,
    WORD_COLUMNS,
    BloomFilter,
    locate_key_bits,
    get_block_count,
)
from evenkeel.llm.rows import pack_row, row_tiebreak, text_or_empty, unpack_row
from evenkeel.operators.joins import join_lookup
from evenkeel.sources.workspace import materialize

# Partial filters are merged in segments of this many counters to distribute the merge across tasks.
_SEGMENT_SIZE = 1 << 18
# At this ratio, hash collisions saturate about one counter per eight keys.
_COUNTERS_PER_KEY = 64


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the ID, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are read once and never truncated or shuffled. Other columns are ignored, and empty input
    gives empty output.
    """
    # Row numbers only break ties between duplicate rows. Materializing keeps them stable on retry.
    rank = struct(
        col(id_column).alias("id"), monotonically_increasing_id().alias("number")
    )
    digest = sha2(text_or_empty(text_column), 256)
    digests = materialize(
        docs.select(rank.alias("rank"), unhex(digest).alias("digest"))
    )
    candidates, unique = build_duplicate_key_filter(
        digests, "digest", max_filter_bytes
    ).split(digests, "digest")

    groups = candidates.groupBy("digest").agg(
        F.max("rank").alias("best"), count("*").alias("size")
    )
    singletons = unique.withColumns({"best": col("rank"), "size": lit(1)})
    return (
        join_lookup(candidates, groups, ["digest"])
        .unionByName(singletons)
        .select(
            col("rank.id").alias(id_column),
            col("best.id").alias("keep_id"),
            col("size").alias("group_size"),
            (col("rank.number") == col("best.number")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Deduplicate by text, keeping all columns. Each task shuffles at most one copy of a text."""
    text = text_or_empty(text_column)
    rows = pack_row(docs, id=col(id_column), hash=xxhash64(text), text=text)
    candidates, unique = build_duplicate_key_filter(
        rows, "hash", max_filter_bytes
    ).split(rows, "hash")
    max_id_row = max_by("row", struct("id", row_tiebreak())).alias("row")
    deduplicated = candidates.groupBy(sha2("text", 256)).agg(max_id_row)
    return unpack_row(unique.select("row").union(deduplicated.select("row")))


def build_duplicate_key_filter(
    df: DataFrame, key: str, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter that matches every duplicate key, with a few false positives."""
    key_count = df.count()
    block_count = get_block_count(key_count, max_bytes)
    fold_factor = max(
        1, math.ceil(key_count * _COUNTERS_PER_KEY / (block_count * BLOCK_BITS))
    )
    block, bits = locate_key_bits(key, fold_factor * block_count)
    counter_ids = array(
        *(block * BLOCK_BITS + 64 * word + bit for word, bit in enumerate(bits))
    )
    saturated = (
        df.select(counter_ids.alias("counters"))
        .mapInArrow(_build_sparse_counters, "stretch bigint, touched binary")
        .repartition("stretch")
        .sortWithinPartitions("stretch")
        .mapInArrow(
            _merge_counters,
            ", ".join(f"{name} bigint" for name in ("_block", *WORD_COLUMNS)),
        )
    )
    folded = saturated.groupBy((col("_block") % block_count).alias("_block"))
    blocks = folded.agg(*(bit_or(word).alias(word) for word in WORD_COLUMNS))
    return BloomFilter(materialize(blocks), block_count)


def _build_sparse_counters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a sparse filter per batch, listing each non-zero counter once, or twice if saturated."""
    for batch in batches:
        counter_ids, counts = np.unique(
            batch["counters"].flatten().to_numpy(), return_counts=True
        )
        segment_ids, offsets = np.divmod(
            np.repeat(counter_ids, np.minimum(counts, 2)), _SEGMENT_SIZE
        )
        unique_segments, starts = np.unique(segment_ids, return_index=True)
        packed_offsets = [
            chunk.tobytes() for chunk in np.split(offsets.astype("<u4"), starts)[1:]
        ]
        yield pa.record_batch(
            {
                "stretch": unique_segments,
                "touched": pa.array(packed_offsets, pa.binary()),
            }
        )


def _merge_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the sparse filters for each segment and set a bit for each saturated counter."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for segment_id, segment_rows in groupby(rows, itemgetter("stretch")):
        counts = np.zeros(_SEGMENT_SIZE, np.int64)
        for row in segment_rows:
            np.add.at(counts, np.frombuffer(row["touched"], "<u4"), 1)
        words = (
            np.packbits(counts > 1, bitorder="little")
            .view("<i8")
            .reshape(-1, len(WORD_COLUMNS))
        )
        nonzero_blocks = np.flatnonzero(words.any(axis=1))
        yield pa.record_batch(
            [segment_id * len(words) + nonzero_blocks, *words[nonzero_blocks].T],
            ["_block", *WORD_COLUMNS],
        )
