"""Build a sparse document-term matrix from a corpus, in compressed sparse row (CSR) shards.

Texts are read once and never shuffled. Each shard first counts its words using shard-local ids.
Only its distinct words are shuffled, hash-partitioned into dictionary buckets, so a word that
appears in every document is sent once per shard. The local ids are then remapped to the global ids
that the buckets assign.

Words are separated by ASCII whitespace and are case-sensitive.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    inline,
    lit,
    pmod,
    transform,
)
from pyspark.sql.types import ArrayType, StructType

from evenkeel.llm.blobs import from_blob, to_blob
from evenkeel.llm.rows import valid_utf8_or_empty
from evenkeel.llm.terms import (
    SHARD_BYTES,
    as_list,
    build_csr_matrix,
    rebatch,
    shards,
    split_terms,
)
from evenkeel.llm.workers import use_small_batches
from evenkeel.sources.workspace import LARGE_ROW_PARQUET_OPTIONS, store

# Approximate number of shard vocabulary entries per dictionary bucket, which bounds its memory.
WORDS_PER_BUCKET = 1 << 20

_CSR_COLUMNS = ("offsets", "columns", "counts")
_COMPRESSED_WRITE_OPTIONS = {**LARGE_ROW_PARQUET_OPTIONS, "compression": "zstd"}


@dataclass(frozen=True)
class TermMatrix:
    """A sharded document-term matrix and its dictionary.

    ``dictionary`` maps each ``word`` in the corpus to a unique, nearly contiguous ``column`` id.

    Each row of ``shards`` holds a batch of documents, with their passthrough values in ``rows``.
    Document ``i`` has the ``columns`` and ``counts`` in the slice ``offsets[i]:offsets[i + 1]``.
    """

    dictionary: DataFrame
    shards: DataFrame

    def row_totals(self) -> DataFrame:
        """Return each document's passthrough ``row``, ``row_sum`` and ``nonzero`` entry count."""

        @arrow_udf("array<struct<row_sum: bigint, nonzero: bigint>>")
        def compute_totals(offsets: pa.Array, counts: pa.Array) -> pa.Array:
            def compute_shard_totals(
                offsets: pa.ListScalar, counts: pa.ListScalar
            ) -> pa.Array:
                indptr = offsets.values.to_numpy().astype(np.int64)
                sums = np.diff(np.append(0, counts.values.to_numpy().cumsum())[indptr])
                totals = pa.StructArray.from_arrays(
                    [sums, np.diff(indptr)], ["row_sum", "nonzero"]
                )
                return as_list(totals)

            return pa.concat_arrays(list(map(compute_shard_totals, offsets, counts)))

        per_shard = self.shards.select(
            "rows", compute_totals("offsets", "counts").alias("totals")
        )
        per_document = per_shard.select(inline(arrays_zip("rows", "totals")))
        return per_document.select(col("rows").alias("row"), "totals.*")


def build_term_matrix(
    docs: DataFrame,
    passthrough: Column,
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
    bucket_words: int = WORDS_PER_BUCKET,
) -> TermMatrix:
    """Count the words in texts of any length, keeping ``passthrough`` (e.g. an id) with each row.

    Every row of ``docs`` becomes a matrix row, including duplicates. A null or empty text produces
    a row with no entries. Empty input produces no shards and an empty dictionary.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(
        passthrough.alias("row"), valid_utf8_or_empty(text_column).alias("text")
    )
    csr_ddl = ", ".join(f"{name} binary" for name in _CSR_COLUMNS)
    schema = StructType.fromDDL(
        f"shard bigint, size bigint, words array<string>, {csr_ddl}"
    )
    schema.add("rows", ArrayType(texts.schema["row"].dataType))
    local_counts = store(
        texts.mapInArrow(partial(_count_terms, shard_bytes=shard_bytes), schema),
        _COMPRESSED_WRITE_OPTIONS,
    ).rows

    (num_words,) = local_counts.agg(F.sum("size")).first()
    assignments = store(
        _assign_word_columns(local_counts, math.ceil((num_words or 1) / bucket_words)),
        _COMPRESSED_WRITE_OPTIONS,
    ).rows
    dictionary = assignments.select(inline(arrays_zip("new_words", "new_columns")))

    counts = local_counts.select("shard", "rows", *_CSR_COLUMNS).groupBy("shard")
    id_mappings = assignments.select("shard", "places", "columns").groupBy("shard")
    schema = StructType.fromDDL(
        "offsets array<int>, columns array<bigint>, counts array<int>"
    )
    matrix = counts.cogroup(id_mappings).applyInArrow(
        _remap_shard_columns, schema.add(local_counts.schema["rows"])
    )
    return TermMatrix(dictionary.toDF("word", "column"), matrix)


def _count_terms(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for shard, batch in shards(batches, shard_bytes):
        occurrences = split_terms(batch["text"])
        csr = build_csr_matrix(occurrences.texts, occurrences.terms, len(batch))
        blobs = (
            [to_blob(array.astype(np.min_scalar_type(array.max(initial=0))))]
            for array in csr
        )
        vocab_fields = [len(occurrences.vocabulary)], as_list(occurrences.vocabulary)
        names = ["shard", "size", "words", *_CSR_COLUMNS, "rows"]
        yield pa.record_batch(
            [[shard], *vocab_fields, *blobs, as_list(batch["row"])], names
        )


def _assign_word_columns(local_counts: DataFrame, num_buckets: int) -> DataFrame:
    """Map local word ids (``places``) to global ids (``columns``), per shard and bucket."""

    def split_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, words, bucket_ids in zip(*batch.columns, strict=True):
                local_ids = np.argsort(
                    bucket_ids.values.to_numpy(), kind="stable"
                ).astype(np.int32)
                buckets, starts = np.unique(
                    bucket_ids.values.to_numpy()[local_ids], return_index=True
                )
                offsets = np.append(starts, len(local_ids)).astype(np.int32)
                arrays = local_ids, words.values.take(local_ids)
                lists = (pa.ListArray.from_arrays(offsets, array) for array in arrays)
                names = ["bucket", "shard", "places", "words"]
                yield pa.record_batch(
                    [buckets, pa.repeat(shard, len(buckets)), *lists], names
                )

    def assign_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign global ids while streaming a bucket, keeping only its distinct words in memory."""
        vocab = []
        for batch in rebatch(batches, SHARD_BYTES):
            bucket = batch["bucket"][0].as_py()
            words = batch["words"]
            num_seen = sum(map(len, vocab))
            encoded = pa.concat_arrays([*vocab, words.flatten()]).dictionary_encode()
            vocab = [encoded.dictionary]
            columns = np.arange(len(encoded.dictionary)) * num_buckets + bucket
            # Words first seen in this batch are emitted on its last row.
            new_offsets = np.append(
                np.zeros(len(batch)), len(columns) - num_seen
            ).astype(np.int32)
            list_parts = {
                "columns": (
                    words.offsets,
                    columns[encoded.indices[num_seen:].to_numpy()],
                ),
                "new_words": (new_offsets, encoded.dictionary[num_seen:]),
                "new_columns": (new_offsets, columns[num_seen:]),
            }
            lists = {
                name: pa.ListArray.from_arrays(*parts)
                for name, parts in list_parts.items()
            }
            yield pa.record_batch(
                {"shard": batch["shard"], "places": batch["places"], **lists}
            )

    bucket_ids = transform("words", lambda word: pmod(F.hash(word), lit(num_buckets)))
    bucketed = local_counts.select(
        "shard", "words", bucket_ids.alias("chosen")
    ).mapInArrow(
        split_by_bucket,
        "bucket int, shard bigint, places array<int>, words array<string>",
    )
    mapping_ddl = "shard bigint, places array<int>, columns array<bigint>"
    new_words_ddl = "new_words array<string>, new_columns array<bigint>"
    return bucketed.groupBy("bucket").applyInArrow(
        assign_ids, f"{mapping_ddl}, {new_words_ddl}"
    )


def _remap_shard_columns(shard: pa.Table, answers: pa.Table) -> pa.Table:
    local_ids, global_ids = (
        pc.list_flatten(answers[name]).to_numpy() for name in ("places", "columns")
    )
    local_to_global = np.empty(len(local_ids), np.int64)
    local_to_global[local_ids] = global_ids
    offsets, local_columns, counts = (
        from_blob(shard[name][0]) for name in _CSR_COLUMNS
    )
    csr = (
        offsets.astype(np.int32),
        local_to_global[local_columns],
        counts.astype(np.int32),
    )
    return pa.table([*map(as_list, csr), shard["rows"]], [*_CSR_COLUMNS, "rows"])
