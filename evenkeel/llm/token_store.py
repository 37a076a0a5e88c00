"""Store token ids in Parquet list columns, laid out for efficient selective reads.

A store is a directory with two tables. ``tokens`` has one row per document, sorted by ascending id
within and across files: ``doc_id``, its ``shard``, its ``begin`` and ``end`` offsets within that
shard, and its ``token_ids``. ``shards`` holds each shard's offset in the global token stream. It is
written last, so a partially written store cannot be read.

Metadata can be read without scanning the token ids. A filter on ``doc_id`` or on a stream range
skips row groups using their statistics and pages using the page index.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from evenkeel.llm.rows import valid_utf8_or_empty
from evenkeel.llm.word_memo import WordTokenCache, encode_whole, chunk_texts
from evenkeel.llm.workers import cache_per_worker, use_small_batches
from evenkeel.schemas import BIGINT, INT, columns

Encoder = Callable[[pa.Array], pa.ListArray]

TOKENS_SCHEMA = columns(
    doc_id=BIGINT, shard=INT, begin=BIGINT, end=BIGINT, token_ids=ArrayType(INT)
)
SHARDS_SCHEMA = columns(shard=INT, shard_start=BIGINT, shard_tokens=BIGINT)


@dataclass(frozen=True)
class StoreLayout:
    """Parquet layout settings. A page is the smallest unit that a selective read must decode."""

    id_encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 1 << 20
    page_rows: int = 256
    compression: str = "snappy"

    def options(self) -> dict[str, object]:
        # Parquet v2 delta-encodes integers when dictionary encoding is disabled.
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.id_encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: StoreLayout = StoreLayout(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode each full text with a ``tokenizers`` file, append ``end_id``, and write a new store.

    No other special tokens are added. A null text encodes to just ``end_id``. Null ids sort last,
    rows with duplicate ids are all stored in a deterministic order, and other columns are ignored.
    Empty input produces an empty store.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    definition = Path(tokenizer_file).read_text("utf-8")
    encoder = cache_per_worker(spark, partial(load_tokenizer, definition))
    texts = docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        valid_utf8_or_empty(text_column).alias("text"),
        spark_partition_id().alias("origin"),
    )
    # Sort first, as text is smaller than its token ids. The last key reduces skew from duplicates.
    sorted_texts = texts.orderBy(asc_nulls_last("doc_id"), xxhash64("text"), "origin")
    tokens = sorted_texts.mapInArrow(
        partial(_encode_shard, encoder=encoder, end_id=end_id), TOKENS_SCHEMA
    )
    tokens.write.options(**layout.options()).parquet(f"{path}/tokens")

    # At most one row per shuffle partition, so an unpartitioned window and a broadcast are safe.
    shard_sizes = (
        _tokens(spark, path).groupBy("shard").agg(F.max("end").alias("shard_tokens"))
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    shard_sizes.withColumn("shard_start", shard_start).write.parquet(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``."""
    return _with_global_offsets(_tokens(spark, path), _read_shards(spark, path))


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Like :func:`read_token_store`, but read only tokens at global offsets ``[start, stop)``."""
    offset = col("shard_start")
    size = col("shard_tokens")
    shards = _read_shards(spark, path).where((offset < stop) & (offset + size > start))
    bounds = shards.agg(
        *(agg_fn(struct("shard", offset)) for agg_fn in (F.min, F.max))
    ).first()
    (first, first_start), (last, last_start) = (bound or (-1, 0) for bound in bounds)

    shard = col("shard")
    ends_after_start = (shard > first) | (shard == first) & (
        col("end") > start - first_start
    )
    begins_before_stop = (shard < last) | (shard == last) & (
        col("begin") < stop - last_start
    )
    overlapping = _with_global_offsets(
        _tokens(spark, path).where(ends_after_start & begins_before_stop), shards
    )

    slice_start = greatest("start", lit(start))
    length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
    ids = F.slice("token_ids", slice_start - col("start") + 1, length)
    trimmed_columns = {"start": slice_start, "n_tokens": length, "token_ids": ids}
    return overlapping.where(length > 0).withColumns(trimmed_columns)


def load_tokenizer(definition: str) -> Encoder:
    """Load a tokenizer from its JSON definition, caching per word when that gives the same ids."""
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: Sequence[str]) -> list[list[int]]:
        # A single-text batch stays on the task's own core, whereas a larger one uses all cores.
        return [
            tokenizer.encode_batch_fast([t], add_special_tokens=False)[0].ids
            for t in texts
        ]

    if not _is_standard_byte_bpe(config):
        return partial(encode_whole, encode)
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return WordTokenCache(
        encode, np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)])
    ).encode


def _is_standard_byte_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with the standard split pattern."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(map(_stays_within_words, config["added_tokens"]))
    )


def _stays_within_words(added_token: dict) -> bool:
    is_context_sensitive = any(
        added_token[key] for key in ("lstrip", "rstrip", "single_word")
    )
    return not is_context_sensitive and not re.search(
        r"^[A-Za-z]|[ ,.\n]", added_token["content"]
    )


def _encode_shard(
    batches: Iterator[pa.RecordBatch], encoder: Callable[[], Encoder], end_id: int
) -> Iterator[pa.RecordBatch]:
    shard_id = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in batches:
        remaining_doc_ids = batch["doc_id"]
        for texts in chunk_texts(batch["text"]):
            ids = _append_end_id(encoder()(texts), end_id)
            offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
            doc_ids = remaining_doc_ids[: len(ids)]
            remaining_doc_ids = remaining_doc_ids[len(ids) :]
            shard_ids = np.full(len(ids), shard_id, np.int32)
            yield pa.record_batch(
                [doc_ids, shard_ids, offsets[:-1], offsets[1:], ids],
                TOKENS_SCHEMA.names,
            )
            tokens_written = offsets[-1]


def _append_end_id(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    offsets = ids.offsets.to_numpy()
    values = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
    return pa.ListArray.from_arrays(
        offsets + np.arange(len(offsets), dtype=np.int32), values
    )


def _tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).parquet(f"{path}/tokens")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARDS_SCHEMA).parquet(f"{path}/shards")


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    return tokens.join(broadcast(shards), "shard").select(
        "doc_id",
        (col("shard_start") + col("begin")).alias("start"),
        (col("end") - col("begin")).alias("n_tokens"),
        "token_ids",
    )
