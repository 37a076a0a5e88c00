"""Split block Bloom filters stored as small tables, so most rows of a large table skip a shuffle.

A filter consists of blocks of four 64-bit words. Each key hashes to one block and one bit per word,
so a probe is a single lookup in a broadcast join. A filter never exceeds ``max_bytes``: keys beyond
its capacity only raise the false positive rate, and callers verify candidates exactly.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    getbit,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from evenkeel.sources.workspace import MaterializedTable

WORD_COLUMNS = [f"_word{index}" for index in range(4)]
BLOCK_BITS = 64 * len(WORD_COLUMNS)
# Gives a false positive rate of about 0.4%.
BITS_PER_KEY = 16
MAX_FILTER_BYTES = 128 << 20


def get_block_count(key_count: int, max_bytes: int) -> int:
    """Return the number of blocks to allocate for ``key_count`` keys, within ``max_bytes``."""
    return max(
        1,
        min(
            math.ceil(key_count * BITS_PER_KEY / BLOCK_BITS),
            max_bytes * 8 // BLOCK_BITS,
        ),
    )


def locate_key_bits(key: str, block_count: int) -> tuple[Column, list[Column]]:
    """Return a key's block index and its bit position in each word of that block."""
    key_hash = xxhash64(key)
    bits = [
        shiftright(key_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(len(WORD_COLUMNS))
    ]
    return shiftrightunsigned(key_hash, 6 * len(WORD_COLUMNS)) % block_count, bits


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter. ``blocks`` holds ``_block`` and ``WORD_COLUMNS`` for each non-zero block."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls, keys: MaterializedTable, key: str, max_bytes: int = MAX_FILTER_BYTES
    ) -> "BloomFilter":
        block_count = get_block_count(keys.count, max_bytes)
        block, bits = locate_key_bits(key, block_count)
        one = lit(1).cast("bigint")
        word_aggs = (
            bit_or(call_function("shiftleft", one, bit)).alias(word)
            for word, bit in zip(WORD_COLUMNS, bits, strict=True)
        )
        return cls(
            keys.rows.groupBy(block.alias("_block")).agg(*word_aggs), block_count
        )

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose key may be in the filter and those definitely not in it."""
        block, bits = locate_key_bits(key, self.block_count)
        probed = df.join(broadcast(self.blocks), block == col("_block"), "left")
        bit_checks = (
            getbit(word, bit) == 1 for word, bit in zip(WORD_COLUMNS, bits, strict=True)
        )
        is_candidate = coalesce(reduce(operator.and_, bit_checks), lit(False))
        candidates = probed.where(is_candidate)
        unmatched = probed.where(~is_candidate)
        return candidates.select(df.columns), unmatched.select(df.columns)
