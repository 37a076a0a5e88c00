"""SimHash fingerprints of lines, computed with DataFrame functions only.

A line is normalised to its words: lowercased runs of letters, marks and digits. Each fingerprint
bit is a majority vote over word hashes. The fingerprint has two parts.

The *blocks* are the join keys. In a standard SimHash every word votes on every bit, so changing one
word changes every block wide enough to be selective. Here a block's 64 bits depend on only a few
adjacent words. By the pigeonhole principle, two lines share a block if the number of replaced words
is less than the number of full blocks. Blocks are aligned from both ends of the line, and two more
are centred on the words with the minimum and maximum hash, so most insertions and deletions also
leave a block intact.

The *summary* is a standard SimHash of all distinct words. The Hamming distance between summaries
distinguishes near-duplicates from lines that only share a passage, without comparing their text.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_position,
    bit_count,
    ceil,
    col,
    concat_ws,
    explode,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from evenkeel.operators.filters import with_pushdown_barrier

_LETTER_PATTERN = r"[\p{L}\p{M}\p{N}]"
# Match a whole run of space-separated words at once. Latin-1 characters are listed explicitly
# because a literal character class is faster to test than Unicode categories.
_LATIN_ALPHANUMERICS = "".join(filter(str.isalnum, map(chr, range(256))))
_WORDS_PATTERN = (
    f"{_LETTER_PATTERN}(?:[{_LATIN_ALPHANUMERICS} ]+|{_LETTER_PATTERN}++)*+"
)
# Treats a long as four 16-bit counters. The vote margin over n distinct words is about sqrt(n), so
# the counters do not overflow even for lines with millions of distinct words.
_LANE_MASK = 0x0001_0001_0001_0001
# Words per batch. Their votes are counted with bitwise operations and aggregated as a single row.
_BATCH_WORDS = 15


def normalise_lines(lines: DataFrame) -> DataFrame:
    """Return ``place``, normalised ``text`` and its hash ``variant`` for each line with a word."""
    word_runs = concat_ws(
        " ", regexp_extract_all(lower("text"), lit(_WORDS_PATTERN), 0)
    )
    text = col("text")
    non_empty_df = with_pushdown_barrier(lines, text=rtrim(word_runs)).where(text != "")
    single_spaced = when(
        text.contains("  "), regexp_replace(text, "  +", " ")
    ).otherwise(text)
    normalised_df = non_empty_df.withColumn("text", single_spaced)
    return normalised_df.select("place", xxhash64("text").alias("variant"), "text")


def line_blocks(lines: DataFrame, block_words: int) -> DataFrame:
    """Return one row per block of each line whose ``text`` contains a word.

    ``block`` is a hash of the block's slot and bits, and ``variant`` is a hash of the line's words.
    ``place`` is non-null on exactly one row per line.
    """
    return variant_blocks(normalise_lines(lines), block_words)


def variant_blocks(variants: DataFrame, block_words: int) -> DataFrame:
    """Like :func:`line_blocks`, but for the output of :func:`normalise_lines`."""
    hashed_df = with_pushdown_barrier(variants, hashes=_word_hashes("text")).drop(
        "text"
    )
    hashes = col("hashes")
    slot = col("slot")
    word_count = size("hashes")
    pivot_indices = (
        array_position(hashes, fn(hashes)) - 1 for fn in (array_min, array_max)
    )
    pivots_df = with_pushdown_barrier(
        hashed_df, pivots=array(*(i.cast("int") for i in pivot_indices))
    )

    # Even slots count from the start, odd slots from the end; -2 and -1 are centred on the pivots.
    slots = sequence(lit(-2), ceil(word_count / block_words).cast("int") - 1)
    offset = shiftright(slot + 1, 1) * block_words
    start = (
        when(slot < 0, get("pivots", slot + 2) - block_words // 2)
        .when(slot % 2 == 0, offset)
        .otherwise(word_count - offset)
    )
    slots_df = pivots_df.withColumn("slot", explode(slots)).withColumn("start", start)
    valid_df = slots_df.where(
        (slot == 0) | col("start").between(0, word_count - block_words)
    )

    def hash_word_at(index: int) -> Column:
        """Hash the word at this index in the block. Missing words cast votes that cancel out."""
        word = get(hashes, col("start") + index)
        return when(word.isNotNull(), xxhash64(word, lit(index))).otherwise(
            -(index % 2)
        )

    votes = {f"vote{index}": hash_word_at(index) for index in range(block_words)}
    bits = _majority_bits([col(name) for name in votes])
    return valid_df.withColumns(votes).select(
        when(slot == 0, col("place")).alias("place"),
        "variant",
        xxhash64(slot, bits).alias("block"),
    )


def line_sketches(texts: DataFrame, num_longs: int) -> DataFrame:
    """Compute each variant's ``length`` and SimHash ``summary`` from its normalised ``text``."""
    # Repartition first: the text is smaller than its counters, so it is cheaper to shuffle.
    lengths_df = with_pushdown_barrier(
        texts.repartition("variant"), length=length("text")
    )
    hashed_df = with_pushdown_barrier(lengths_df, hashes=_word_hashes("text"))
    words_df = with_pushdown_barrier(hashed_df, words=array_distinct("hashes"))
    starts = sequence(lit(1), size("words"), lit(_BATCH_WORDS))
    batch = F.slice("words", "start", _BATCH_WORDS).alias("batch")
    batches_df = words_df.withColumn("start", explode(starts)).select(
        "variant", "length", batch
    )
    sized_df = batches_df.withColumn("voters", size("batch") * _LANE_MASK)
    seeded_df = sized_df.withColumn("seed", explode(lit(list(range(num_longs)))))
    words = (get("batch", index) for index in range(_BATCH_WORDS))
    votes = [when(word.isNull(), 0).otherwise(xxhash64(word, "seed")) for word in words]
    counts_df, bit_planes = _count_bit_votes(seeded_df, votes)

    def aggregate_votes(shift: int) -> Column:
        """Compute four majority bits, one per 16-bit lane, by summing votes of +1 or -1."""
        lanes = (
            shiftright(plane, shift).bitwiseAND(_LANE_MASK) for plane in bit_planes
        )
        doubled_counts = reduce(
            _bitwise_or, (shiftleft(lane, n) for n, lane in enumerate(lanes, start=1))
        )
        margin = F.sum(doubled_counts - col("voters"))
        has_majority = shiftright(margin + (2**14 - 1) * _LANE_MASK, 14).bitwiseAND(
            _LANE_MASK
        )
        return shiftleft(has_majority, shift)

    bits = reduce(_bitwise_or, map(aggregate_votes, range(16))).alias("bits")
    simhash_df = counts_df.groupBy("variant", "length", "seed").agg(bits)
    seed = col("seed")
    fields = (
        F.max(when(seed == n, col("bits"))).alias(f"bits{n}") for n in range(num_longs)
    )
    return simhash_df.groupBy("variant", "length").agg(struct(*fields).alias("summary"))


def hamming_distance(left: Column, right: Column, num_longs: int) -> Column:
    field_names = (f"bits{index}" for index in range(num_longs))
    return sum(bit_count(left[name].bitwiseXOR(right[name])) for name in field_names)


def _word_hashes(text_column: str) -> Column:
    return transform(split(text_column, " "), lambda word: xxhash64(word))


def _count_bit_votes(
    df: DataFrame, votes: Sequence[Column]
) -> tuple[DataFrame, list[Column]]:
    """Count how many of ``2**n - 1`` longs have each bit set, for all 64 bits in parallel.

    Returns the extended DataFrame and its ``n`` columns holding the bit planes of the counts, least
    significant first.
    """

    def add_temp_columns(*exprs: Column) -> list[Column]:
        nonlocal df
        names = [f"_tally{len(df.columns) + index}" for index in range(len(exprs))]
        df = df.withColumns(dict(zip(names, exprs, strict=True)))
        return [col(name) for name in names]

    bit_planes, addends = [], add_temp_columns(*votes)
    while addends:
        carries = []
        while len(addends) > 1:
            a, b, c, *addends = addends
            total, carry = add_temp_columns(
                a.bitwiseXOR(b).bitwiseXOR(c), _majority_bits([a, b, c])
            )
            addends.append(total)
            carries.append(carry)
        bit_planes, addends = bit_planes + addends, carries
    return df, bit_planes


def _bitwise_or(bits: Column, more: Column) -> Column:
    return bits.bitwiseOR(more)


def _majority_bits(votes: Sequence[Column], min_votes: int | None = None) -> Column:
    """Return the bits set in at least ``min_votes`` of a few longs (default: a strict majority)."""
    min_votes = min_votes or len(votes) // 2 + 1
    first, *rest = votes
    with_first = (
        first.bitwiseAND(_majority_bits(rest, min_votes - 1))
        if min_votes > 1
        else first
    )
    return (
        _bitwise_or(with_first, _majority_bits(rest, min_votes))
        if len(rest) >= min_votes
        else with_first
    )
