"""Hash 64-bit fingerprints into small buckets so that any two within a Hamming radius share one.

A *mask family* is a list of bitmasks such that, for any ``radius`` differing bits, at least one
mask excludes them all. Each mask defines a hash table keyed by the masked bits. Oversized buckets
are split rather than truncated: their members already match on the masked bits, so the family is
applied recursively to the remaining bits with the same guarantee.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence, xxhash64

from evenkeel.operators.unions import union_all
from evenkeel.sources.workspace import materialize, store

MaskFamily = Callable[[Sequence[int], int], list[int]]

BUCKET_SIZE = 512
# Bucket sizes are estimated from a sample with about this many fingerprints per full bucket. The
# estimate only affects the depth at which a matching pair shares a bucket, never recall.
_SAMPLES_PER_BUCKET = 32
# Only radii above 3 can hit this limit. Their buckets then stay oversized, but no pairs are missed.
_MAX_TABLES = 1 << 14


def covering_masks(bits: Sequence[int], radius: int) -> list[int]:
    """Build the covering family of Pagh (2016), where each mask selects over half of the bits.

    Each bit is assigned a non-zero binary vector of length ``radius + 1``, and mask ``v`` selects
    the bits whose vector is not orthogonal to ``v``. Any ``radius`` vectors span a proper subspace,
    so some ``v`` is orthogonal to them all.
    """
    vectors = range(1, 2 ** (radius + 1))
    bit_vectors = [
        (bit, vectors[index % len(vectors)]) for index, bit in enumerate(bits)
    ]
    return [
        sum(1 << bit for bit, vector in bit_vectors if (vector & v).bit_count() % 2)
        for v in vectors
    ]


def buckets(
    fingerprints: DataFrame,
    mask_family: MaskFamily,
    radius: int,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``(bucket, fingerprint)`` rows for a materialized table of distinct fingerprints."""
    if not 0 <= radius < 14:
        raise ValueError(f"the distance must be from 0 to 13 bits, not {radius}")
    stride = max(1, bucket_size // _SAMPLES_PER_BUCKET)
    is_sampled = pmod(xxhash64("fingerprint"), lit(stride)) == 0
    fan_out = len(mask_family(range(64), radius))

    masks, finalized = [0], []
    pending = fingerprints.select("fingerprint", lit(0).alias("table"))
    while True:
        masks = [
            mask | child_mask
            for mask in masks
            for child_mask in mask_family(_unmasked_bits(mask), radius)
        ]
        bucketed = _fan_out_to_child_tables(pending, masks, fan_out)
        max_possible_size = 2 ** (64 - min(mask.bit_count() for mask in masks))
        if max_possible_size <= bucket_size or len(masks) * fan_out > _MAX_TABLES:
            break
        sample_counts = bucketed.where(is_sampled).groupBy("bucket").count()
        oversized = store(
            sample_counts.where(col("count") * stride > bucket_size).select("bucket")
        )
        if not oversized.count:
            break
        finalized.append(bucketed.join(oversized.rows, "bucket", "left_anti"))
        pending = materialize(
            bucketed.join(oversized.rows, "bucket", "left_semi").drop("bucket")
        )
    return union_all(*finalized, bucketed).select("bucket", "fingerprint")


def _unmasked_bits(mask: int) -> list[int]:
    return [bit for bit in range(64) if not mask >> bit & 1]


def _fan_out_to_child_tables(
    pending: DataFrame, masks: Sequence[int], fan_out: int
) -> DataFrame:
    """Explode each row into its child hash tables and assign buckets using their ``masks``."""
    signed_literals = ", ".join(f"{mask - (mask >> 63 << 64)}L" for mask in masks)
    child_tables = sequence(
        col("table") * fan_out, col("table") * fan_out + fan_out - 1
    )
    mask = expr(f"array({signed_literals})")[col("table")]
    bucket = xxhash64(lit(len(masks)), "table", col("fingerprint").bitwiseAND(mask))
    exploded = pending.select("fingerprint", explode(child_tables).alias("table"))
    return exploded.withColumn("bucket", bucket)
