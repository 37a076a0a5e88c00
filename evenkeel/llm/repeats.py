"""Find rare duplicates in a large table of 64-bit hashes, using only DataFrame functions."""

from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    pmod,
    posexplode,
    sort_array,
)

from evenkeel.operators.filters import with_pushdown_barrier
from evenkeel.sources.workspace import MaterializedTable, store

HASHES_PER_BUCKET = 1 << 14
# Expected sample count for a hash that is frequent enough to fill a bucket on its own.
_SAMPLES_PER_BUCKET = 32
# A hash sampled at least this often is hot. That gives at most about one hot hash per 2,048 rows.
_HOT_HASH_SAMPLE_THRESHOLD = 4


def find_duplicate_hashes(
    table: MaterializedTable, column: str, hashes_per_bucket: int = HASHES_PER_BUCKET
) -> MaterializedTable:
    """Return each value that occurs more than once in ``column``, which must not contain nulls.

    Counting by value would shuffle a row for nearly every hash. Instead, hashes are shuffled as one
    array per task and bucket, and each bucket is sorted to find adjacent duplicates. Hot hashes are
    detected by sampling and split off first, which keeps buckets small without changing the result.
    """
    hashes = table.rows.select(column)
    value = col(column)
    sampled = hashes.sample(
        min(1.0, _SAMPLES_PER_BUCKET / hashes_per_bucket), seed=0
    ).groupBy(column)
    hot_hashes = store(
        sampled.count().where(col("count") >= _HOT_HASH_SAMPLE_THRESHOLD).select(column)
    )

    cold_hashes = hashes.join(hot_hashes.rows, column, "left_anti")
    bucket = pmod(value, lit(table.count // hashes_per_bucket + 1))
    buckets = cold_hashes.groupBy(bucket).agg(collect_list(column).alias("_hashes"))
    sorted_buckets = with_pushdown_barrier(buckets, _sorted=sort_array("_hashes"))
    exploded = sorted_buckets.select(
        "_sorted", posexplode("_sorted").alias("_at", column)
    )
    prev_value, next_value = (get("_sorted", col("_at") + offset) for offset in (-1, 1))
    is_run_start = (value == next_value) & ~value.eqNullSafe(prev_value)
    duplicates = store(
        exploded.where(is_run_start).select(column).union(hot_hashes.rows)
    )
    hot_hashes.discard()
    return duplicates
