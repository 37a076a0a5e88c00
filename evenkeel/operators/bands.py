"""Range-partition ordered groups into bands of limited size to process large groups in parallel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from evenkeel.operators.filters import with_pushdown_barrier

BAND = "_band"
IS_SPLIT = "_is_split"

# Use one split point per shuffle partition, but at least this many if there are enough rows.
MIN_SPLIT_POINTS = 31

_SAMPLES_PER_SPLIT_POINT = 20
# JSON timestamps default to millisecond precision, which could put the split points out of order.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def with_bands(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Add each row's ``BAND`` and an ``IS_SPLIT`` flag that is true if its group has several bands.

    The whole table is range-partitioned on ``group_by`` and ``order_by`` at the quantiles of a
    small sample. Large groups therefore span many bands, regardless of key type or distribution,
    while nearly all small groups stay in one. The split points are embedded in the plan as
    literals, so retried tasks see the same bands. They affect only load balancing, never results.

    Sampling scans the keys twice. If ``df`` is expensive to compute, pass its upstream DataFrame as
    ``source`` to sample that instead.
    """
    sort_keys = [*group_by, *order_by]
    split_points = _sample_split_points(
        (df if source is None else source).select(*sort_keys)
    )

    def to_array_literal(points: Sequence[str], fields: Sequence[str]) -> Column:
        return from_json(
            lit(f"[{','.join(points)}]"), ArrayType(df.select(*fields).schema)
        )

    # Binary search with one projection per level, so that it stays eligible for codegen.
    band = col(BAND)
    banded = df.withColumn(BAND, lit(0))
    for stride in (1 << bit for bit in reversed(range(len(split_points).bit_length()))):
        level_points = to_array_literal(
            split_points[stride - 1 :: 2 * stride], sort_keys
        )
        in_upper_half = get(level_points, band) <= struct(*sort_keys)
        banded = banded.withColumn(BAND, 2 * band + when(in_upper_half, 1).otherwise(0))

    def is_split_point_in_group(index: Column) -> Column:
        return get(to_array_literal(split_points, group_by), index).eqNullSafe(
            struct(*group_by)
        )

    # Block pushdown, since inlining the band expression would double its size at each search level.
    is_split = is_split_point_in_group(band - 1) | is_split_point_in_group(band)
    return with_pushdown_barrier(banded, **{BAND: band, IS_SPLIT: is_split})


def _sample_split_points(keys: DataFrame) -> list[str]:
    """Return evenly spaced quantiles of a sample of ``keys`` as JSON, in ascending key order."""
    target_splits = max(
        int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MIN_SPLIT_POINTS,
    )
    sample_size = target_splits * _SAMPLES_PER_SPLIT_POINT
    num_rows = keys.count()
    sample = keys.sample(sample_size / max(num_rows, sample_size), seed=0)
    sorted_sample = sample.agg(
        sort_array(collect_list(struct(*keys.columns))).alias("keys")
    )

    num_sampled = size("keys").cast("bigint")
    # Use the table's row count, because a random sample may be smaller than requested.
    num_bands = lit(min(target_splits, num_rows // _SAMPLES_PER_SPLIT_POINT) + 1).cast(
        "bigint"
    )
    quantiles = F.filter(
        "keys", lambda _, i: (i > 0) & (i * num_bands % num_sampled < num_bands)
    )
    return sorted_sample.select(
        transform(quantiles, lambda point: to_json(point, _LOSSLESS_JSON_OPTIONS))
    ).head()[0]
