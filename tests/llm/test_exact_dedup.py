import pytest
from pyspark.sql.functions import col, count, count_if, create_map, lit

from evenkeel.llm.bloom import BloomFilter
from evenkeel.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    build_duplicate_key_filter,
)
from evenkeel.sources.workspace import store
from tests.llm.corpus import DOCS_SCHEMA, with_conflicting_columns
from tests.support.frames import frame, collect_sorted_rows

ROWS = [
    (1, "a"),
    (5, "a"),
    (5, "a"),
    (2, "A"),
    (3, None),
    (4, ""),
    (None, "a"),
    (None, "b "),
]


@pytest.mark.parametrize("max_filter_bytes", [1, 1 << 20])
def test_keeps_one_row_with_max_id_per_group(scattered, max_filter_bytes):
    result = find_exact_duplicates(
        frame(scattered, DOCS_SCHEMA, ROWS), max_filter_bytes=max_filter_bytes
    )
    assert collect_sorted_rows(result, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, 5, 4, False),
        (1, 5, 4, False),
        (2, 2, 1, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 4, False),
        (5, 5, 4, True),
    ]


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs = with_conflicting_columns(frame(spark, DOCS_SCHEMA, ROWS)).withColumn(
        "m", create_map(lit(1), "text")
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(None, "b "), (2, "A"), (4, ""), (5, "a")]
    assert collect_sorted_rows(deduplicated, "doc_id", "text", "hash") == [
        (*row, "hash") for row in expected
    ]


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(scattered):
    keys = scattered.range(63_000, numPartitions=7).select(
        (col("id") % 60_000).alias("key")
    )
    candidates, unique = build_duplicate_key_filter(keys, "key").split(keys, "key")
    assert unique.where("key < 3000").isEmpty()
    assert 6000 <= candidates.count() == 63_000 - unique.count() < 6000 + 600


def test_bloom_filter_with_fewer_bits_than_keys_prunes_unique_keys(scattered):
    keys = scattered.range(60_300, numPartitions=7).select(
        (col("id") % 60_000).alias("key")
    )
    bloom = build_duplicate_key_filter(keys, "key", max_bytes=4096)
    candidates, unique = bloom.split(keys, "key")
    assert bloom.blocks.count() <= 4096 // 32
    assert unique.where("key < 300").isEmpty()
    assert 600 <= candidates.count() < 600 + 600


def test_saturated_bloom_filter_respects_size_limit_without_false_negatives(spark):
    keys = store(spark.range(0, 20_000, 2))
    bloom = BloomFilter.of(keys, "id", max_bytes=4096)
    assert bloom.blocks.count() <= 4096 // 32
    assert bloom.split(spark.range(20_000), "id")[1].where("id % 2 = 0").isEmpty()


def test_handles_skewed_duplicate_group(scattered):
    docs = scattered.range(9000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    group_sizes = (
        find_exact_duplicates(docs)
        .groupBy("group_size")
        .agg(count("*"), count_if("kept"))
    )
    assert collect_sorted_rows(group_sizes) == [(1, 6000, 6000), (3000, 3000, 1)]
