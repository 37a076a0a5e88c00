"""Tests for query plan properties that determine scalability on large, skewed data."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    sin,
    when,
)

from evenkeel.catalog import QUERIES
from evenkeel.operators import overlap
from evenkeel.operators.bands import BAND, IS_SPLIT, with_bands
from evenkeel.operators.running import sum_before, with_running
from evenkeel.operators.shares import with_group_total
from tests.support.frames import collect_sorted_rows


def final_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def test_incentive_gini_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = final_plan(QUERIES["incentive_gini"](spark, sample_dir))
    assert "GreaterThan(incentive,0.0)" in plan
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<date:date,incentive:double>"
    ]


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("subnet_concentration", 1),
        ("owner_incentive_gini", 2),
        ("slot_turnover", 1),
        ("top_miners_by_subnet", 1),
        ("stake_concentration_true_daily", 1),
        ("observation_asof_valuation", 2),
    ],
)
def test_plan_scans_each_table_once(scattered, sample_dir, name, scans):
    assert final_plan(QUERIES[name](scattered, sample_dir)).count("FileScan") == scans


def test_top_miners_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = final_plan(QUERIES["top_miners_by_subnet"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*, 5, Partial", plan)


def test_group_total_uses_skew_join_for_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    skewed_df = session.range(60_000, numPartitions=6).select(
        key.alias("key"), sin("id").alias("x")
    )
    assert "skew=true" in final_plan(with_group_total(skewed_df, "x", ["key"]))


@pytest.mark.parametrize(
    "key",
    [
        "format_string('0x01%060x', id)",
        "if(id % 3 = 0, 1 + id * 1e-13, exp(id / 100))",
        "timestamp_seconds(id)",
        "timestamp_micros(id)",
        "18446744073709551615 - id",
    ],
    ids=["common prefix", "dense cluster", "instants", "burst", "beyond bigint"],
)
def test_bands_are_balanced_and_ordered(spark, key):
    banded = with_bands(spark.range(20_000).selectExpr(f"{key} AS key"), [], ["key"])
    band_stats = collect_sorted_rows(
        banded.groupBy(BAND).agg(count("*"), F.min("key"), F.max("key"))
    )
    assert max(size for _, size, _, _ in band_stats) < 20_000 / 12
    assert all(lower[3] < upper[2] for lower, upper in pairwise(band_stats))


def test_skewed_group_is_split_and_most_small_groups_are_not(spark):
    group_key = when(col("id") % 3 == 0, 500).otherwise(col("id") % 1000)
    banded = with_bands(
        spark.range(30_000).withColumn("grp", group_key), ["grp"], ["id"]
    )
    group_stats = collect_sorted_rows(
        banded.groupBy("grp").agg(count_distinct(BAND), bool_and(IS_SPLIT))
    )
    assert group_stats[500][1] >= 6
    assert all(is_split for _, band_count, is_split in group_stats if band_count > 1)
    assert sum(is_split for *_, is_split in group_stats) < 40


def test_ranks_are_correct_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    df = session.range(100_000).withColumn("grp", col("id") % 2)
    ranked = with_running(df, ["grp"], ["id"], before=sum_before(lit(1)))
    session.conf.set("spark.sql.shuffle.partitions", "8")
    assert ranked.where(col("before") == floor(col("id") / 2)).count() == 100_000


def test_bands_scale_with_shuffle_partitions_and_stay_balanced(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    banded = with_bands(session.range(2_000_000), [], ["id"])
    session.conf.set("spark.sql.shuffle.partitions", "8")
    sizes = [size for _, size in collect_sorted_rows(banded.groupBy(BAND).count())]
    assert len(sizes) == 20_001
    assert max(sizes) < 3 * 100


def test_candidate_pairs_are_pruned_when_many_members_are_frequent(spark):
    members = spark.range(30_000).selectExpr(
        "id DIV 10 AS id", "pmod(xxhash64(id), 200) AS member"
    )
    candidates = overlap._generate_candidate_pairs(
        overlap._rank_by_rarity(members.distinct()), 3, 0.25
    )
    assert candidates.count() < 0.01 * 3000**2 / 2


def test_member_shared_by_all_sets_generates_no_candidate_pairs(spark):
    unique_members = [col("id") * 10 + offset for offset in range(3)]
    members = spark.range(2000).withColumn(
        "member", explode(array(lit(-1), *unique_members))
    )
    assert overlap._generate_candidate_pairs(
        overlap._rank_by_rarity(members), 3, 0.25
    ).isEmpty()
