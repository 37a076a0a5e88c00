"""Tests for streaming tables with late data, batch replays and restarts. All data is synthetic."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name

from evenkeel import schemas
from evenkeel.catalog import load_sql
from evenkeel.constants import UPDATES_END_DATE
from evenkeel.sources.batch_log import BatchLog
from evenkeel.sources.tables import load_table, create_tracked_subnets
from evenkeel.streaming import current, daily, health
from evenkeel.streaming.runner import start_stream
from tests.support.compare import assert_same_rows, run_sql
from tests.support.faults import list_data_files, stopped_before_counting
from tests.support.frames import (
    DAY,
    frame,
    utc_timestamp,
    make_page_body,
    make_responses,
    collect_sorted_rows,
)

NOON = utc_timestamp("2025-02-13T12:00")


def make_reading(obs_id, uid=1, hours=0, **fields):
    time_fields = {"observed_at": NOON + timedelta(hours=hours), "block_number": obs_id}
    return {
        "obs_id": obs_id,
        "netuid": 64,
        "uid": uid,
        "incentive": 1.0,
        **time_fields,
        **fields,
    }


def apply_batch(spark, table, batch_id, *rows):
    table.apply(frame(spark, table.feed_schema, rows), batch_id)


def apply_shuffled_with_retry(table, feed):
    """Apply a feed with duplicate rows split across two batches, then replay the last batch."""
    in_first_batch = input_file_name().endswith("part-1.parquet")
    for batch_id, predicate in [
        (0, in_first_batch),
        (1, ~in_first_batch),
        (1, ~in_first_batch),
    ]:
        table.apply(feed.where(predicate).select(*table.feed_schema.names), batch_id)


def test_malformed_newer_record_deletes_row_and_stale_record_does_not_restore_it(
    spark, tmp_path
):
    prices = frame(spark, "date date, netuid bigint, price double", [])
    table = daily.MinerHistory(
        spark, str(tmp_path), prices, create_tracked_subnets(spark, [64])
    )
    batches = [
        ({"uid": 1, "block_number": 5}, [(5,)]),
        ({"uid": 1, "block_number": 9, "stake": "n/a"}, []),
        ({"uid": 1, "block_number": 7}, []),
    ]
    for batch_id, (record, expected_blocks) in enumerate(batches):
        table.apply(
            make_responses(spark, make_page_body([record]), first_id=batch_id), batch_id
        )
        assert collect_sorted_rows(table.read(), "block") == expected_blocks


def test_alerts_are_raised_updated_and_cleared(spark, tmp_path):
    table = daily.DominanceAlerts(spark, str(tmp_path))
    apply_batch(spark, table, 0, make_reading(1, coldkey="owner"))
    assert collect_sorted_rows(table.read(), "share", "severity") == [(1.0, "majority")]
    apply_batch(spark, table, 1, make_reading(2, uid=2))
    assert collect_sorted_rows(table.read(), "share", "severity") == [(0.5, "blocking")]
    apply_batch(spark, table, 2, make_reading(3, uid=2, incentive=9.0))
    assert table.read().isEmpty()


def test_late_price_revalues_subnet(spark, tmp_path):
    table = daily.SubnetValue(spark, str(tmp_path))
    apply_batch(spark, table, 0, make_reading(1, stake=8 * 10**9))
    assert collect_sorted_rows(table.read(), "priced", "stake_tao_value") == [
        (False, 8.0)
    ]
    apply_batch(
        spark,
        table,
        1,
        {"tick_id": 1, "netuid": 64, "observed_at": NOON, "price": 0.25},
    )
    assert collect_sorted_rows(table.read(), "priced", "stake_tao_value") == [
        (True, 2.0)
    ]


def test_late_observation_merges_two_sessions(spark, tmp_path):
    table = daily.RewardSessions(spark, str(tmp_path))
    first, middle, last = (make_reading(i, hours=48 * i, hotkey="k") for i in range(3))
    apply_batch(spark, table, 0, first, last)
    assert table.read().count() == 2
    apply_batch(spark, table, 1, middle, first)
    assert collect_sorted_rows(table.read()) == [
        (64, "k", NOON, NOON + timedelta(hours=96), 3, 1.0)
    ]


def test_stream_recovers_from_mid_batch_failure_without_data_loss(spark, tmp_path):
    table = daily.SubnetGini(spark, str(tmp_path / "table"))
    results_dir = tmp_path / "table" / "results"
    input_dir = str(tmp_path / "inbox")

    def append_and_run_stream(*rows):
        frame(spark, schemas.MINER_OBSERVATIONS, rows).write.parquet(
            input_dir, mode="append"
        )
        start_stream(
            spark, [input_dir], table, str(tmp_path / "checkpoint")
        ).awaitTermination()

    append_and_run_stream(
        make_reading(1), make_reading(2, netuid=1), make_reading(3, hours=24)
    )
    files_before = list_data_files(results_dir)
    with stopped_before_counting(results_dir):
        append_and_run_stream(make_reading(4, uid=2))
    assert collect_sorted_rows(table.read(), "miner_count") == [(1,)] * 3
    append_and_run_stream()

    counts = collect_sorted_rows(table.read(), "date", "netuid", "miner_count")
    assert counts == [(DAY, 1, 1), (DAY, 64, 2), (DAY + timedelta(days=1), 64, 1)]
    assert list_data_files(results_dir) > files_before


@pytest.mark.parametrize(
    "kind", [current.LatestMinerState, daily.SubnetGini, current.EntityCounts]
)
def test_small_batch_appends_few_rows_without_rewriting_files(
    spark, sample_dir, tmp_path, kind
):
    if kind is current.EntityCounts:
        table = kind(spark, str(tmp_path), UPDATES_END_DATE)
        feed_name = "validator_updates"
        table.start_from(load_table(spark, sample_dir, "validators"))
    else:
        table = kind(spark, str(tmp_path))
        feed_name = "miner_observations"
    feed = load_table(spark, sample_dir, feed_name).select(*table.feed_schema.names)
    table.apply(feed, 0)
    files_before = list_data_files(tmp_path)
    table.apply(feed.limit(20), 1)
    assert files_before < list_data_files(tmp_path)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(tmp_path) - files_before
        )
        <= 3 * 20
    )


def test_compaction_bounds_file_count_and_recovers_without_data_loss(spark, tmp_path):
    log = BatchLog(
        spark, str(tmp_path), spark.range(0).schema, ["id"], lambda df: df.distinct()
    )
    for batch_id in range(18):
        batch_df = spark.range(batch_id, batch_id + 2, numPartitions=1)
        if batch_id == 15:
            with stopped_before_counting(tmp_path):
                log.append(batch_df, batch_id)
            assert log.read().count() == 16
            log.append(batch_df, batch_id)
        log.append(batch_df, batch_id)
        assert len(log.read().inputFiles()) <= 6
    assert collect_sorted_rows(log.read()) == [(i,) for i in range(19)]
    with pytest.raises(ValueError, match="holds 18 batches"):
        log.append(batch_df, 0)


def test_feed_health_deduplicates_observations(spark, odd_dir, tmp_path):
    feed = load_table(spark, odd_dir, "miner_observations")
    table = health.FeedHealth(spark, str(tmp_path))
    apply_shuffled_with_retry(table, feed)
    assert_same_rows(
        table.read().toArrow(), run_sql(load_sql("stream_feed_health"), odd_dir)
    )
    assert_same_rows(table.readings().toArrow(), feed.distinct().toArrow())


def test_latest_state_is_independent_of_arrival_order(spark, odd_dir, tmp_path):
    table = current.LatestMinerState(spark, str(tmp_path))
    apply_shuffled_with_retry(table, load_table(spark, odd_dir, "miner_observations"))
    assert_same_rows(
        table.read().toArrow(), run_sql(load_sql("stream_latest_miner_state"), odd_dir)
    )


def test_entity_counts_are_independent_of_arrival_order(spark, odd_dir, tmp_path):
    table = current.EntityCounts(spark, str(tmp_path), UPDATES_END_DATE)
    table.start_from(load_table(spark, odd_dir, "validators"))
    apply_shuffled_with_retry(table, load_table(spark, odd_dir, "validator_updates"))
    assert_same_rows(
        table.read().toArrow(), run_sql(load_sql("stream_entity_counts"), odd_dir)
    )
