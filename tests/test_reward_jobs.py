"""Tests for the reward jobs on small inputs with known results. All records are synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from evenkeel import schemas
from evenkeel.calendars import Calendar
from evenkeel.plans.rewards import (
    emission,
    history,
    inequality,
    jobs,
    miners,
    records,
    upkeep,
)
from evenkeel.sources.tables import create_tracked_subnets
from tests.support.faults import list_data_files, stopped_while_publishing
from tests.support.frames import (
    DAY,
    frame,
    utc_timestamp,
    make_page_body,
    make_responses,
    collect_sorted_rows,
)

WEEK_LATER = DAY + timedelta(days=7)

PRICES = [
    {"netuid": 64, "price": "0.5"},
    {"netuid": 64, "price": "0.25"},
    {"netuid": 7},
]
MINERS = [
    {"uid": 1, "block_number": 100, "emission": "1000000", "incentive": "0.1"},
    {
        "uid": 1,
        "block_number": 101,
        "emission": "2000000",
        "stake": "4000000000",
        "incentive": "0.2",
        "consensus": "0.3",
        "trust": None,
        "hotkey": {"ss58": "hk1"},
        "active": True,
    },
    {"uid": 1, "block_number": 101, "incentive": "0.9"},
    {"uid": 2, "block_number": 100, "incentive": 0.6, "trust": "0.9", "active": False},
    {"uid": 3, "block_number": 100, "incentive": "0.5"},
    {"uid": 3, "block_number": 101, "emission": None},
    {
        "uid": 4,
        "block_number": 100,
        "emission": "1000000",
        "incentive": "0",
        "trust": "",
    },
    {"uid": 5, "block_number": 100, "hotkey": None},
    {"uid": 6, "block_number": 100, "trust": "abc"},
]


@pytest.fixture(scope="module")
def collected(spark):
    miner_pages, price_pages = (
        make_responses(spark, make_page_body(page)) for page in (MINERS, PRICES)
    )
    return miner_pages, price_pages, create_tracked_subnets(spark, [64, 64])


@pytest.fixture(scope="module")
def built(collected, tmp_path_factory):
    return jobs.build_miner_history(*collected, str(tmp_path_factory.mktemp("history")))


def make_history_table(spark, path, rows, **audit_columns):
    table = upkeep.history_table(spark, str(path), **audit_columns)
    table.overwrite(
        frame(spark, table.schema, ({"date": DAY, "netuid": 64} | row for row in rows))
    )
    return table


def test_daily_prices_keep_last_price_and_default_missing_to_zero(collected):
    assert collect_sorted_rows(records.daily_prices(collected[1])) == [
        (DAY, 7, 0.0, 1),
        (DAY, 64, 0.25, 2),
    ]


def test_drops_miner_when_latest_record_is_malformed(built):
    assert collect_sorted_rows(built) == [
        (DAY, 100, 64, 2, None, 0.0, 0.0, 0.6, 0.0, 0.9, 0.25, False),
        (DAY, 100, 64, 4, None, 0.0, 1.8, 0.0, 0.0, 0.0, 0.25, None),
        (DAY, 101, 64, 1, "hk1", 1.0, 3.6, 0.2, 0.3, 0.0, 0.25, True),
    ]


def test_prices_are_not_forward_filled(spark, collected):
    later_pages = make_responses(
        spark, make_page_body([{"uid": 1}]), request_date=WEEK_LATER
    )
    assert collect_sorted_rows(
        history.miner_history(later_pages, *collected[1:]), "alpha_price"
    ) == [(1.0,)]


def test_gini_counts_rewarded_miners_and_can_exclude_validators(built):
    gini = pytest.approx(0.24999995, abs=1e-11)
    assert collect_sorted_rows(inequality.incentive_gini(built)) == [(DAY, gini, 2)]
    assert collect_sorted_rows(inequality.incentive_gini(built, max_trust=0.05)) == [
        (DAY, 0.0, 1)
    ]


def test_raw_emission_includes_unrewarded_miners(built):
    expected = (1, pytest.approx(5.4), "5.40", 1, pytest.approx(1296), "1296.00")
    assert collect_sorted_rows(emission.emission_reconciliation(built)) == [expected]


def test_budget_mismatch_raises(built):
    normalized = emission.normalized_emission(built)
    emission.verify_budget(normalized)
    with pytest.raises(emission.BudgetError, match="1296"):
        emission.verify_budget(normalized.where(col("uid") == 1))


def test_dates_between_weekly_samples_do_not_break_streak(spark):
    rows = (
        {
            "date": DAY + timedelta(days=days),
            "netuid": 64,
            "hotkey": "hk1",
            "incentive": 1.0,
        }
        for days in (0, 1, 7, 8, 14, 28)
    )
    totals = miners.hotkey_reward_totals(frame(spark, schemas.MINER_HISTORY, rows))
    assert collect_sorted_rows(totals, "date_count", "longest_streak") == [(6, 3)]


def test_slot_deduplication_breaks_ties_by_smallest_non_null_hotkey(spark):
    slot = {"date": DAY, "netuid": 64, "uid": 1, "block": 5, "incentive": 0.5}
    rows = (slot | {"hotkey": hotkey} for hotkey in (None, "b", "B"))
    top_miners = miners.top_miners_by_subnet(frame(spark, schemas.MINER_HISTORY, rows))
    assert collect_sorted_rows(top_miners, "hotkey", "share") == [("B", 1.0)]


def test_reward_report_is_idempotent(spark, collected, tmp_path):
    for _ in range(2):
        report = jobs.reward_report(*collected, str(tmp_path), budget=100)
    approx = pytest.approx
    assert collect_sorted_rows(report) == [
        (DAY, 3, approx(5.4), 2, approx(100), approx(0.24999995))
    ]
    normalized = spark.read.parquet(str(tmp_path / "normalized_emission"))
    assert collect_sorted_rows(normalized, "uid", "normalized_emission") == [
        (1, approx(25)),
        (2, approx(75)),
    ]


def test_upsert_recovers_from_failure_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    blocks = [(1, 5), (1, 6), (2, 5), (2, 5), (None, None), (3, 1), (9, 1)]
    existing_rows = [
        {"uid": uid, "block": block, "origin": "stored"} for uid, block in blocks
    ]
    other_date_row = {"date": WEEK_LATER, "uid": 8, "block": 1, "origin": "stored"}
    table = make_history_table(
        spark, tmp_path, [*existing_rows, other_date_row], origin=schemas.STRING
    )
    unaffected_files = list_data_files(tmp_path / f"date={WEEK_LATER}")
    updates = frame(
        spark,
        schemas.MINER_HISTORY,
        (
            {"date": DAY, "netuid": 64, "uid": uid, "block": block}
            for uid, block in [(1, 7), (2, 5), (None, 0), (3, None), (4, None)]
        ),
    )

    with stopped_while_publishing(tmp_path / f"date={DAY}"):
        upkeep.upsert_history(table, updates)
    for _ in range(2):
        upkeep.upsert_history(table, updates)
        assert collect_sorted_rows(table.read(), "uid", "block", "origin") == [
            (None, 0, "updated"),
            (1, 7, "updated"),
            (2, 5, "stored"),
            (2, 5, "stored"),
            (3, 1, "stored"),
            (4, None, "inserted"),
            (8, 1, "stored"),
            (9, 1, "stored"),
        ]
    assert list_data_files(tmp_path / f"date={WEEK_LATER}") == unaffected_files
    assert spark.read.parquet(str(tmp_path)).count() == 8


def test_repricing_after_failure_applies_each_price_once(spark, tmp_path):
    rows = [
        {"uid": uid, "alpha_price": 1 / uid, "stake_tao_value": 8.0} for uid in (1, 2)
    ]
    table = make_history_table(spark, tmp_path, rows)
    prices = frame(spark, "date date, netuid bigint, price double", [(DAY, 64, 0.25)])

    with stopped_while_publishing(tmp_path / f"date={DAY}"):
        upkeep.reprice_history(table, prices)
    upkeep.reprice_history(table, prices)
    repriced_files = list_data_files(tmp_path)
    upkeep.reprice_history(table, prices)
    assert list_data_files(tmp_path) == repriced_files
    assert collect_sorted_rows(table.read(), "alpha_price", "stake_tao_value") == [
        (0.25, 2.0),
        (0.5, 8.0),
    ]


def test_repricing_ignores_non_positive_and_fallback_prices(spark, tmp_path):
    ignored_prices = [(DAY, 1, 0.0), (DAY, 2, -0.5), (DAY, 3, 1.0)]
    rows = [{"netuid": netuid, "alpha_price": 1.0} for _, netuid, _ in ignored_prices]
    table = make_history_table(spark, tmp_path, rows)
    files_before = list_data_files(tmp_path)
    upkeep.reprice_history(
        table, frame(spark, "date date, netuid bigint, price double", ignored_prices)
    )
    assert list_data_files(tmp_path) == files_before


def test_backfill_resumes_with_incomplete_dates(spark, collected, tmp_path):
    calendar = Calendar(DAY, size=4)
    first_date, empty_date, third_date, stale_date = calendar.dates
    later_pages = make_responses(
        spark, make_page_body([{"uid": 7}]), first_id=2, request_date=third_date
    )
    inputs = (
        collected[0].unionByName(later_pages),
        *collected[1:],
        str(tmp_path),
        calendar,
    )
    table = upkeep.history_table(spark, str(tmp_path))

    assert upkeep.backfill_history(*inputs, stop_after=empty_date) == [
        first_date,
        empty_date,
    ]
    completed_files = list_data_files(tmp_path / f"date={first_date}")
    partial_rows = [
        {"date": day, "netuid": 64, "uid": 99} for day in (third_date, stale_date)
    ]
    table.put(frame(spark, table.schema, partial_rows))

    assert upkeep.backfill_history(*inputs) == [third_date, stale_date]
    assert upkeep.backfill_history(*inputs) == []
    assert list_data_files(tmp_path / f"date={first_date}") == completed_files
    assert collect_sorted_rows(table.read(), "date", "uid") == [
        (first_date, 1),
        (first_date, 2),
        (first_date, 4),
        (third_date, 7),
    ]


def test_refresh_removes_only_dates_without_rewards(spark, tmp_path):
    rows = [{"date": day, "netuid": 64, "incentive": 0.5} for day in (DAY, WEEK_LATER)]
    history_df = frame(spark, schemas.MINER_HISTORY, rows)
    series = upkeep.gini_series_table(spark, str(tmp_path))
    upkeep.store_gini_series(series, history_df)
    unaffected_files = list_data_files(tmp_path / f"date={WEEK_LATER}")

    observation = {
        "obs_id": 1,
        "netuid": 64,
        "observed_at": utc_timestamp("2025-02-13"),
        "incentive": 0.0,
    }
    upkeep.refresh_gini_series(
        series, history_df, frame(spark, schemas.MINER_OBSERVATIONS, [observation])
    )
    assert collect_sorted_rows(series.read()) == [(WEEK_LATER, 0.0, 1, False)]
    assert list_data_files(tmp_path / f"date={WEEK_LATER}") == unaffected_files


def test_incremental_refreshes_match_full_recomputation(spark, tmp_path):
    rows = [{"date": DAY, "netuid": netuid, "incentive": 9.0} for netuid in (1, 2)]
    history_df = frame(spark, schemas.MINER_HISTORY, rows)
    series = upkeep.gini_series_table(spark, str(tmp_path))
    upkeep.store_gini_series(series, history_df)
    for netuid, incentive in ((1, 1.0), (2, 3.0)):
        common_fields = {
            "netuid": netuid,
            "observed_at": utc_timestamp("2025-02-13"),
            "incentive": incentive,
        }
        observations = [
            {"obs_id": 10 * netuid + uid, "uid": uid, **common_fields}
            for uid in range(3)
        ]
        upkeep.refresh_gini_series(
            series, history_df, frame(spark, schemas.MINER_OBSERVATIONS, observations)
        )
    assert collect_sorted_rows(series.read()) == [
        (DAY, pytest.approx(0.25, abs=1e-6), 6, True)
    ]
