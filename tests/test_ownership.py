"""Tests for backfilling owners into a stored history table. All keys are synthetic."""

from datetime import timedelta

import pytest

from evenkeel import schemas
from evenkeel.plans.rewards.ownership import backfill_owners, daily_owners, with_owners
from evenkeel.plans.rewards.upkeep import history_table
from tests.support.faults import stopped_while_publishing
from tests.support.frames import (
    DAY,
    frame,
    utc_timestamp,
    make_page_body,
    make_responses,
    collect_sorted_rows,
)

OWNERSHIP_COLUMNS = "hotkey", "date", "coldkey", "owner_date", "owner_basis"


def day(offset):
    return DAY + timedelta(days=offset)


@pytest.fixture
def owners(spark):
    def make_record(hotkey, coldkey, block):
        return {
            "hotkey": {"ss58": hotkey},
            "coldkey": {"ss58": coldkey},
            "block_number": block,
        }

    def make_observation(observed_at, *values):
        fields = zip(("hotkey", "coldkey", "block_number"), values, strict=True)
        return dict(fields, observed_at=utc_timestamp(observed_at))

    records = [
        make_record("k", "b", 5),
        make_record("k", "a", 4),
        make_record("k", None, 9),
        make_record(None, "x", 1),
    ]
    observation_rows = [
        make_observation("2025-02-13T00:00", "k", "B", 5),
        make_observation("2025-02-13T23:59", "k", "A", None),
        make_observation("2025-02-20T00:00", "k", "buyer", None),
        make_observation("2025-02-14T00:00", "K ", "other", 1),
    ]
    observations = frame(spark, schemas.MINER_OBSERVATIONS, observation_rows)
    return daily_owners(make_responses(spark, make_page_body(records)), observations)


@pytest.fixture
def history(spark):
    rows = [
        ("k", -7),
        ("k", 0),
        ("k", 0),
        ("k", 6),
        ("k", 7),
        ("k", 70),
        ("K", 1),
        (None, 0),
    ]
    return frame(
        spark, schemas.MINER_HISTORY, ({"hotkey": k, "date": day(n)} for k, n in rows)
    )


EXPECTED = [
    (None, day(0), None, None, "none"),
    ("K", day(1), None, None, "none"),
    ("k", day(-7), "B", day(0), "later"),
    ("k", day(0), "B", day(0), "same_day"),
    ("k", day(0), "B", day(0), "same_day"),
    ("k", day(6), "B", day(0), "earlier"),
    ("k", day(7), "buyer", day(7), "same_day"),
    ("k", day(70), "buyer", day(7), "earlier"),
]


def test_with_owners_uses_asof_owner_and_falls_back_to_earliest(history, owners):
    assert (
        collect_sorted_rows(with_owners(history, owners), *OWNERSHIP_COLUMNS)
        == EXPECTED
    )


def test_interrupted_backfill_loses_no_rows_and_rerun_is_idempotent(
    spark, history, owners, tmp_path
):
    table = history_table(spark, str(tmp_path))
    table.overwrite(history)
    with stopped_while_publishing(tmp_path / "date=2025-02-13"):
        backfill_owners(table, owners)
    for _ in range(2):
        assert (
            collect_sorted_rows(backfill_owners(table, owners), *OWNERSHIP_COLUMNS)
            == EXPECTED
        )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(history)
