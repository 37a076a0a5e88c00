"""Tests against small, hand-calculated examples. All keys and documents are synthetic."""

from datetime import date, timedelta
from decimal import Decimal

from pytest import approx

from evenkeel import schemas
from evenkeel.calendars import Calendar
from evenkeel.constants import FAR_FUTURE_EPOCH as NEVER
from evenkeel.plans.overview.effects import event_study
from evenkeel.plans.quality import downloads, histories
from evenkeel.plans.rewards import emission, inequality, jobs, owners, prices
from evenkeel.plans.stake import entities, flows, publishing, revisions
from tests.support.frames import (
    DAY,
    frame,
    utc_timestamp,
    make_page_body,
    make_responses,
    collect_sorted_rows,
    shards,
)

# The two sampling timestamps fall in epochs 306337 and 307912.
TWO_WEEKS = Calendar.through(date(2024, 8, 24), date(2024, 8, 31))
FIRST = utc_timestamp("2024-08-24")
SECOND = utc_timestamp("2024-08-31")


def near(value):
    return approx(value, abs=1e-6)


def table(spark, schema, names, rows, **shared):
    records = (shared | dict(zip(names.split(), row, strict=True)) for row in rows)
    return frame(spark, schema, records)


def make_miner_history(spark, names, *rows):
    return table(spark, schemas.MINER_HISTORY, names, rows, date=DAY, netuid=1)


def validators(spark, *intervals):
    rows = (
        (i, entity, Decimal(start), Decimal(end))
        for i, (entity, start, end) in enumerate(intervals)
    )
    names = "validator_index entity_id activation_epoch exit_epoch"
    return table(spark, schemas.VALIDATORS, names, rows)


def make_entity_history(spark):
    weekly_counts = {
        FIRST: {"a": 4, "b": 3, "c": 2, "d": 1},
        SECOND: {"a": 4, "b": 1, "c": 4, "d": 1},
    }
    rows = [
        (entity, count, week)
        for week, counts in weekly_counts.items()
        for entity, count in counts.items()
    ]
    return frame(spark, schemas.ENTITY_HISTORY, rows)


def test_stake_restatement(spark):
    old_df, new_df = (
        validators(spark, *((entity, 0, NEVER) for entity in entity_ids))
        for entity_ids in ("aabb", "aaab")
    )
    result_df = revisions.stake_restatement(old_df, new_df, TWO_WEEKS)
    assert collect_sorted_rows(result_df, "week", "gini_change") == [
        (FIRST, near(0.25)),
        (SECOND, near(0.25)),
    ]


def test_coalition_turnover(spark):
    result_df = entities.coalition_turnover(make_entity_history(spark), threshold=0.51)
    assert collect_sorted_rows(result_df) == [(SECOND, FIRST, 2, 1, 1, 1)]


def test_entity_reward_estimate(spark):
    assert collect_sorted_rows(
        entities.entity_reward_estimate(make_entity_history(spark))
    ) == [
        ("a", 2, 8, near(0.16), 0.4),
        ("b", 2, 4, near(0.08), 0.2),
        ("c", 2, 6, near(0.12), 0.3),
        ("d", 2, 2, near(0.04), 0.1),
    ]


def test_validator_flows(spark):
    retained = ("a", 0, NEVER)
    exiting = ("b", 306337, 307912)
    entering = ("c", 307912, NEVER)
    validators_df = validators(
        spark, retained, exiting, entering, (None, 306338, NEVER), ("d", 306338, 307912)
    )
    assert collect_sorted_rows(
        flows.validator_flows_weekly(validators_df, TWO_WEEKS)
    ) == [(SECOND, 3, 2, 1, 1, 1, 1)]


def test_validator_survival(spark):
    cutoff, epochs_per_week = 369562, 1575
    start = cutoff - 3 * epochs_per_week
    intervals = [
        (start, start + epochs_per_week),
        (cutoff - epochs_per_week, NEVER),
        (start, cutoff - 1),
        (start, cutoff + 1),
    ]
    validators_df = validators(
        spark, *(("a", *interval) for interval in intervals), ("a", cutoff + 1, NEVER)
    )
    assert collect_sorted_rows(
        flows.validator_survival(validators_df, date(2025, 6, 1))
    ) == [
        (2025, 1, 4, 1, 1, 0.75),
        (2025, 2, 2, 1, 0, 0.375),
        (2025, 3, 1, 0, 1, 0.375),
    ]


def test_reward_progressivity(spark):
    history_df = make_miner_history(
        spark, "stake_tao_value incentive", (1.0, 0.75), (3.0, 0.25), (9.0, 0.0)
    )
    expected = (DAY, 2, near(0.25), near(-0.25), near(-0.5))
    assert collect_sorted_rows(inequality.reward_progressivity(history_df)) == [
        expected
    ]


def test_fallback_price_exposure(spark):
    names = "netuid alpha_price stake_tao_value emission_daily_tao"
    history_df = make_miner_history(
        spark, names, (1, 1.0, 2.0, 1.0), (1, 1.0, 4.0, None), (2, 0.5, 2.0, 3.0)
    )
    assert collect_sorted_rows(histories.fallback_price_exposure(history_df)) == [
        (DAY, 3, 2, 1, 0.75, 0.25)
    ]


def test_rolling_reward_gini_is_zero_when_top_earners_alternate(spark):
    next_week = DAY + timedelta(days=7)
    outside_window = DAY + timedelta(days=35)
    rows = [
        (DAY, "a", 3.0),
        (DAY, "b", 1.0),
        (next_week, "a", 0.1),
        (next_week, "b", 0.3),
    ]
    history_df = make_miner_history(
        spark, "date hotkey incentive", *rows, (outside_window, "c", 1.0)
    )
    assert collect_sorted_rows(inequality.rolling_reward_gini(history_df)) == [
        (DAY, 1, 2, near(0.25), near(0.25)),
        (next_week, 2, 2, near(0), near(0.25)),
        (outside_window, 1, 1, 0, 0),
    ]


def test_emission_series_and_per_subnet_normalization(spark, tmp_path):
    rows = (1, 0.1, 7000.0), (1, 0.1, float("nan")), (2, 0.6, None), (2, 0.0, 201.0)
    history_df = make_miner_history(spark, "netuid incentive emission_daily_tao", *rows)
    assert collect_sorted_rows(emission.emission_series(history_df)) == [
        (DAY, near(1296), near(972), 7200, 7201, True)
    ]
    normalized_df = jobs.normalize_emission(
        history_df, str(tmp_path), by=["date", "netuid"]
    )
    assert collect_sorted_rows(normalized_df, "netuid", "normalized_emission") == [
        (1, 648),
        (1, 648),
        (2, 1296),
    ]


def test_owner_incentive_gini(spark):
    observations = [
        (1, 1, "a"),
        (2, 2, "a"),
        (3, 3, "a"),
        (4, 4, "b"),
        (5, 4, "late"),
        (6, 5, None),
    ]
    shared = {"netuid": 1, "observed_at": utc_timestamp("2025-02-13"), "incentive": 0.5}
    observations_df = table(
        spark, schemas.MINER_OBSERVATIONS, "obs_id uid coldkey", observations, **shared
    )
    assert collect_sorted_rows(owners.owner_incentive_gini(observations_df)) == [
        (DAY, 4, 2, near(0), near(0.25), 0.75, 1)
    ]


def test_owner_clusters_handle_long_chain_and_star_graphs(spark):
    chain_edges = [
        (f"link{i}", f"c{(i + offset) * 37 % 301:03}")
        for i in range(300)
        for offset in (0, 1)
    ]
    star_edges = [
        (f"spoke{i}", owner) for i in range(200) for owner in ("the hub", f"s{i:03}")
    ]
    result_df = owners.owner_clusters(
        frame(spark, "hotkey string, coldkey string", chain_edges + star_edges)
    )
    cluster_sizes_df = result_df.groupBy(
        "cluster_id", "cluster_owners", "cluster_hotkeys"
    ).count()
    assert collect_sorted_rows(cluster_sizes_df) == [
        ("c000", 301, 300, 301),
        ("s000", 201, 200, 201),
    ]


def test_price_arrival_audit(spark):
    evening_tick = (1, utc_timestamp("2025-02-13T18:00"), 4.0)
    noon_tick = (2, utc_timestamp("2025-02-13T12:00"), 2.0)
    names = "tick_id observed_at price"
    ticks_df = table(
        spark,
        schemas.PRICE_TICKS,
        names,
        [evening_tick, noon_tick, noon_tick],
        netuid=1,
    )
    assert collect_sorted_rows(prices.price_arrival_audit(ticks_df)) == [
        (DAY, 1, 2, 2.0, 4.0, True, 3.0)
    ]


def test_snapshot_validation(spark):
    complete_record = {
        "validator": {
            "withdrawal_credentials": None,
            "activation_epoch": 1,
            "exit_epoch": "2",
        }
    }
    envelope = {"data": [complete_record, {"exit_epoch": "soon"}, None, {}]}
    shards_df = shards(
        spark, envelope, [{"validator": 7}], {"code": 500}, '[{"index":1}],"x":1'
    )
    assert collect_sorted_rows(downloads.snapshot_validation(shards_df)) == [
        (0, "envelope", 4, 2, "exit_epoch", 1, 1, 1, 1),
        (1, "array", 1, 1, "validator", 0, 0, 0, 0),
        (2, "no_data", 0, 0, None, 0, 0, 0, 0),
        (3, "broken", 0, 0, None, 0, 0, 0, 0),
    ]


def test_fetch_completeness(spark):
    last_page = make_page_body([])
    responses = [
        (1, 1, 200, make_page_body([], 2)),
        (2, 2, 429, None),
        (3, 2, 200, "{"),
        (4, 3, 200, last_page),
    ]
    names = "response_id page http_status body"
    shared = {"fetch_id": 1, "request_date": DAY}
    miner_pages_df = table(spark, schemas.MINER_PAGES, names, responses, **shared)
    price_pages_df = table(
        spark, schemas.PRICE_PAGES, names, [(1, 1, 200, last_page)], **shared
    )
    assert collect_sorted_rows(
        downloads.fetch_completeness(miner_pages_df, price_pages_df)
    ) == [
        ("miners", 1, DAY, 4, 1, 1, 2, 3, 1, False),
        ("prices", 1, DAY, 1, 0, 0, 1, 1, 0, True),
    ]


def test_miner_record_quarantine(spark):
    records = [
        {"uid": 1, "block_number": 5, "trust": None},
        {"uid": 1, "block_number": 9, "stake": "n/a", "hotkey": None},
        {"uid": 2, "hotkey": "bare"},
        {"uid": 2, "emission": None},
    ]
    result_df = downloads.malformed_miner_records(
        make_responses(spark, make_page_body(records))
    )
    assert collect_sorted_rows(
        result_df, "pos", "uid", "bad_field", "is_latest", "has_valid_record"
    ) == [
        (1, 1, "stake", True, True),
        (2, 2, "hotkey", True, False),
        (3, 2, "emission", False, False),
    ]


def test_event_study(spark):
    first_pre_date, last_pre_date, event_date = (
        FIRST.date() + timedelta(weeks=weeks) for weeks in (-1, 0, 1)
    )
    # Two miners with incentives 1 and x have a Gini coefficient of (x - 1) / (2x + 2).
    max_incentives = {
        (1, first_pre_date): 1.0,
        (1, last_pre_date): 3.0,
        (1, event_date): 7.0,
        (2, last_pre_date): 1.0,
        (2, event_date): 1.0,
        (3, last_pre_date): 9.0,
        (4, event_date): 9.0,
    }
    rows = [
        (*key, incentive) for key, x in max_incentives.items() for incentive in (1.0, x)
    ]
    # The stake Gini is 0 on the first date and 0.25 from the second date onward.
    validators_df = validators(
        spark, ("a", 0, NEVER), ("b", 0, NEVER), *[("a", 306337, NEVER)] * 2
    )
    result_df = event_study(
        make_miner_history(spark, "netuid date incentive", *rows),
        validators_df,
        event=event_date,
    )
    assert collect_sorted_rows(result_df) == [
        (first_pre_date, "pre", 1, near(-1 / 8), near(-1 / 8), near(0), None),
        (last_pre_date, "pre", 2, near(1 / 16), near(1 / 16), near(0), near(0)),
        (event_date, "post", 2, near(1 / 8), near(1 / 16), near(1 / 16), near(1 / 16)),
    ]


def test_validator_versions(spark):
    updates = [
        (0, "a", 5, 1),
        (0, "x", 7, 3),
        (0, "b", 7, 2),
        (0, "a", 9, 0),
        (1, None, 6, 4),
    ]
    epochs = {"activation_epoch": Decimal(0), "exit_epoch": Decimal(NEVER)}
    names = "validator_index entity_id seen_epoch update_id"
    updates_df = table(
        spark, schemas.VALIDATOR_UPDATES, names, [*updates, (1, None, 8, 5)], **epochs
    )
    result_df = revisions.validator_versions(
        validators(spark, ("a", 0, NEVER)), updates_df
    )
    columns = "validator_index version from_epoch to_epoch entity_id entity_changed"
    assert collect_sorted_rows(result_df, *columns.split()) == [
        (0, 1, None, 7, "a", False),
        (0, 2, 7, 9, "b", True),
        (0, 3, 9, None, "a", True),
        (1, 1, 6, None, None, False),
    ]


def test_gini_change_drivers(spark):
    third_week = SECOND + timedelta(weeks=1)
    weekly_counts = {
        FIRST: {"a": 1, "b": 1, "gone": 4},
        third_week: {"a": 1, "b": 3, "new": 2},
    }
    rows = [
        (entity, count, week)
        for week, counts in weekly_counts.items()
        for entity, count in counts.items()
    ]
    result_df = entities.stake_gini_change_drivers(
        frame(spark, schemas.ENTITY_HISTORY, rows)
    )
    ginis_and_effects = map(near, (1 / 3, 2 / 9, -1 / 3, 1 / 4, 2 / 9 - 1 / 4))
    assert collect_sorted_rows(result_df) == [
        (third_week, FIRST, 2, 1, 1, *ginis_and_effects)
    ]


def test_consolidation_breaks_ties_column_by_column(spark, tmp_path):
    duplicates_by_uid = {
        None: [(0, "a", 0.0, True), (None, "z", 9.0, False)],
        1: [(5, "a", 0.0, True), (5, "Z", 9.0, False), (5, None, 9.0, False)],
        2: [(5, "a", float("nan"), True), (5, "a", float("inf"), False)],
        3: [(5, "a", -1.0, True), (5, "a", -1.0, False), (5, "a", None, False)],
    }
    rows = [
        (uid, *row)
        for uid, duplicates in duplicates_by_uid.items()
        for row in reversed(duplicates)
    ]
    history_df = make_miner_history(
        spark, "uid block hotkey stake_tao_value active", *rows
    )
    deduplicated_df = jobs.consolidate_history(history_df, str(tmp_path))
    assert collect_sorted_rows(deduplicated_df, "uid", "active", "source_rows") == [
        (uid, True, len(duplicates)) for uid, duplicates in duplicates_by_uid.items()
    ]


def test_publish_snapshot_reports_counts_for_each_policy(spark, tmp_path):
    valid_records = [
        {"withdrawal_credentials": entity, "activation_epoch": 0}
        for entity in ("a", "a", "b", None)
    ]
    shards_df = shards(
        spark,
        {"data": valid_records},
        [7, {"exit_epoch": "soon"}],
        {"code": 500},
        "[{}] x",
    )
    history_table = publishing.PublishedHistoryTable(spark, str(tmp_path))
    history_table.publish(make_entity_history(spark))
    for policy, expected in (("stop", (False, 8, 4, 20)), ("skip", (True, 4, 2, 6))):
        result_df = publishing.publish_snapshot(
            shards_df, history_table, policy, TWO_WEEKS
        )
        assert collect_sorted_rows(result_df) == [(policy, 4, 1, 4, 2, *expected)]
