"""Tests for the stake jobs on small inputs with known results. All credentials are synthetic."""

import json
import logging
import re
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from evenkeel import schemas
from evenkeel.calendars import Calendar, EpochConverter
from evenkeel.constants import FAR_FUTURE_EPOCH
from evenkeel.plans.stake import jobs, queries
from evenkeel.plans.stake.concentration import stake_concentration
from evenkeel.plans.stake.history import entity_history
from evenkeel.plans.stake.records import parse_validators
from evenkeel.plans.stake.upkeep import EntityHistoryTable, ValidatorTable
from evenkeel.sources.snapshots import (
    Snapshot,
    read_snapshot,
    snapshot_from_shards,
    extract_snapshot_records,
)
from tests.support.faults import list_data_files, stopped_while_publishing
from tests.support.frames import frame, utc_timestamp, collect_sorted_rows, shards
from tests.support.plans import recorded_steps

# The sample timestamps fall in epochs 306337, 307912 and 309487.
THREE_WEEKS = Calendar.through(date(2024, 8, 24), date(2024, 9, 7))
WEEKS = [utc_timestamp(day.isoformat()) for day in THREE_WEEKS.dates]


def make_validator(entity_id, activation_epoch, **fields):
    return {
        "withdrawal_credentials": entity_id,
        "activation_epoch": activation_epoch,
        **fields,
    }


RECORDS = [
    {"validator": make_validator("A", "0", exit_epoch=str(FAR_FUTURE_EPOCH))},
    {"validator": make_validator("A", "306337")},
    {"validator": make_validator("A", "306338")},
    {"validator": make_validator("B", "0", exit_epoch="307912")},
    make_validator("C", 0, exit_epoch=307913),
    {"validator": {"activation_epoch": "307912"}},
    {"validator": {"withdrawal_credentials": "D"}},
    {"validator": make_validator(None, "0")},
]
EXPECTED_COUNTS = [
    {"A": 2, "B": 1, "C": 1},
    {"A": 3, "C": 1, "unknown": 1},
    {"A": 3, "unknown": 1},
]
EXPECTED_ENTITY_HISTORY = sorted(
    (entity, count, week)
    for week, counts in zip(WEEKS, EXPECTED_COUNTS, strict=True)
    for entity, count in counts.items()
)


@pytest.fixture(scope="module")
def records(spark):
    return extract_snapshot_records(shards(spark, {"data": RECORDS}))


def test_history_uses_half_open_intervals_and_logs_counts(spark, tmp_path, caplog):
    snapshot = snapshot_from_shards(
        shards(spark, {"data": RECORDS}, '{"data": [', {"code": 500})
    )
    with caplog.at_level(logging.INFO, "evenkeel"):
        assert (
            collect_sorted_rows(
                jobs.build_entity_history(snapshot, str(tmp_path), THREE_WEEKS)
            )
            == EXPECTED_ENTITY_HISTORY
        )
    assert "8 rows of 4 distinct entities" in caplog.text
    assert "1 snapshot documents are not valid JSON" in caplog.text


def test_history_handles_epochs_not_aligned_with_sampling_interval(spark):
    converter = EpochConverter(
        genesis=int(WEEKS[0].timestamp()) - 5, seconds_per_epoch=250_000
    )
    intervals = [
        (f"{start}-{end}", start, end) for start in range(6) for end in range(7)
    ]
    validators = frame(
        spark, "entity_id string, activation_epoch bigint, exit_epoch bigint", intervals
    )
    assert collect_sorted_rows(entity_history(validators, THREE_WEEKS, converter)) == [
        (entity_id, 1, week)
        for entity_id, start, end in intervals
        for week in WEEKS
        if start <= converter.epoch_on(week.date()) < end
    ]


@pytest.mark.parametrize(
    ("field", "record"),
    [
        ("record", None),
        ("validator", {"validator": "pruned"}),
        ("activation_epoch", make_validator(None, "1.5")),
        ("exit_epoch", {"validator": make_validator("A", "0", exit_epoch=None)}),
    ],
)
def test_strict_mode_reports_invalid_field_and_preserves_output(
    spark, tmp_path, field, record
):
    invalid_df = extract_snapshot_records(shards(spark, RECORDS, [{}, record]))
    lenient_df = jobs.build_entity_history(
        Snapshot(invalid_df), str(tmp_path), THREE_WEEKS, strict=False
    )
    message = f"invalid {field} in shard 1 at position 1"
    with pytest.raises(Exception, match=message):
        jobs.build_entity_history(Snapshot(invalid_df), str(tmp_path), THREE_WEEKS)
    with pytest.raises(Exception, match=message):
        entity_history(parse_validators(invalid_df)).collect()
    assert collect_sorted_rows(lenient_df) == EXPECTED_ENTITY_HISTORY


def test_report_averages_after_forward_fill_and_is_idempotent(records, tmp_path):
    for _ in range(2):
        report = collect_sorted_rows(
            jobs.stake_report(Snapshot(records), str(tmp_path), THREE_WEEKS)
        )
    expected_ginis = [0.166666654167] * 7 + [0.266666650667] * 7 + [0.249999987500]
    assert [row[1] for row in report] == pytest.approx(expected_ginis, abs=1e-11)
    assert [row[-1] for row in report] == pytest.approx(
        [0.218888874756] * 15, abs=1e-11
    )

    (csv_path,) = (tmp_path / "daily_concentration").glob("*.csv")
    header, *lines = csv_path.read_text().splitlines()
    assert header == "date,gini,entity_count,total_validators,nakamoto_33"
    assert len(lines) == 15 and lines == sorted(lines)
    assert lines[0].startswith("2024-08-24 00:00:00+00:00,") and lines[0].endswith(
        ",3,4,1"
    )


def test_weekly_series_with_custom_threshold(spark):
    weekly = stake_concentration(
        frame(spark, schemas.ENTITY_HISTORY, EXPECTED_ENTITY_HISTORY), 0.51, daily=False
    )
    assert collect_sorted_rows(weekly, "date", "nakamoto_51") == list(
        zip(WEEKS, [2, 1, 1], strict=True)
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_archive_preserves_all_record_values(request, spark, folder, caplog):
    data_dir = request.getfixturevalue(folder)
    expected = {}
    for shard in pq.read_table(f"{data_dir}/snapshot_shards.parquet").to_pylist():
        try:
            document = json.loads(shard["body"])
        except json.JSONDecodeError:
            continue
        elements = document.get("data") if isinstance(document, dict) else document
        for pos, element in enumerate(elements if isinstance(elements, list) else []):
            if isinstance(element, dict):
                index = str(element.get("index"))
                parsed_index = (
                    int(index) if index.isdigit() and int(index) < 2**63 else None
                )
                expected[shard["shard_id"], pos] = (parsed_index, len(element), element)

    with caplog.at_level(logging.INFO, "evenkeel"):
        archived = collect_sorted_rows(queries.snapshot_archive(spark, data_dir))
    assert f"archived {len(expected)} validator records" in caplog.text
    assert len(archived) == len(expected)
    for shard_id, pos, index, field_count, line in archived:
        assert "\n" not in line
        assert (index, field_count, json.loads(line)) == expected[shard_id, pos]


def test_archive_preserves_values_not_representable_in_spark(spark, tmp_path, caplog):
    record = (
        f'{{"big":{"1234567" * 6},"huge":1e400,"fine":0.{"3" * 50},"half":"\\ud800x"}}'
    )
    snapshot = snapshot_from_shards(shards(spark, f"[\n{record}]", "[{"), as_text=True)
    assert collect_sorted_rows(jobs.archive_snapshot(snapshot, str(tmp_path))) == [
        (0, 0, None, 4, record)
    ]
    assert "1 snapshot documents are not valid JSON" in caplog.text


def test_archive_uses_no_python_udfs_or_shuffles(spark, sample_dir, tmp_path):
    with recorded_steps(spark, tmp_path) as plan_nodes:
        queries.snapshot_archive(spark, sample_dir).toArrow()
    assert "Generate" in plan_nodes
    assert not [
        node for node in plan_nodes if re.search("Python|Arrow|Pandas|Exchange", node)
    ]


def test_history_can_be_built_from_archive(spark, tmp_path):
    jobs.archive_snapshot(
        snapshot_from_shards(shards(spark, RECORDS), as_text=True), str(tmp_path)
    )
    validators = parse_validators(
        read_snapshot(spark, str(tmp_path), "archive").records
    )
    assert (
        collect_sorted_rows(entity_history(validators, THREE_WEEKS))
        == EXPECTED_ENTITY_HISTORY
    )


def test_periods_load_in_any_order_without_rewriting_other_partitions(
    spark, records, tmp_path
):
    earlier_row = ("old", 5, utc_timestamp("2024-08-17"))
    table = EntityHistoryTable(spark, str(tmp_path))
    table.start_from(
        frame(spark, schemas.ENTITY_HISTORY, [earlier_row, ("stale", 1, WEEKS[1])])
    )
    unaffected_files = list_data_files(tmp_path / "week_date=2024-08-17")

    first, second = (Calendar(day, size=2) for day in THREE_WEEKS.dates[:2])
    for period in (second, first, second):
        table.load_period(parse_validators(records), period)
    assert collect_sorted_rows(table.read()) == sorted(
        [earlier_row, *EXPECTED_ENTITY_HISTORY]
    )
    assert list_data_files(tmp_path / "week_date=2024-08-17") == unaffected_files


def test_validator_upsert_recovers_from_failure_and_ignores_stale_updates(
    spark, tmp_path
):
    def make_record(index, entity_id, **version_fields):
        epochs = {
            "activation_epoch": Decimal(0),
            "exit_epoch": Decimal(FAR_FUTURE_EPOCH),
        }
        return {
            "validator_index": index,
            "entity_id": entity_id,
            **epochs,
            **version_fields,
        }

    def make_updates(*updates):
        rows = (
            make_record(index, entity_id, seen_epoch=epoch, update_id=update_id)
            for index, entity_id, epoch, update_id in updates
        )
        return frame(spark, schemas.VALIDATOR_UPDATES, rows)

    table = ValidatorTable(spark, str(tmp_path))
    table.start_from(
        frame(
            spark, schemas.VALIDATORS, [make_record(index, "A") for index in range(3)]
        )
    )
    updates = make_updates(
        (0, None, 9, 1), (0, "later", 9, 2), (1, "A", 9, 3), (10**9, "N", 9, 4)
    )

    with stopped_while_publishing(tmp_path / "bucket=0"):
        table.upsert(updates)
    for batch in (updates, make_updates((0, "older", 8, 0))):
        table.upsert(batch)
        assert collect_sorted_rows(
            table.read(), "validator_index", "entity_id", "seen_epoch", "outcome"
        ) == [
            (0, None, 9, "updated"),
            (1, "A", 9, "unchanged"),
            (2, "A", None, "unchanged"),
            (10**9, "N", 9, "inserted"),
        ]


def test_bucket_count_scales_with_table_and_bucket_size_is_persisted(spark, tmp_path):
    validators = frame(
        spark, schemas.VALIDATORS, [{"validator_index": i} for i in range(300)]
    )
    ValidatorTable(spark, str(tmp_path), indexes_per_bucket=1).start_from(validators)
    files_before = list_data_files(tmp_path)
    assert len(files_before) == 300

    update = {"validator_index": 299, "entity_id": "A", "seen_epoch": 1, "update_id": 1}
    ValidatorTable(spark, str(tmp_path)).upsert(
        frame(spark, schemas.VALIDATOR_UPDATES, [update])
    )
    assert [file.parent.name for file in files_before ^ list_data_files(tmp_path)] == [
        "bucket=299"
    ] * 2
