"""Tests for readers, writers and the shared folder. The malformed documents are synthetic."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id, to_json

from evenkeel import schemas
from evenkeel.sources import pages, snapshots, tables, workspace
from evenkeel.sources.documents import is_valid_json
from evenkeel.sources.sinks import write_csv, write_parquet
from tests.support.frames import (
    DAY,
    frame,
    utc_timestamp,
    make_page_body,
    make_responses,
    collect_sorted_rows,
    shards,
)

INVALID_JSON = [
    None,
    "",
    "<html>bad gateway</html>",
    '{"data": [{"uid": 1}, {"uid"',
    '{"data": [{"uid": 1}]',
    '{"data": [{"uid": 1}]}}',
    '{"data": [{"uid": 1}]} and more',
    '{"data": [{"uid": 1},]}',
    "{'data': [{'uid': 1}]}",
    '{"data": [{"uid": NaN}]}',
    '{"data":[{"uid":2}]},"pagination":{"next_page":null}',
    '{"data":[{"uid":2}]},"complete":true}',
    '[{"index":1}],"x":1',
    '[{"index":1}]},"x":{',
    '{"other": tru, "data": [{"uid": 1}]}',
]
VALID_WITHOUT_RECORDS = [
    "null",
    "7",
    "{}",
    '{"data": {"uid": 1}}',
    '[{"data": [{"uid": 1}]}]',
]


def collect_record_texts(records):
    return collect_sorted_rows(records.select("pos", to_json("record")))


def test_malformed_or_wrong_shape_documents_yield_no_records(spark):
    responses = make_responses(spark, *INVALID_JSON, *VALID_WITHOUT_RECORDS)
    assert pages.extract_page_records(responses).isEmpty()
    assert snapshots.extract_snapshot_records(
        shards(spark, *INVALID_JSON[1:])
    ).isEmpty()
    valid_bodies = collect_sorted_rows(
        responses.where(is_valid_json(col("body"))), "body"
    )
    assert valid_bodies == sorted((body,) for body in VALID_WITHOUT_RECORDS)


def test_http_error_status_yields_no_records(spark):
    assert pages.extract_page_records(
        make_responses(spark, make_page_body([{}]), http_status=502)
    ).isEmpty()


def test_positions_count_all_elements_and_duplicate_keys_keep_last_value(spark):
    body = '{"data": [null, {"uid": 1, "uid": 2}, "{}", [], {}]}'
    assert collect_record_texts(
        pages.extract_page_records(make_responses(spark, body))
    ) == [(1, '{"uid":2}'), (4, "{}")]


def test_response_log_round_trip(spark, odd_dir, tmp_path):
    responses = tables.load_table(spark, odd_dir, "miner_pages")
    pages.write_response_log(responses, str(tmp_path))
    assert (tmp_path / "request_date=2025-02-13").is_dir()
    assert collect_sorted_rows(
        pages.read_miner_pages(spark, str(tmp_path), "log")
    ) == collect_sorted_rows(responses)


def test_page_files_derive_request_columns_from_partition_paths(spark, tmp_path):
    body = json.dumps({"data": [{"netuid": 1}]}, indent=2)
    for folder in (
        "miners/date=2025-02-13/netuid=64/page=2",
        "prices/date=2025-02-13/page=3",
    ):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "response.json").write_text(body)

    miners = pages.read_miner_pages(spark, str(tmp_path / "miners"), "files")
    prices = pages.read_price_pages(spark, str(tmp_path / "prices"), "files")
    assert collect_sorted_rows(
        miners, "request_date", "netuid", "response_id", "body"
    ) == [(DAY, 64, 2, body)]
    price_records = pages.extract_page_records(prices)
    assert collect_sorted_rows(price_records, "request_date", "response_id", "pos") == [
        (DAY, 3, 0)
    ]


def test_snapshots_accept_envelopes_and_top_level_arrays(spark, tmp_path):
    documents = [
        '{"data": [{"index": 1}]}',
        '\n [null,\n {"index": 2}]',
        '{"code": 500}',
        "[{",
    ]
    for index, text in enumerate(documents):
        (tmp_path / f"{index}.json").write_text(text)

    expected = [(0, "null"), (0, '{"index":1}'), (1, '{"index":2}')]
    assert (
        collect_record_texts(
            snapshots.extract_snapshot_records(shards(spark, *documents))
        )
        == expected
    )
    assert (
        collect_record_texts(
            snapshots.read_snapshot(spark, str(tmp_path), "files").records
        )
        == expected
    )
    with pytest.raises(KeyError, match="other"):
        snapshots.read_snapshot(spark, str(tmp_path), "other")


@pytest.fixture
def session(spark):
    """Return a session that splits small files into many partitions to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "701")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def count_nonempty_partitions(df):
    return df.select(spark_partition_id()).distinct().count()


def make_mixed_records():
    records = [
        {"index": str(i), "note": 'é {"index": ]}', "validator": {}} for i in range(200)
    ]
    return [
        None,
        {"flat": 1},
        *records[:90],
        "text",
        [],
        {"a": 1, "index": 2},
        *records[90:],
        7,
    ]


@pytest.mark.parametrize(
    "text",
    [
        json.dumps({"finalized": False, "data": make_mixed_records(), "after": [1]}),
        json.dumps(make_mixed_records(), separators=(",", ":"), ensure_ascii=False),
        json.dumps({"data": make_mixed_records()}, indent=2),
        json.dumps(make_mixed_records(), indent="\t").replace("\n", "\r\n"),
    ],
    ids=["envelope", "compact array", "pretty-printed", "tabs and carriage returns"],
)
def test_parallel_read_of_large_document_preserves_records_and_order(
    session, tmp_path, text
):
    (tmp_path / "snapshot.json").write_text(text, encoding="utf-8")
    records, raw_records = (
        snapshots.read_snapshot(session, str(tmp_path), "document", as_text).records
        for as_text in (False, True)
    )
    assert [
        json.loads(record) for *_, record in collect_sorted_rows(raw_records)
    ] == make_mixed_records()
    rows = collect_sorted_rows(records.select("shard_id", "pos", to_json("record")))
    assert [json.loads(record) for *_, record in rows] == make_mixed_records()
    assert count_nonempty_partitions(records) > 10


def test_large_document_is_split_regardless_of_record_key_order(session, tmp_path):
    records = [
        {"balance": "1", "index": i, "validator": {"slashed": False}}
        for i in range(200)
    ]
    path = tmp_path / "sorted keys 100%.json"
    path.write_text(json.dumps({"data": records}))
    raw_records = snapshots.read_snapshot(
        session, str(path), "document", as_text=True
    ).records
    assert [
        json.loads(record) for *_, record in collect_sorted_rows(raw_records)
    ] == records
    assert count_nonempty_partitions(raw_records) > 10


@pytest.mark.parametrize(
    "text",
    [
        json.dumps({"data": make_mixed_records()})[:-20],
        '{"data":[{"index":1},{"index":2},',
        '{"data":[{"index":1},{"index":2}',
        '{"data":[{"index":1},{"index"',
        '{"data":[',
        '{"data":[{"index":1},{"index":2}]',
    ],
    ids=[
        "in a record",
        "after a comma",
        "after a record",
        "after a key",
        "before any",
        "at last",
    ],
)
def test_truncated_document_raises(spark, tmp_path, text):
    (tmp_path / "snapshot.json").write_text(text)
    with pytest.raises(
        snapshots.CorruptSnapshotError, match="snapshot.json breaks off"
    ):
        snapshots.read_snapshot(
            spark, str(tmp_path / "snapshot.json"), "document"
        ).records.count()


@pytest.mark.parametrize("stored", [DAY, "2025-02-13"])
def test_miner_history_accepts_date_or_string_column(spark, tmp_path, stored):
    pq.write_table(
        pa.table({"date": [stored], "incentive": [0.5]}), tmp_path / "history.parquet"
    )
    history = tables.read_miner_history(spark, str(tmp_path))
    assert history.schema == schemas.MINER_HISTORY
    assert collect_sorted_rows(history, "date", "incentive") == [(DAY, 0.5)]


@pytest.mark.parametrize("unit", ["us", "ns"])
def test_entity_history_accepts_microsecond_and_nanosecond_timestamps(
    spark, tmp_path, unit
):
    week = utc_timestamp("2024-08-24")
    weeks = pa.array([week], pa.timestamp(unit, "UTC"))
    arrow_table = pa.table({"entity_id": ["a"], "validator_count": [2], "week": weeks})
    pq.write_table(arrow_table, tmp_path / "history.parquet")
    assert collect_sorted_rows(tables.read_entity_history(spark, str(tmp_path))) == [
        ("a", 2, week)
    ]


def test_write_parquet_overwrites_and_uses_snappy(spark, tmp_path):
    write_parquet(spark.range(5), str(tmp_path))
    assert collect_sorted_rows(write_parquet(spark.range(2), str(tmp_path))) == [
        (0,),
        (1,),
    ]
    assert list(tmp_path.glob("*.snappy.parquet"))


def test_csv_has_header_utc_timestamps_and_full_precision_doubles(spark, tmp_path):
    rows = [(utc_timestamp("2024-02-18"), 1 / 3), (utc_timestamp("2024-02-17"), None)]
    result_df = write_csv(
        frame(spark, "date timestamp, gini double", rows), str(tmp_path), ["date"]
    )
    (csv_path,) = tmp_path.glob("*.csv")
    assert csv_path.read_text().splitlines() == [
        "date,gini",
        "2024-02-17 00:00:00+00:00,",
        "2024-02-18 00:00:00+00:00,0.3333333333333333",
    ]
    assert collect_sorted_rows(result_df) == rows[::-1]


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = workspace.materialize(spark.range(3))
    shared_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(path.startswith(shared_uri) for path in materialized_df.inputFiles())
    assert materialized_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
