"""Tests for structure-aware JSON splitting. All corrupt documents are synthetic."""

import gzip
import json
from collections import defaultdict
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id

from evenkeel.sources import json_files
from evenkeel.sources.json_files import read_json_files, extract_record_texts
from tests.support.frames import frame, collect_sorted_rows
from tests.support.json_texts import (
    is_json,
    plain_elements,
    make_valid_and_corrupt_documents,
)

SMALL_DOCUMENT = (
    '{"pre":{"data":[0,1]}, "data":[{"index":1,"a":{"index":"],\\"é\\\\"}},\n'
    ' null,"x,y",[2,3],45],"meta":{"a":[1,{"b":2,"c":3}],"d":4}}'
)


def read(spark, input_dir, contents, block_bytes):
    """Write each item to a file, read it back, and return (error, ordered records) per file."""
    for file_index, content in enumerate(contents):
        data = content.encode() if isinstance(content, str) else content
        (input_dir / f"100% of {file_index}").write_bytes(data)
    result = read_json_files(spark, str(input_dir), "data", block_bytes)
    records = defaultdict(list)
    for file_id, pos, text in collect_sorted_rows(result.records):
        assert pos == len(records[file_id]) and len(text.splitlines()) == 1
        records[file_id].append(json.loads(text))
    results_by_index = {
        int(unquote(path).split()[-1]): (error, records[file_id])
        for file_id, path, error in collect_sorted_rows(result.verdicts)
    }
    return [results_by_index[file_index] for file_index in range(len(contents))]


@pytest.mark.parametrize("block_bytes", [1, 40, 1 << 20])
def test_reader_matches_reference_parser_for_any_layout(
    scattered, tmp_path, block_bytes
):
    texts = make_valid_and_corrupt_documents(250, seed=block_bytes)
    results = read(scattered, tmp_path, texts, block_bytes)
    for text, (error, records) in zip(texts, results, strict=True):
        assert (error is None, records) == (is_json(text), plain_elements(text)), text


@pytest.mark.parametrize("block_bytes", [1, 25])
def test_rejects_files_truncated_at_any_byte(spark, tmp_path, block_bytes):
    documents = [
        text.encode()
        for text in (
            SMALL_DOCUMENT,
            json.dumps(plain_elements(SMALL_DOCUMENT), indent=1),
        )
    ]
    prefixes = [content[:end] for content in documents for end in range(len(content))]
    results = read(spark, tmp_path, documents + prefixes, block_bytes)
    assert results[:2] == [(None, plain_elements(SMALL_DOCUMENT))] * 2
    assert all(error and not records for error, records in results[2:])


def test_invalid_files_report_descriptive_errors(spark, tmp_path):
    cases = {
        "": "is empty",
        '{"data":[{"index":1},{"index":2}],"meta":{"a":1}': "breaks off",
        '["a,"b"]': "breaks off",
        "[1,2],": "is not exactly one",
        "[1],[2]": "is not exactly one",
        "index,entity\n1,a\n": "is not exactly one",
        "\ufeff[1,2]": "is not exactly one",
        "\ufeff": "is not exactly one",
        "[1,2] and more": "is not valid JSON after byte 3",
        '{"a":1,"b":2}\n{"a":1,"b":2}': "is not valid JSON after byte 7",
        "[1,2,,3]": "is not valid JSON after byte 5",
        "[,1]": "is not valid JSON after byte 0",
        '{"data":[1,2}]': "is not valid JSON after byte 11",
        b'[1,"\xff"]': "is not valid JSON after byte 3",
        " \n": "is not valid JSON after byte 0",
    }
    results = read(spark, tmp_path, list(cases), block_bytes=1)
    for (content, expected_prefix), (error, records) in zip(
        cases.items(), results, strict=True
    ):
        assert error and error.startswith(expected_prefix) and not records, (
            content,
            error,
        )


def test_rejects_compressed_file(spark, tmp_path):
    (tmp_path / "snapshot.json.gz").write_bytes(gzip.compress(b"[1,2]"))
    result = read_json_files(spark, str(tmp_path), "data")
    assert collect_sorted_rows(result.verdicts, "fault") == [
        ("is not exactly one JSON value",)
    ]


def test_segment_size_is_bounded_by_block_size_for_any_layout(
    spark, tmp_path, monkeypatch
):
    records = [
        {"z": {"index": i}, "index": i, "note": '{"index":,' * 3} for i in range(3000)
    ]
    texts = [
        json.dumps({"meta": {"log": records}, "data": records}),
        json.dumps({"result": {"data": records}}),
        json.dumps(records, indent=2),
        json.dumps(list(range(50_000))),
        # Removing one quote inverts the in-string state for the rest of the document.
        json.dumps(list(map(str, range(50_000)))).replace('"', "", 1),
    ]
    sizes, build_segments = [], json_files._segments

    def segments_spy(blocks):
        segments = build_segments(blocks)
        sizes.extend(
            size
            for (size,) in collect_sorted_rows(segments.select(octet_length("text")))
        )
        return segments

    monkeypatch.setattr(json_files, "_segments", segments_spy)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "30011")
    results = read(session, tmp_path, texts, block_bytes=2000)
    assert [records for _, records in results] == list(map(plain_elements, texts))
    assert len(sizes) > 500 and max(sizes) < 2 * 2100


def test_bytes_sorted_per_task_are_bounded_with_one_shuffle_partition(
    spark, tmp_path, monkeypatch
):
    task_bytes = []
    plans = []
    build_segments = json_files._segments

    def segments_spy(blocks):
        segments = build_segments(blocks)
        by_task = segments.select(spark_partition_id().alias("task"), "text").groupBy(
            "task"
        )
        task_bytes.extend(
            size
            for _, size in collect_sorted_rows(by_task.agg(F.sum(octet_length("text"))))
        )
        plans.append(segments._jdf.queryExecution().executedPlan().toString())
        return segments

    monkeypatch.setattr(json_files, "_segments", segments_spy)
    monkeypatch.setattr(json_files, "_TASK_BYTES", 20_000, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    numbers = list(range(50_000))
    assert read(session, tmp_path, [json.dumps(numbers)], block_bytes=500) == [
        (None, numbers)
    ]
    assert max(task_bytes) < 2 * 20_000
    assert "SortMergeJoin" not in plans[0]


def test_extract_record_texts_matches_reference_parser_at_any_depth(spark):
    nested = json.loads('{"a":[1,' * 200 + "0" + ',2],"b":"]"}' * 200)
    texts = [
        *filter(is_json, make_valid_and_corrupt_documents(1500, seed=2)),
        json.dumps({"data": [1, nested, {}, nested]}),
        json.dumps(['"\\' * 100_000, {"wide": [[]] * 100_000}]),
    ]
    documents = frame(spark, "number int, body string", enumerate(texts))
    results = collect_sorted_rows(
        documents.select("number", extract_record_texts(col("body"), "data"))
    )
    for text, (_, elements) in zip(texts, results, strict=True):
        assert list(map(json.loads, elements or [])) == plain_elements(text), text
