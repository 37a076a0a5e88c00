"""Test strict JSON parsing against Python's parser. The malformed documents are synthetic."""

import json
import re

import pytest
from pyspark.sql.functions import col, to_json

from evenkeel.plans.rewards.records import (
    daily_prices,
    latest_miner_records,
    parse_miners,
)
from evenkeel.sources.documents import is_valid_json
from evenkeel.sources.pages import extract_page_records
from evenkeel.sources.snapshots import extract_snapshot_records
from evenkeel.sources.tables import load_table
from tests.support.frames import make_responses, collect_sorted_rows, shards
from tests.support.json_texts import (
    is_json,
    plain_elements,
    make_valid_and_corrupt_documents,
)

# Each payload tries to close and reopen the JSON wrapper that may enclose it during parsing.
JSON_INJECTION_CASES = [
    '{"data":[{"uid":1}]},{"data":[{"uid":2}]}',
    '{"data":[{"uid":1}]}]',
    '{"data":[{"uid":1}]}]}',
    '{"data":[{"uid":1}]},null],"x":[1',
    '{"data":[{"uid":1}]},{}],"rejected":null,"x":[1',
    '{"data":[{"uid":1}]},{"x":[1',
    '[{"uid":1}],[]],"x":[1',
    '[{"uid":1}],"',
]


def expected_elements(texts):
    def matches_schema(text):
        document = json.loads(text, object_pairs_hook=tuple)
        members = document if isinstance(document, tuple) else ()
        return all(
            isinstance(value, list | None) for key, value in members if key == "data"
        )

    def replace_lone_surrogates(element):
        """Replace lone surrogates with question marks to match VARIANT's UTF-8 encoding."""
        return json.loads(
            json.dumps(element, ensure_ascii=False).encode(errors="replace")
        )

    return [
        (shard_id, pos, replace_lone_surrogates(element))
        for shard_id, text in enumerate(texts)
        for pos, element in enumerate(plain_elements(text))
        if matches_schema(text)
    ]


def test_validity_and_elements_match_python_parser(spark):
    texts = [*make_valid_and_corrupt_documents(1500, seed=1), *JSON_INJECTION_CASES]
    documents_df = shards(spark, *texts)
    validity_df = documents_df.select("shard_id", is_valid_json(col("body")))
    assert collect_sorted_rows(validity_df) == list(enumerate(map(is_json, texts)))

    records = collect_sorted_rows(
        extract_snapshot_records(documents_df).withColumn("record", to_json("record"))
    )
    assert [
        (*record_key, json.loads(text)) for *record_key, text in records
    ] == expected_elements(texts)


def test_page_parsing_rejects_json_injection(spark):
    assert extract_page_records(make_responses(spark, *JSON_INJECTION_CASES)).isEmpty()


@pytest.mark.parametrize(
    ("table", "job"),
    [
        ("price_pages", daily_prices),
        ("miner_pages", lambda pages_df: latest_miner_records(parse_miners(pages_df))),
    ],
    ids=["prices", "miners"],
)
def test_response_body_is_parsed_once(spark, sample_dir, capsys, table, job):
    job(load_table(spark, sample_dir, table)).explain()
    plan = capsys.readouterr().out
    assert plan.count("from_json(") == 1
    assert not re.search(
        "json_array_length|lengthOfJsonArray|parseJson|get_json_object", plan
    )
