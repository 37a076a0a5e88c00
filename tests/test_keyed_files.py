"""Tests for key lookups and the data skipping they give streams. All validators are synthetic."""

import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from evenkeel import schemas
from evenkeel.constants import UPDATES_END_DATE
from evenkeel.sources.keyed_files import (
    MAX_PUSHED_KEYS,
    KeyedFileLayout,
    lookup_by_keys,
    write_keyed,
)
from evenkeel.streaming.current import EntityCounts
from tests.support.faults import stopped_before_counting
from tests.support.frames import frame, collect_sorted_rows
from tests.support.plans import counted_rows

ACTIVE_EPOCHS = {"activation_epoch": Decimal(0), "exit_epoch": Decimal(10**6)}


@pytest.mark.parametrize("asked", [0, 30, MAX_PUSHED_KEYS + 100])
def test_lookup_by_keys_matches_filter(scattered, tmp_path, asked):
    rng = random.Random(asked)
    edge_keys = [None, -(2**63), 2**63 - 1, 7]
    keys = [
        *edge_keys,
        *[7] * 300,
        *range(-500, 500),
        *(rng.getrandbits(62) for _ in range(1000)),
    ]
    rows = [(key, number) for number, key in enumerate(keys)]
    paths = [str(tmp_path / name) for name in ("even", "odd 100%", "empty")]
    for path, path_rows in zip(paths, (rows[::2], rows[1::2], []), strict=True):
        df = frame(scattered, "key bigint, number int", path_rows)
        write_keyed(
            df, path, "key", KeyedFileLayout(rows_per_file=100, rows_per_page=10)
        )

    lookup_keys = [*edge_keys, 10**6, *rng.sample(keys, asked)] if asked else []
    result = lookup_by_keys(
        frame(scattered, "key bigint", zip(lookup_keys)), paths, df.schema
    )
    assert collect_sorted_rows(result, "number") == [
        (number,) for key, number in rows if key in lookup_keys
    ]


def test_large_lookup_prunes_files_by_key(spark, tmp_path):
    path = str(tmp_path / "table")
    df = spark.range(0, 10**12, 10**7, numPartitions=1)
    write_keyed(df, path, "id", KeyedFileLayout(rows_per_file=1000))
    result = lookup_by_keys(df.where("id < 5e9 OR id > 1e12 - 5e9"), [path], df.schema)
    assert result.count() == 999
    assert len(result.inputFiles()) == 2


def test_rows_read_for_small_batch_do_not_grow_with_table_size(spark, tmp_path):
    def count_rows_read(size):
        table = EntityCounts(spark, str(tmp_path / f"table{size}"), UPDATES_END_DATE)
        epochs = {
            name: lit(epoch).cast(schemas.EPOCH)
            for name, epoch in ACTIVE_EPOCHS.items()
        }
        validators = spark.range(size).toDF("validator_index").withColumns(epochs)
        table.start_from(validators.withColumn("entity_id", lit("old")))
        updates = (
            {
                "validator_index": index,
                "entity_id": "new",
                "update_id": index,
                **ACTIVE_EPOCHS,
            }
            for index in range(1, size, size // 20)
        )
        with counted_rows(spark, tmp_path / f"events{size}") as row_counts:
            table.apply(frame(spark, table.feed_schema, updates), 0)
        counts = collect_sorted_rows(table.read(), "entity_id", "validator_count")
        assert counts == [("new", 20), ("old", size - 20)]
        return row_counts["read"]

    small_table_reads = count_rows_read(40_000)
    large_table_reads = count_rows_read(4_000_000)
    assert 20 < small_table_reads < 21 * KeyedFileLayout().rows_per_page
    assert large_table_reads < 1.01 * small_table_reads


def test_counts_are_correct_after_merges_retries_and_interruptions(spark, tmp_path):
    rng = random.Random(3)
    layout = KeyedFileLayout(rows_per_file=7)
    latest = {index: ((-1, 0), "start") for index in range(30)}
    initial_rows = (
        {"validator_index": index, "entity_id": "start", **ACTIVE_EPOCHS}
        for index in latest
    )
    table = EntityCounts(spark, str(tmp_path), UPDATES_END_DATE, layout)
    table.start_from(frame(spark, schemas.VALIDATORS, initial_rows))

    for batch_id in range(5):
        updates = []
        for update_id in range(-12 * batch_id, 12 - 12 * batch_id):
            index, epoch, entity = (
                rng.randrange(40),
                rng.randrange(3),
                rng.choice([*"ABC", None]),
            )
            version = {"seen_epoch": epoch, "update_id": update_id}
            updates.append(
                {
                    "validator_index": index,
                    "entity_id": entity,
                    **version,
                    **ACTIVE_EPOCHS,
                }
            )
            if index not in latest or (epoch, -update_id) > latest[index][0]:
                latest[index] = (epoch, -update_id), entity
        batch = frame(spark, table.feed_schema, updates)
        if batch_id == 3:
            with stopped_before_counting(tmp_path / "counts"):
                table.apply(batch, batch_id)
        table.apply(batch, batch_id)

    owners = [entity for _, entity in latest.values() if entity]
    expected = sorted((entity, owners.count(entity)) for entity in set(owners))
    assert collect_sorted_rows(table.read(), "entity_id", "validator_count") == expected
