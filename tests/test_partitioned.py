"""Tests for in-place updates to a partitioned table."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import raise_error, udf, upper

from evenkeel import schemas
from evenkeel.sources.partitioned import PartitionedTable
from tests.support.faults import list_data_files, stopped_while_publishing
from tests.support.frames import frame, collect_sorted_rows

SCHEMA = schemas.columns(part=schemas.INT, note=schemas.STRING)


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = PartitionedTable(spark, str(tmp_path), SCHEMA, "part")
    assert partitioned_table.is_new()
    partitioned_table.overwrite(frame(spark, SCHEMA, [(1, "one"), (2, "two")]))
    return partitioned_table


def shout(rows):
    return rows.withColumn("note", upper("note"))


def test_rewrite_can_empty_partition_and_cleans_up_staging(table, tmp_path):
    table.rewrite([1, 2], lambda rows: shout(rows).where("part = 1"))
    assert collect_sorted_rows(table.read()) == [(1, "ONE")]
    assert not list((tmp_path / "_staging").iterdir())


def test_failed_rewrite_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="no such luck"):
        table.rewrite(
            [1], lambda rows: rows.where(raise_error("no such luck").isNull())
        )
    table.recover()
    assert collect_sorted_rows(table.read()) == [(1, "one"), (2, "two")]


def test_interrupted_rewrite_is_completed_before_next_write(spark, table, tmp_path):
    with stopped_while_publishing(tmp_path / "part=1"):
        table.rewrite([1, 2], shout)
    table.put(frame(spark, SCHEMA, [(2, "newer")]))
    table.recover()
    assert collect_sorted_rows(table.read()) == [(1, "ONE"), (2, "newer")]


def test_existing_table_is_new_only_during_incomplete_full_overwrite(
    spark, table, tmp_path
):
    temp_dir_exists = udf(lambda: str((tmp_path / "_temporary").exists()))
    rows = frame(spark, SCHEMA, [(1, "one")]).withColumn("note", temp_dir_exists())
    with patch.object(PartitionedTable, "_clustered", lambda _, unshuffled: unshuffled):
        table.put(rows)
        assert collect_sorted_rows(table.read([1])) == [(1, "False")]
        table.overwrite(rows)
        assert collect_sorted_rows(table.read()) == [(1, "True")]
    assert not table.is_new()
    (tmp_path / "_temporary").mkdir()
    assert table.is_new()


def test_rejects_table_with_mismatched_partition_layout(spark, tmp_path):
    rows = frame(spark, SCHEMA, [(1, "one")])
    rows.write.parquet(str(tmp_path), mode="overwrite")
    files_before = list_data_files(tmp_path)
    unpartitioned = PartitionedTable(spark, str(tmp_path), SCHEMA, "part")
    for operation in (
        unpartitioned.is_new,
        lambda: unpartitioned.replace([1], rows),
        lambda: unpartitioned.rewrite([1], shout),
    ):
        with pytest.raises(ValueError, match="not a table split by part"):
            operation()
    assert list_data_files(tmp_path) == files_before
