"""Inject failures at critical points in a job and detect rewritten data files."""

import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from evenkeel.sources.files import HadoopPath
from evenkeel.sources.partitioned import PartitionedTable


@contextmanager
def stopped_while_publishing(lost: Path) -> Iterator[None]:
    """Fail a table rewrite after partition ``lost`` is deleted but before it is replaced."""

    def failing_publish(*_: object) -> None:
        shutil.rmtree(lost)
        raise InterruptedError("stopped by the test")

    with patch.object(PartitionedTable, "_publish", failing_publish):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def stopped_before_counting(table: Path) -> Iterator[None]:
    """Fail a batch after its rows are written to ``table`` but before it is marked committed."""
    original_touch = HadoopPath.touch

    def failing_touch(path: HadoopPath) -> None:
        if path.uri.startswith(str(table)):
            raise InterruptedError("stopped by the test")
        original_touch(path)

    with patch.object(HadoopPath, "touch", failing_touch):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def list_data_files(directory: Path) -> set[Path]:
    """Return the Parquet files under ``directory``.

    Spark gives each output file a unique name, so an unchanged set means nothing was rewritten.
    """
    files = set(directory.rglob("*.parquet"))
    assert files
    return files
