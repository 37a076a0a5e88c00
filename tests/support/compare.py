"""Run DuckDB SQL over a data directory and compare results, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa

from evenkeel.schemas import TABLES

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-11


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = TABLES) -> pa.Table:
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual = _strip_time_zones(actual)
    expected = _strip_time_zones(expected)
    assert _schema_signature(actual) == _schema_signature(expected), (
        _schema_signature(actual),
        _schema_signature(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _strip_time_zones(table: pa.Table) -> pa.Table:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so rounding error cannot reorder them."""
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(table.num_columns), key=is_float.__getitem__)

    def sort_key(value: object) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (1,) if math.isnan(value) else (2, float(f"{value:.7g}"))
        return (2, value)

    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [sort_key(row[i]) for i in column_order])


def _values_match(got: object, wanted: object) -> bool:
    if not (isinstance(got, float) and isinstance(wanted, float)):
        return got == wanted
    if math.isnan(got):
        return math.isnan(wanted)
    return math.isclose(
        got, wanted, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
    )
