"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_glob)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows in a deterministic order, with timestamps normalized to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [map(_plain, column.to_pylist()) for column in table.columns]
    return sorted(zip(*columns, strict=True), key=_row_sort_key)


def _plain(value):
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    if isinstance(value, datetime) and value.tzinfo:
        return value.replace(tzinfo=None) - value.utcoffset()
    return value


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: list[tuple], tolerance: float = 1e-8
) -> None:
    """Assert that rows match in any order, with floats within relative or absolute ``tolerance``."""
    actual_rows = collect_sorted_rows(actual)
    expected = sorted(expected, key=_row_sort_key)

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    for row, expected_row in zip(actual_rows, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB result."""
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} is not {_get_column_types(expected)}"
    assert_rows_equal(actual, collect_sorted_rows(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]
