"""Helpers for comparing query results, ignoring row order and floating-point noise."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from airlag.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
        return pa.table(connection.sql(statement))


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, list):
        return (1, [_sort_key(element) for element in value])
    return (1, round(value, 4) if isinstance(value, float) else value)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right and type(left) is type(right)


def _sorted_rows(table: pa.Table) -> list[list]:
    columns_floats_last = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    rows = zip(*(column.to_pylist() for column in columns_floats_last))
    return sorted((list(row) for row in rows), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(left, right, tolerance), f"{left} != {right}"
