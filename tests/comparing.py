"""Helpers for comparing a job's result with its reference SQL statement."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from floorboard.sources.schemas import SCHEMAS
from floorboard.statements import load_statement

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the source tables registered as views."""
    conn = duckdb.connect(config={"threads": 2})
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')")
    return conn


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that rows match as multisets. Floats use a tolerance, as summation order can vary."""
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_statement(result: DataFrame, name: str, data_dir: str) -> int:
    """Assert that columns, types and rows match the named SQL statement. Return the row count."""
    with connect(data_dir) as conn:
        relation = conn.sql(load_statement(name))
        duckdb_types = [str(dtype).lower() for dtype in relation.types]
        expected_dtypes = [
            (col, _SPARK_TYPES.get(dtype, dtype))
            for col, dtype in zip(relation.columns, duckdb_types)
        ]
        expected = relation.fetchall()
    assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
    assert_same_rows(result.collect(), expected)
    return len(expected)
