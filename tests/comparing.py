"""Helpers for comparing Spark query results with equivalent SQL run in DuckDB."""

import math
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from claimspark.schemas import TABLE_SCHEMAS

_DUCKDB_TO_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        conn.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return conn


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, preserving the DataFrame's order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert rows match, with a float tolerance for summation error that is well below one cent."""
    assert len(actual) == len(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert the schema and rows match DuckDB's, including order if ``sql`` has a top-level ORDER BY."""
    expected = connect_duckdb(data_dir).sql(sql)
    types = [
        _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))
    is_ordered = bool(re.search("^ORDER BY", sql, re.MULTILINE))
    assert_same_rows(collect_rows(df), expected.fetchall(), is_ordered)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(
            got, wanted, rel_tol=1e-11, abs_tol=1e-4 if abs(got) > 1e4 else 1e-7
        )
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]
