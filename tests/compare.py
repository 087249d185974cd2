"""Helpers for comparing a DataFrame with expected rows or the result of a SQL query."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from gridtide.schemas import INPUT_TABLES

_DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares exact values first, so floating-point error cannot reorder rows."""
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float | list)
    ]
    rounded_floats = [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]
    return (
        exact_values,
        rounded_floats,
        [value for value in row if isinstance(value, float)],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_rows_equal(df: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual_rows = rows_of(df)
    expected_rows = (
        rows_of(expected)
        if isinstance(expected, DataFrame)
        else sorted(expected, key=_sort_key)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"\n{df.columns}\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().simpleString()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table in ``data_dir``."""
    conn = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            pattern = path / "**/*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{pattern}')"
            )
    return conn


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match the result of ``sql`` over ``data_dir``, and return the row count."""
    with connect_duckdb(data_dir) as conn:
        result = conn.sql(sql)
        spark_types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(duckdb_type)) for duckdb_type in result.types
        ]
        expected_dtypes = list(zip(result.columns, spark_types, strict=True))
        expected_rows = result.fetchall()
    assert (
        df.dtypes == expected_dtypes
    ), f"\nfound  {df.dtypes}\nwanted {expected_dtypes}"
    assert_rows_equal(df, expected_rows)
    return len(expected_rows)
