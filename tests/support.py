"""Test helpers for comparing query results and inspecting physical plans."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from scorepath.sources.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def fetch_sql_rows(data_dir, query: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected) -> None:
    """Assert that a DataFrame or list has the expected rows in any order, within floating-point tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir, query: str) -> None:
    """Assert that the column names, types and rows of ``df`` match the DuckDB query result."""
    with connect(data_dir) as connection:
        result = connection.sql(query)
        types = [
            _SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in result.types
        ]
        assert df.dtypes == list(
            zip(result.columns, types)
        ), f"{df.dtypes} are not {result.columns} of {types}"
        assert_same_rows(df, result.fetchall())


def assert_estimates_close(df: DataFrame, exact_rows: list[tuple]) -> None:
    """Assert that the first two columns (key and count) are exact and the rest are within the larger of 5% or 2."""
    for actual_row, expected_row in zip(
        sorted(collect_rows(df)), sorted(exact_rows), strict=True
    ):
        assert actual_row[:2] == expected_row[:2]
        for estimate, count in zip(actual_row[2:], expected_row[2:], strict=True):
            assert abs(estimate - count) <= max(
                2, 0.05 * count
            ), f"{actual_row} is far from {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row) -> tuple:
    return tuple(
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    )
