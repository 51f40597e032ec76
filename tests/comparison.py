"""Helpers for comparing Spark results with DuckDB queries over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = f"{path}/*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = conn.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""

    def sort_rows(rows: list[tuple]) -> list[tuple]:
        return sorted(
            map(tuple, rows),
            key=lambda row: repr([v for v in row if type(v) is not float]),
        )

    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected))
        if len(actual_row) != len(expected_row)
        or not all(map(_values_match, actual_row, expected_row))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:2]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the DataFrame matches the query's schema and rows, and return the row count."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} in place of {expected_dtypes}"
    assert_same_rows(result_df.collect(), expected_rows)
    return len(expected_rows)
