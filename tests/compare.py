"""Helpers for comparing Spark results with DuckDB results and handwritten expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from reelmart.plans.export import TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(export_dir: Path | str):
    """Open an in-process DuckDB connection with a view for each exported table."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{export_dir}/{name}.parquet'"
        )
    return connection


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples in a deterministic order."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort with nulls first. Float keys are rounded so floating-point error cannot reorder rows."""

    def sort_key(value: object) -> tuple:
        return (
            value is not None,
            float(f"{value:.8g}") if isinstance(value, float) else value,
        )

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order."""
    actual = collect_sorted(df)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        is_equal = (
            row == expected_row
            or len(row) == len(expected_row)
            and all(map(_values_equal, row, expected_row))
        )
        assert (
            is_equal
        ), f"got {row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected), (
        actual[len(expected) :],
        expected[len(actual) :],
    )


def assert_matches_sql(df: DataFrame, export_dir: Path | str, query: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    connection = connect(export_dir)
    duckdb_schema = connection.sql(f"DESCRIBE {query}").fetchall()
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    assert df.dtypes == expected_dtypes, (df.dtypes, expected_dtypes)
    assert_rows(df, connection.sql(query).fetchall())


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
