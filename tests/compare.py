"""Helpers for comparing a job's output with its reference SQL, run in DuckDB on the same input data."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from quaystar.jobs import get_reference_sql

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def run_sql(
    sql: str, data_dir: str | Path
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return its schema and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = conn.sql(sql)
        types = [str(dtype).lower() for dtype in result.types]
        schema = [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, types, strict=True)
        ]
        return schema, result.fetchall()


def sql_rows(name: str, data_dir: str | Path, *columns: str) -> list[tuple]:
    """Return the sorted rows of the named reference query, optionally selecting only ``columns``."""
    schema, rows = run_sql(get_reference_sql(name), data_dir)
    all_columns = [column for column, _ in schema]
    return sort_rows(
        tuple(row[all_columns.index(column)] for column in columns or all_columns)
        for row in rows
    )


def sorted_rows_of(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float columns, nulls last."""
    rows = list(rows)
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }
    return sorted(
        rows,
        key=lambda row: [
            (v is None, v) for index, v in enumerate(row) if index not in float_indices
        ],
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floating-point values."""

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-8)
        return a == b

    for got, want in zip(sort_rows(actual), sort_rows(expected), strict=False):
        assert len(got) == len(want) and all(
            map(values_match, got, want)
        ), f"found {got}, expected {want}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    expected_schema, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_schema
    assert_same_rows(sorted_rows_of(df), expected_rows)
