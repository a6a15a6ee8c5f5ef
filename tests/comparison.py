"""Helpers for comparing query results with reference SQL or hand-computed rows."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from feedback_lake.queries.specs import build_statement
from feedback_lake.sources.tables import SCHEMAS, table_path


def collect_rows(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for multiple columns."""
    rows = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_row_sort_key,
    )
    return rows if len(columns) > 1 else [value for (value,) in rows]


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = table_path(data_dir, table)
            files = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(build_statement(query_name)))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _row_sort_key(row: tuple) -> list:
    exact_values = [value for value in row if not isinstance(value, float)]
    float_values = [value for value in row if isinstance(value, float)]
    return [
        (
            type(value).__name__,
            repr(value) if isinstance(value, list) or value is None else value,
        )
        for value in (*exact_values, *float_values)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual, expected = list(actual), list(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    columns = list(expected[0]) if expected else []
    sorted_rows = [
        sorted(
            (tuple(_normalize_value(row[name]) for name in columns) for row in rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{columns}: {actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the reference SQL result."""
    expected = run_reference_sql(query_name, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), expected.to_pylist())
