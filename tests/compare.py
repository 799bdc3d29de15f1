"""Compare Spark results with each other and with DuckDB results."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "feed_actions",
    "message_actions",
    "feed_lines",
    "message_lines",
    "experiments",
    "dashboard_filters",
    "job_runs",
    "clock_ticks",
)

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection in UTC with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def collect_sorted_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps normalized to UTC."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    normalized_rows = [
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in row)
        for row in rows
    ]
    return sorted(normalized_rows, key=_row_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order, with a relative or absolute tolerance of 1e-9 for doubles."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that `result_df` matches the DuckDB query's columns, types and rows, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
            for duckdb_type in relation.types
        ]
        expected_dtypes = list(zip(relation.columns, spark_types))
        expected_rows = relation.fetchall()
    assert (
        result_df.dtypes == expected_dtypes
    ), f"got {result_df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(result_df, expected_rows)
    return len(expected_rows)


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
