"""Order-insensitive row assertions and helpers for computing expected results in DuckDB."""

import math
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cardlake.plans import sql

TABLES = (
    "card_transactions",
    "txn_messages",
    "source_csv_lines",
    "export_csv_lines",
    "export_commit_log",
)


def run_duckdb_query(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a query on the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to timezone-naive UTC."""
    columns = (
        map(_normalize_value, column.to_pylist()) for column in df.toArrow().columns
    )
    return list(zip(*columns, strict=True))


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(
            expected_row
        ), f"{actual_row} is not {expected_row}"
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    expected_columns, expected_rows = run_duckdb_query(data_dir, query)
    assert (
        actual_df.columns == expected_columns
    ), f"{actual_df.columns} is not {expected_columns}"
    assert_same_rows(actual_df, expected_rows)


def assert_matches_plan_sql(
    actual_df: DataFrame, data_dir: str, plan_name: str
) -> None:
    assert_matches_sql(actual_df, data_dir, sql.load_statements()[plan_name])


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _is_float_or_decimal(value) -> bool:
    return isinstance(value, float | Decimal)


def _sort_key(row: tuple) -> tuple:
    exact_key = tuple(
        "" if _is_float_or_decimal(value) else repr(value) for value in row
    )
    return exact_key, tuple(
        round(float(value), 6) for value in row if _is_float_or_decimal(value)
    )


def _values_match(actual, wanted) -> bool:
    if _is_float_or_decimal(actual) and _is_float_or_decimal(wanted):
        return math.isclose(actual, wanted, rel_tol=1e-10, abs_tol=1e-9)
    return actual == wanted
