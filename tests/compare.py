"""Assertion helpers for comparing Spark results with expected rows."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from defect_curves.sources.tables import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).execute(sql)
    assert result.columns == [column[0] for column in expected.description]
    assert_rows_equal(result, expected.fetchall(), rel=1e-12, absolute=1e-12)


def assert_rows_equal(
    result: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    rel: float = 1e-6,
    absolute: float = 1e-6,
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within a tolerance."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    actual_rows = sorted(map(tuple, rows), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual_rows) == len(expected_rows)

    def values_match(a, b) -> bool:
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, rel_tol=rel, abs_tol=absolute)
        return a == b

    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding errors cannot misalign the compared rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]
