"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

import csv
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from roadflow.sources.schemas import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the raw input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def read_exported_csv(folder: Path) -> list[list[str]]:
    """Return the header and data rows of a CSV export, parsed with the Excel dialect."""
    parts = []
    for path in sorted(folder.glob("part-*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            parts.append(list(csv.reader(csv_file)))
    return [parts[0][0], *(row for rows in parts for row in rows[1:])]


def rows_of(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect a DataFrame, Arrow table or iterable of rows into a list of tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_rows_equal(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(rows_of(table), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the column names, types and rows match the DuckDB query result."""
    actual = actual_df.toArrow()
    expected = run_sql(sql, data_dir)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"found {schemas[0]}, expected {schemas[1]}"
    assert_rows_equal(actual, expected)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding errors do not affect how rows are paired."""
    exact_key = repr([None if isinstance(value, float) else value for value in row])
    floats = [value for value in row if isinstance(value, float)]
    return exact_key, [math.inf if math.isnan(value) else value for value in floats]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
    return actual == expected
