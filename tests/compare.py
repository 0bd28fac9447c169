"""Helpers for comparing DataFrames with expected rows and DuckDB results."""

import math
import sys
from pathlib import Path

import duckdb

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def get_reference_sql(query):
    """Return the `<QUERY_NAME>_SQL` constant from the query's module, or None if there is none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in a snapshot."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def _order(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def collect_rows(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_order)


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two collections contain the same rows, ignoring order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row}; {len(actual)} rows against {len(expected)}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame has the same columns, types and rows as DuckDB's result for `sql`."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        expected_schema = [
            (name, _SPARK_TYPES[str(dtype)])
            for name, dtype in zip(result.columns, result.types)
        ]
        expected_rows = result.fetchall()
    assert (
        df.dtypes == expected_schema
    ), f"found {df.dtypes}, expected {expected_schema}"
    assert_same_rows(df.collect(), expected_rows)
