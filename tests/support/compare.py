"""Helpers for comparing Spark results with DuckDB results."""

import datetime as dt
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from pedalpulse.sources.tables import TABLES, table_path


def connect_duckdb(data_dir):
    """Return an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = table_path(data_dir, name)
        file_pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.read_parquet(file_pattern).create_view(name)
    return connection


def collect_rows(table):
    """Return the rows of a DataFrame or an Arrow table as tuples, with timestamps as naive UTC."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(col.to_pylist() for col in arrow_table.columns))
    ]


def _normalize_value(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return value


def _sort_key(row):
    def get_value_key(value):
        if isinstance(value, float):
            return (
                1,
                "nan" if math.isnan(value) else "",
                0 if math.isnan(value) else value,
            )
        return (0, repr(value), 0)

    # Sort by floats last so that rounding differences cannot misalign the compared rows.
    return sorted(map(get_value_key, row), key=lambda entry: entry[0])


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right


def assert_rows(table, expected, *, ordered=False):
    """Assert that a DataFrame has exactly the ``expected`` tuples, including duplicates."""
    actual = collect_rows(table)
    expected = list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, data_dir, sql, *, ordered=False):
    """Assert that a DataFrame's column names, types and rows match DuckDB's result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert_rows(actual, collect_rows(expected), ordered=ordered)


def _column_types(table):
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.flatten().schema
    ]
