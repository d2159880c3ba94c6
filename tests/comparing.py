"""Assertions that compare job output with DuckDB query results or explicit expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from percase.sources.tables import SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}

# Floating-point sums are order-dependent, so values rounded to six decimals can differ by 1e-6.
ABSOLUTE_TOLERANCE = 1.01e-6
RELATIVE_TOLERANCE = 1e-9


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in ``folder``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_matches_sql(actual_df: DataFrame, folder: Path | str, sql: str) -> None:
    """Assert that the DataFrame matches the SQL query's schema and rows, ignoring row order."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        )
        assert_rows(actual_df, expected.fetchall())


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows, strict=False)
        if not _same_row(a, b)
    ]
    example = mismatches[:2] or actual_rows[:9]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {example}"
    assert not mismatches, f"{len(mismatches)} rows differ, for example {example}"


def _sort_key(row: tuple) -> list:
    non_numeric = [
        repr(value) for value in row if value is not None and not _is_number(value)
    ]
    numeric = [round(value, 4) if _is_number(value) else -math.inf for value in row]
    return [non_numeric, numeric, [value is None for value in row]]


def _is_number(value: object) -> bool:
    return isinstance(value, int | float)


def _same_row(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(map(_same_value, a, b))


def _same_value(a: object, b: object) -> bool:
    if isinstance(a, float) and _is_number(b):
        return math.isclose(
            a, b, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return a == b
