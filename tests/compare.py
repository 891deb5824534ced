"""Helpers for comparing Spark results with expected rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import repeat
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.functions.dates import as_utc
from tillhouse.sources.dataset import ARCHIVE_NAMES

TABLE_NAMES = [*(feed.name for feed in ARCHIVE_NAMES), *ARCHIVE_NAMES.values()]
TOLERANCE = 1e-9

# Tolerance for geographic distances in metres, where different formulas agree only to within a few nanometres.
MICROMETRE = 1e-6

# DuckDB returns integer sums as 128-bit HUGEINT.
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "HUGEINT": "bigint"}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return the schema (as Spark dtypes) and the rows."""
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            path = Path(data_dir, f"{name}.parquet")
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = TOLERANCE,
) -> None:
    """Assert that both sides have the same rows, counting duplicates and allowing for floating-point rounding."""
    actual_rows = sorted(
        map(
            _normalize_row,
            collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        ),
        key=_sort_key,
    )
    expected_rows = sorted(map(_normalize_row, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        values_match = all(map(_values_equal, left, right, repeat(tolerance)))
        assert (
            len(left) == len(right) and values_match
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, tolerance: float = TOLERANCE
) -> None:
    """Assert that ``df`` has the columns, types and rows that ``sql`` returns in DuckDB on the same tables."""
    columns, rows = run_sql(sql, data_dir)
    assert df.dtypes == columns, f"found {df.dtypes}, expected {columns}"
    assert_same_rows(df, rows, tolerance)


def _normalize_row(row: Sequence) -> tuple:
    """Flatten the top-level structs in ``row`` and convert timestamps to UTC."""
    values = [
        field
        for value in row
        for field in (value.values() if isinstance(value, dict) else [value])
    ]
    return tuple(
        as_utc(value) if isinstance(value, datetime) else value for value in values
    )


def _sort_key(row: tuple) -> tuple:
    exact = [
        (0,) if value is None else (1, value)
        for value in row
        if not isinstance(value, float)
    ]
    rounded = [f"{value + 0.0:.9g}" for value in row if isinstance(value, float)]
    return [value is None for value in row], exact, rounded


def _values_equal(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
