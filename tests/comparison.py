"""Helpers for comparing query results with DuckDB output or expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "array<bigint>": "BIGINT[]",
}


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.execute(sql).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query."""
    columns = [(name, DUCKDB_TYPES[dtype]) for name, dtype in result.dtypes]
    assert columns == [row[:2] for row in run_sql(f"DESCRIBE {sql}", data_dir)]
    assert_rows(result, run_sql(sql, data_dir))


def assert_rows(
    result: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    actual, expected = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple[list, list]:
    """Sort by non-float fields first, so that rounding errors are unlikely to change the order."""
    exact_fields = ["" if isinstance(value, float) else repr(value) for value in row]
    float_fields = [value for value in row if isinstance(value, float)]
    return exact_fields, [
        (1, 0.0) if math.isnan(value) else (0, value) for value in float_fields
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted
