"""Element-wise operations on sparse matrices.

A matrix is a table of `(i, j, v)` entries. It is in cell form when every `(i, j)` key is unique.
Explicit zeros are treated like any other cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.functions.numeric import double_sql, finite_sql

VALID_ENTRY_SQL = f"i IS NOT NULL AND j IS NOT NULL AND {finite_sql('v')}"


def usable_entries(entries: DataFrame) -> DataFrame:
    """Filter out entries with a null or non-finite field."""
    return entries.filter(VALID_ENTRY_SQL)


def sum_cells(entries: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum the entries of each cell, ignoring null values and keeping zero sums."""
    return entries.groupBy(*group_cols, "i", "j").agg(expr("sum(v) AS v"))


def to_cells(entries: DataFrame) -> DataFrame:
    """Convert a raw table to cell form by dropping invalid entries and summing duplicates."""
    return sum_cells(usable_entries(entries))


def transpose(matrix: DataFrame) -> DataFrame:
    """Swap rows and columns."""
    return matrix.selectExpr("j AS i", "i AS j", "v")


def scale(matrix: DataFrame, factor: float) -> DataFrame:
    """Multiply every value by `factor`."""
    return matrix.selectExpr("i", "j", f"v * {double_sql(factor)} AS v")


def add(left: DataFrame, right: DataFrame) -> DataFrame:
    """Add two matrices, keeping every cell present in either operand."""
    return sum_cells(left.unionByName(right))


def symmetrize(matrix: DataFrame) -> DataFrame:
    """Average a matrix with its transpose. Mirrored cells share one sum, so they match exactly."""
    upper = matrix.selectExpr(
        "least(i, j) AS i", "greatest(i, j) AS j", "if(i = j, v, v / 2) AS v"
    )
    mirrored = sum_cells(upper).selectExpr(
        "*", "explode(if(i = j, array(i), array(i, j))) AS row"
    )
    return mirrored.selectExpr("row AS i", "if(row = i, j, i) AS j", "v")


def row_sums(matrix: DataFrame) -> DataFrame:
    """Return the sum of each non-empty row as `(i, v)`."""
    return matrix.groupBy("i").agg(expr("sum(v) AS v"))
