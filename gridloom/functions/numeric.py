"""Expressions for distances, finiteness checks and deterministic pseudorandom numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distance_sql(x1: str, y1: str, x2: str, y2: str) -> str:
    """Return a SQL fragment for the Euclidean distance between two points."""
    return f"sqrt(({x1} - {x2}) * ({x1} - {x2}) + ({y1} - {y2}) * ({y1} - {y2}))"


def euclidean_distance(x1: str, y1: str, x2: str, y2: str) -> Column:
    """Return the Euclidean distance between two points."""
    return F.expr(distance_sql(x1, y1, x2, y2))


def finite_sql(*exprs: str) -> str:
    """Return a SQL predicate that is false if any value is null, NaN or infinite, else true."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    conditions = [
        f"{expr} IS NOT NULL AND abs({expr}) < double('inf')" for expr in exprs
    ]
    return f"({' AND '.join(conditions)})"


def uniform_sql(*exprs: str | int) -> str:
    """Return SQL that hashes the inputs to a uniform value strictly between 0 and 1.

    Unlike rand(), the result is deterministic across retries, reruns and repartitioning.
    """
    return f"((shiftrightunsigned(xxhash64({', '.join(map(str, exprs))}), 12) + 0.5D) / {2**52})"


def double_sql(value: float) -> str:
    """Format a Python number as a SQL double without losing precision."""
    return f"double('{float(value)!r}')"
