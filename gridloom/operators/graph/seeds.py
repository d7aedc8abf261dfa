"""Seed selection for label propagation. A seed table has one `id` row per seed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from gridloom.operators.graph.edges import source_vertices

# Sentinel label that reports use for vertices no seed reaches, so it is not a valid seed id.
UNREACHED = -1


def first_k_seeds(
    adjacency: DataFrame, k: int = 10, order_by: Sequence[str] = ("line_order",)
) -> DataFrame:
    """Return the distinct seed ids in the first `k` rows, which may be fewer than `k`."""
    first_rows = adjacency.orderBy(*order_by).limit(k)
    return first_rows.select("id").filter(f"id <> {UNREACHED}").distinct()


def select_listed_seeds(edges: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Return the requested ids that are declared vertices."""
    return source_vertices(edges).join(
        requested_ids.filter(f"id <> {UNREACHED}"), "id", "semi"
    )


def rejected_seeds(requested_ids: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return `(id, reason)` for each requested id that was not selected as a seed."""
    reason_sql = (
        f"if(id = {UNREACHED}, 'reserved label', 'not a declared vertex') AS reason"
    )
    return (
        requested_ids.join(seeds, "id", "anti").distinct().selectExpr("id", reason_sql)
    )


def select_hub_seeds(edges: DataFrame, k: int = 100) -> DataFrame:
    """Return the top `k` declared vertices by out-degree, breaking ties by smallest id."""
    out_degrees = (
        edges.filter(f"src <> {UNREACHED}")
        .groupBy(expr("src AS id"))
        .agg(expr("count(DISTINCT nullif(dst, src)) AS others"))
    )
    return out_degrees.orderBy(desc("others"), "id").limit(k).select("id")
