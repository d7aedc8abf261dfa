"""Common transformations on edge tables.

An edge table has one `(src, dst)` row per directed edge. A row with a null `dst` only declares the
vertex `src`. Duplicate edges are allowed, and destination vertices need not be declared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.functions.numeric import double_sql
from gridloom.plans.joins import RepeatedLookupJoin, lookup_join
from gridloom.plans.scratch import ScratchTable, store


def links(edges: DataFrame) -> DataFrame:
    """Return the edges with a non-null `dst`, including duplicates."""
    return edges.filter("dst IS NOT NULL").select("src", "dst")


def source_vertices(edges: DataFrame) -> DataFrame:
    """Return the `id` of every distinct vertex that appears as `src`."""
    return edges.selectExpr("src AS id").distinct()


def all_vertices(edges: DataFrame) -> DataFrame:
    """Return the `id` of every distinct vertex that appears as `src` or `dst`."""
    return (
        edges.selectExpr("explode(array(src, dst)) AS id")
        .filter("id IS NOT NULL")
        .distinct()
    )


def neighbor_pairs(edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges with `src < dst`, excluding self-loops."""
    ordered = edges.filter("src <> dst").selectExpr(
        "least(src, dst)", "greatest(src, dst)"
    )
    return ordered.toDF("src", "dst").distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse in a single scan."""
    stack_sql = "stack(2, src, dst, dst, src) AS (src, dst)"
    return edges.selectExpr(
        stack_sql, *[c for c in edges.columns if c not in ("src", "dst")]
    )


def with_self_loops(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Append a self-loop to the `(src, dst)` edges for each `id` in `vertices`."""
    return edges.unionByName(vertices.selectExpr("id AS src", "id AS dst"))


def store_undirected(edges: DataFrame) -> tuple[ScratchTable, ScratchTable]:
    """Materialize `neighbor_pairs` and an `(id, degree)` table of all vertices with a `mean` metric."""
    pairs = store(neighbor_pairs(edges))
    endpoints = pairs.frame.selectExpr("explode(array(src, dst)) AS id", "1L AS degree")
    declared_vertices = edges.filter("dst IS NULL OR dst = src").selectExpr(
        "src AS id", "0L AS degree"
    )
    degrees = (
        endpoints.union(declared_vertices)
        .groupBy("id")
        .agg(expr("sum(degree) AS degree"))
    )
    return pairs, store(degrees, mean="avg(degree)")


def hub_discount_sql(degrees: ScratchTable) -> str:
    """Build a SQL weight that is 1 up to twice the `mean` degree and `2 * mean / degree` above it."""
    return f"least(try_divide({double_sql(2 * (degrees.metrics['mean'] or 0))}, degree), 1)"


def join_vertex_attributes(
    edges: DataFrame,
    vertices: DataFrame,
    how: str = "inner",
    *,
    rows: int,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join each attribute `c` of an `(id, ...)` table of `rows` vertices as `src_c` and `dst_c`."""
    attribute_cols = [name for name in vertices.columns if name != "id"]
    skewed_like = edges if skewed_like is None else skewed_like
    for side in ("src", "dst"):
        lookup = vertices.selectExpr(
            f"id AS {side}", *[f"{name} AS {side}_{name}" for name in attribute_cols]
        )
        edges = lookup_join(
            edges, lookup, side, how, rows=rows, skewed_like=skewed_like
        )
    return edges


def with_group_stats(members: DataFrame, group_col: str) -> DataFrame:
    """Add each group's `size` and minimum id (`first_id`) to its rows. Groups may be heavily skewed."""
    aggregates = expr("count(*) AS size"), expr("min(id) AS first_id")
    group_stats = store(members.groupBy(group_col).agg(*aggregates))
    return lookup_join(members, group_stats.frame, group_col, rows=group_stats.rows)


class Graph(RepeatedLookupJoin):
    """An edge table for iterative message passing. Use it as a context manager."""

    def __init__(self, edges: DataFrame):
        super().__init__(edges.filter("dst IS NOT NULL"), "src")

    def send(
        self, senders: DataFrame, rows: int, payload_bytes: float = 0
    ) -> DataFrame:
        """Send each of `rows` `(id, ...)` rows along its outgoing edges.

        In the result, `src` is the sender and `id` is the receiver.
        """
        outgoing = senders.withColumnRenamed("id", "src")
        messages = self.join(outgoing, rows=rows, payload_bytes=payload_bytes)
        return messages.withColumnRenamed("dst", "id")
