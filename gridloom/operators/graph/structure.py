"""Local graph metrics: degrees, triangle counts, two-hop walks and reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.arguments import require_positive
from gridloom.operators.graph.edges import (
    join_vertex_attributes,
    links,
    store_undirected,
)
from gridloom.operators.graph.reach import estimate_reach
from gridloom.plans.fanout import aggregate_pairs
from gridloom.plans.joins import HotKeys, lookup_join
from gridloom.plans.scratch import store


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return `(id, declared, out_degree, in_degree, mutual, self_loop, repeats)` for every vertex.

    Degrees count distinct neighbours, excluding self-loops; `repeats` counts duplicate out-edges.
    """
    direction_sql = "CASE WHEN src < dst THEN 1 WHEN src > dst THEN 2 WHEN src = dst THEN 0 END AS way"
    canonical_edges = edges.selectExpr(
        "least(src, dst) AS low", "greatest(src, dst) AS high", direction_sql
    )
    pair_counts = HotKeys(canonical_edges, ["low", "high"]).aggregate(
        canonical_edges,
        lambda df: df.groupBy("low", "high").agg(
            expr("count_if(way = 1) AS up"),
            expr("count_if(way = 2) AS down"),
            expr("count_if(way = 0) AS loops"),
        ),
    )
    endpoints_sql = "stack(2, low, up, down, loops, high, down, up, 0L) AS (id, sent, received, loops)"
    return (
        pair_counts.selectExpr(endpoints_sql, "low = high AS alone")
        .groupBy("id")
        .agg(
            expr("bool_or(alone OR sent > 0) AS declared"),
            expr("count_if(sent > 0) AS out_degree"),
            expr("count_if(received > 0) AS in_degree"),
            expr("count_if(sent > 0 AND received > 0) AS mutual"),
            expr("bool_or(loops > 0) AS self_loop"),
            expr("sum(greatest(sent + loops - 1, 0)) AS repeats"),
        )
    )


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return `(id, degree, triangles, coefficient)` for every vertex, ignoring edge direction.

    Each edge is oriented away from its lower-degree endpoint, which bounds every adjacency list by
    sqrt(2 * edge count), even for hubs. Intersecting the lists of adjacent vertices then finds
    every triangle exactly once.
    """
    undirected, vertices = store_undirected(edges)
    oriented = join_vertex_attributes(
        undirected.frame, vertices.frame, rows=vertices.rows
    ).selectExpr(
        "if(src_degree <= dst_degree, src, dst) AS low",
        "if(src_degree <= dst_degree, dst, src) AS high",
    )
    adjacency = undirected.replace(
        oriented.repartition("low")
        .groupBy("low")
        .agg(expr("collect_list(high) AS above")),
        width="16 + 8 * coalesce(avg(size(above)), 0)",
    )
    edge_neighbors = lookup_join(
        adjacency.frame.selectExpr("*", "explode(above) AS middle"),
        adjacency.frame.toDF("middle", "above_middle"),
        "middle",
        rows=adjacency.rows,
        payload_bytes=adjacency.metrics["width"],
    )
    triangles = edge_neighbors.selectExpr(
        "*", "explode(array_intersect(above, above_middle)) AS high"
    )
    triangle_vertices = triangles.selectExpr(
        "explode(array(low, middle, high)) AS id", "bigint(NULL) AS degree"
    )
    max_triangles_sql = "degree / 2 * (degree - 1)"
    return (
        triangle_vertices.union(vertices.frame)
        .groupBy("id")
        .agg(
            expr("max(degree) AS degree"), expr("count_if(degree IS NULL) AS triangles")
        )
        .selectExpr(
            "*", f"if(degree < 2, 0D, triangles / ({max_triangles_sql})) AS coefficient"
        )
    )


def count_two_hop_walks(edges: DataFrame) -> DataFrame:
    """Return `(src, dst, walks, linked)`: the squared adjacency matrix and a direct-edge flag."""
    distinct_edges = store(links(edges).distinct())
    left = distinct_edges.select("src", "dst AS via")
    right = distinct_edges.frame.toDF("via", "dst")

    def count_walks(paths: DataFrame) -> DataFrame:
        grouped = paths.groupBy("src", expr("coalesce(dst, via) AS last"))
        return grouped.agg(
            expr("count(dst) AS walks"), expr("bool_or(dst IS NULL) AS linked")
        )

    walks = aggregate_pairs(
        left,
        right,
        "via",
        "src",
        count_walks,
        right_rows=distinct_edges.rows,
        with_left=True,
        self_join=True,
    )
    return walks.filter("walks > 0").withColumnRenamed("last", "dst")


def reach_estimate(edges: DataFrame, hops: int = 4, precision: int = 8) -> DataFrame:
    """Return `(id, reach)`: the estimated vertex count within `hops` directed hops, including `id`.

    Each vertex holds a HyperLogLog sketch and merges in those of its out-neighbours once per hop
    (Boldi et al., 2011). The standard error is 1.04 / sqrt(2 ** precision), or 6.5% by default.
    """
    require_positive(hops=hops)
    return estimate_reach(edges, hops, precision)
