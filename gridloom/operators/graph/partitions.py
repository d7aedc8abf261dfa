"""Graph partition metrics and subgraph extraction. `labels` is the output of `assign_nearest_seeds`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.operators.graph.edges import join_vertex_attributes, links
from gridloom.operators.graph.seeds import UNREACHED


def compute_partition_growth(labels: DataFrame) -> DataFrame:
    """Return `(label, depth, added, size)` with the vertex count per hop and its running total."""
    depth_counts = labels.groupBy("label", "depth").agg(expr("count(*) AS added"))
    return depth_counts.selectExpr(
        "*", "sum(added) OVER (PARTITION BY label ORDER BY depth) AS size"
    )


def find_contested_vertices(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `(id, depth, label, offers, offered_labels)` for vertices labeled by a tie-break."""
    triplets = join_vertex_attributes(links(edges), labels, rows=labels.count())
    return (
        triplets.filter("dst_depth = src_depth + 1")
        .groupBy(expr("dst AS id"), expr("dst_depth AS depth"), "src_label")
        .agg(expr("count(DISTINCT src) AS offers"))
        .groupBy("id", "depth")
        .agg(
            expr("min(src_label) AS label"),
            expr("sum(offers) AS offers"),
            expr("sort_array(collect_list(src_label)) AS offered_labels"),
        )
        .filter("size(offered_labels) > 1")
    )


def label_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate edges and add `src_label` and `dst_label`, using -1 for unreached vertices."""
    distinct_edges = edges.select("src", "dst").distinct()
    vertex_labels = labels.select("id", "label")
    triplets = join_vertex_attributes(
        distinct_edges, vertex_labels, "left", rows=labels.count(), skewed_like=edges
    )
    return triplets.fillna(UNREACHED, ["src_label", "dst_label"])


def build_quotient_graph(labeled_edges: DataFrame) -> DataFrame:
    """Contract each partition to one vertex and return `(src_label, dst_label, links)` edge counts."""
    grouped_edges = labeled_edges.filter("dst IS NOT NULL").groupBy(
        "src_label", "dst_label"
    )
    return grouped_edges.agg(expr("count(*) AS links"))


def compute_edge_cut(labeled_edges: DataFrame) -> DataFrame:
    """Count each partition's vertices, boundary vertices, and internal, outgoing and incoming edges."""
    endpoints_sql = (
        "stack(2, src, src_label, true, dst, dst_label, false) AS (id, label, is_start)"
    )
    vertex_stats = (
        labeled_edges.selectExpr(
            endpoints_sql, "if(dst IS NULL, NULL, src_label <> dst_label) AS is_cut"
        )
        .filter("id IS NOT NULL")
        .groupBy("id", "label")
        .agg(
            expr("count_if(is_start AND NOT is_cut) AS inner_links"),
            expr("count_if(is_start AND is_cut) AS out_links"),
            expr("count_if(NOT is_start AND is_cut) AS in_links"),
        )
    )
    return vertex_stats.groupBy("label").agg(
        expr("count(*) AS vertices"),
        expr("sum(inner_links) AS inner_links"),
        expr("sum(out_links) AS out_links"),
        expr("sum(in_links) AS in_links"),
        expr("count_if(out_links + in_links > 0) AS boundary"),
        expr("try_divide(sum(out_links), sum(inner_links + out_links)) AS cut_share"),
    )


def get_subgraph_edges(labeled_edges: DataFrame) -> DataFrame:
    """Return `(label, src, dst)`, assigning each edge to the subgraph of its source vertex."""
    return labeled_edges.filter("dst IS NOT NULL").selectExpr(
        "src_label AS label", "src", "dst"
    )


def get_subgraph_vertices(labeled_edges: DataFrame) -> DataFrame:
    """Return `(label, id, owner, out_links)` for each subgraph's vertices and their out-neighbors."""
    memberships_sql = """stack(3,
        src_label, src, src_label, dst IS NOT NULL,
        src_label, dst, dst_label, false,
        dst_label, dst, dst_label, false) AS (label, id, owner, starts_link)"""
    return (
        labeled_edges.selectExpr(memberships_sql)
        .filter("id IS NOT NULL")
        .groupBy("label", "id", "owner")
        .agg(expr("count_if(starts_link) AS out_links"))
    )
