"""Incrementally update the output of `assign_nearest_seeds` as edges are inserted and deleted."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.operators.graph.edges import Graph, join_vertex_attributes, links
from gridloom.operators.graph.traversal import MAX_DEPTH, select_next_frontier, run_bfs
from gridloom.plans.joins import RepeatedLookupJoin, lookup_join
from gridloom.plans.scratch import ScratchTable, store

# Takes a materialized table of distinct `id`s and returns at least their rows from a larger table.
FetchFn = Callable[[ScratchTable], DataFrame]


def offers_along(some_links: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Return the `(id, label, depth)` messages sent along edges, given at most `rows` source labels."""
    labeled_edges = lookup_join(
        some_links, labels.withColumnRenamed("id", "src"), "src", rows=rows
    )
    return labeled_edges.selectExpr("dst AS id", "label", "depth + 1 AS depth")


def relax_labels(
    messages: DataFrame,
    fetch_labels: FetchFn,
    fetch_out_edges: FetchFn,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Propagate `messages` by edge relaxation and return the `(id, label, depth)` rows that improve.

    The search expands only from improved vertices, and fetches only their outgoing edges and the
    labels of those edges' destinations.
    """
    grouped = messages.filter(f"depth <= {max_depth}").groupBy("id", "depth")
    pending = store(
        grouped.agg(expr("min(label) AS label")), deepest="coalesce(max(depth), 0)"
    )

    def filter_improved(incoming: DataFrame) -> DataFrame:
        candidates = store(incoming.select("id", "label", "depth"))
        if not candidates.rows:
            return candidates.frame
        current_labels = fetch_labels(candidates).selectExpr(
            "id", "struct(depth, label) AS known"
        )
        improved_sql = "known IS NULL OR struct(depth, label) < known"
        return (
            candidates.frame.join(current_labels, "id", "left")
            .filter(improved_sql)
            .drop("known")
        )

    def expand_frontier(
        frontier: ScratchTable, visited: DataFrame, depth: int
    ) -> DataFrame:
        incoming = pending.frame.filter(f"depth = {depth}")
        if frontier.rows:
            incoming = incoming.unionByName(
                offers_along(fetch_out_edges(frontier), frontier.frame, frontier.rows)
            )
        return filter_improved(select_next_frontier(incoming, visited))

    initial_frontier = filter_improved(pending.frame.filter("depth = 0"))
    return run_bfs(
        initial_frontier, expand_frontier, max_depth, pending.metrics["deepest"]
    )


def label_differences(
    labels: DataFrame, edges: DataFrame, changes: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return `(id, old_label, old_depth, new_label, new_depth)` for vertices affected by `changes`.

    `labels` must correspond to `edges`, and `changes` has one `(src, dst, deleted)` row per edge.
    Only vertices downstream of a deleted shortest-path edge are invalidated. Relaxation then
    restarts from their remaining incoming edges and from the inserted edges.
    """
    edge_changes = store(changes.select("src", "dst", "deleted"))
    num_labels = labels.count()
    removed, added = (
        links(edge_changes.frame.filter(predicate))
        for predicate in ("deleted", "NOT deleted")
    )

    def exclude_removed(some_links: DataFrame) -> DataFrame:
        join_keys = ["src", "dst"]
        return lookup_join(
            some_links,
            removed,
            join_keys,
            "anti",
            rows=edge_changes.rows,
            most_per_key=1,
        )

    with Graph(links(edges)) as graph:

        def fetch_out_edges(vertices: ScratchTable) -> DataFrame:
            sources = vertices.frame.selectExpr("id AS src")
            existing_edges = exclude_removed(
                graph.join(sources, rows=vertices.rows).distinct()
            )
            return store(
                existing_edges.union(added_graph.join(sources, rows=vertices.rows))
            ).frame

        def fetch_labels(vertices: ScratchTable) -> DataFrame:
            return label_lookup.join(vertices.frame.select("id"), rows=vertices.rows)

        invalidated = store(
            _find_affected_vertices(
                removed, graph, labels, num_labels, max_depth
            ).select("id")
        )
        valid_labels = store(
            lookup_join(labels, invalidated.frame, "id", "anti", rows=invalidated.rows)
        )
        in_edges = lookup_join(
            graph.facts,
            invalidated.frame.toDF("dst"),
            "dst",
            "semi",
            rows=invalidated.rows,
        )
        edges_to_relax = store(
            exclude_removed(in_edges.select("src", "dst").distinct()).union(added)
        )
        messages = offers_along(
            edges_to_relax.frame, valid_labels.frame, valid_labels.rows
        )
        with Graph(added) as added_graph, RepeatedLookupJoin(
            valid_labels.frame, "id"
        ) as label_lookup:
            relaxed = relax_labels(messages, fetch_labels, fetch_out_edges, max_depth)

    new_labels = relaxed.toDF("id", "new_label", "new_depth").join(
        invalidated.frame, "id", "full"
    )
    comparison = labels.toDF("id", "old_label", "old_depth").join(
        new_labels, "id", "right"
    )
    return comparison.filter(
        "NOT (old_label <=> new_label AND old_depth <=> new_depth)"
    )


def _find_affected_vertices(
    removed: DataFrame, graph: Graph, labels: DataFrame, rows: int, max_depth: int
) -> DataFrame:
    """Find labeled vertices for which some shortest path from their seed uses a removed edge.

    The search runs one depth at a time, so each round joins only against the labels at that depth.
    """
    on_shortest_path = "dst_depth = src_depth + 1 AND dst_label = src_label"
    triplets = join_vertex_attributes(removed, labels, rows=rows).filter(
        on_shortest_path
    )
    roots = store(
        triplets.selectExpr("dst AS id", "dst_label AS label", "dst_depth AS depth"),
        first="coalesce(min(depth), 0)",
        last="coalesce(max(depth), 0)",
    )
    min_depth = roots.metrics["first"]
    depth_span = roots.metrics["last"] - roots.metrics["first"]

    def expand_frontier(frontier: ScratchTable, _: DataFrame, hops: int) -> DataFrame:
        depth_filter = f"depth = {min_depth + hops}"
        messages = graph.send(frontier.frame, frontier.rows).selectExpr(
            "id", "label", "depth + 1"
        )
        candidates = roots.frame.filter(depth_filter).union(messages).distinct()
        return candidates.join(labels.filter(depth_filter), candidates.columns)

    initial_frontier = roots.frame.filter(f"depth = {min_depth}").distinct()
    return run_bfs(
        initial_frontier, expand_frontier, depth_span + max_depth, depth_span
    )
