"""Building blocks for one round of seeded label propagation.

The vertex state is `(id, label, depth)`, where `label` is the assigned seed and `depth` is the
distance from it in directed hops. Both are null for unreached vertices. A label is final once
assigned, and ties within a round go to the smallest label, so results do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.operators.graph.edges import Graph
from gridloom.operators.graph.seeds import UNREACHED


def seed_labels(seeds: DataFrame) -> DataFrame:
    """Label each seed with its own id at depth 0."""
    return seeds.selectExpr("id", "id AS label", "0 AS depth")


def with_unreached(reached: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add missing vertices to the state as unreached. `vertices` may contain duplicate ids."""
    return (
        reached.unionByName(vertices.select("id"), allowMissingColumns=True)
        .groupBy("id")
        .agg(expr("min(label) AS label"), expr("min(depth) AS depth"))
    )


def init_labels(vertices: DataFrame, seeds: DataFrame) -> DataFrame:
    """Build the initial vertex state."""
    return with_unreached(seed_labels(seeds), vertices)


def labeled_vertices(state: DataFrame, depth: int | None = None) -> DataFrame:
    """Return all labeled vertices, or only the frontier at `depth` if given."""
    return state.filter("label IS NOT NULL" if depth is None else f"depth = {depth}")


def expand_neighbors(
    senders: DataFrame, graph: Graph, num_senders: int | None = None
) -> DataFrame:
    """Emit one `(id, label, depth)` message per outgoing edge. Pass `num_senders` to skip a count."""
    messages = graph.send(
        senders, senders.count() if num_senders is None else num_senders
    )
    return messages.selectExpr("id", "label", "depth + 1 AS depth")


def label_candidates(state: DataFrame, messages: DataFrame) -> DataFrame:
    """Union the current state with incoming messages, tagging each row's source in `kind`."""
    current = state.selectExpr("id", "label", "depth", "'own' AS kind")
    return current.union(messages.selectExpr("id", "label", "depth", "'offer'"))


def join_label_messages(state: DataFrame, messages: DataFrame) -> DataFrame:
    """Add each vertex's smallest incoming label as `offered_label`. Messages can add new vertices."""
    min_labels = messages.groupBy("id").agg(expr("min(label) AS offered_label"))
    return state.join(min_labels, "id", "full")


def bfs_round(
    state: DataFrame, graph: Graph, depth: int, frontier_rows: int | None = None
) -> DataFrame:
    """Return the state after the BFS round for `depth`. Only the frontier sends messages."""
    messages = expand_neighbors(
        labeled_vertices(state, depth - 1), graph, frontier_rows
    )
    return (
        label_candidates(state, messages)
        .groupBy("id")
        .agg(
            expr(
                "coalesce(min(label) FILTER (WHERE kind = 'own'), min(label)) AS label"
            ),
            expr("min(depth) AS depth"),
        )
    )


def propagate_round(state: DataFrame, graph: Graph) -> DataFrame:
    """Return `(id, label)` after one round without depth tracking; all labeled vertices send."""
    senders = labeled_vertices(state).select("id", "label")
    messages = graph.send(senders, senders.count())
    return join_label_messages(state, messages).selectExpr(
        "id", "coalesce(label, offered_label) AS label"
    )


def compute_partition_sizes(state: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return `(label, size)` plus any extra SQL aggregates, with unreached vertices under label -1."""
    aggregates = [
        expr(f"{sql} AS {name}")
        for name, sql in {"size": "count(*)", **extra_aggs}.items()
    ]
    return state.fillna(UNREACHED, ["label"]).groupBy("label").agg(*aggregates)
