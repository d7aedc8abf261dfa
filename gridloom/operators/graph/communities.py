"""Community detection and partitioning by unseeded label propagation. Edge direction is ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.operators.graph.edges import (
    Graph,
    symmetrize_edges,
    hub_discount_sql,
    store_undirected,
    with_group_stats,
    with_self_loops,
)
from gridloom.plans.joins import HotKeys, lookup_join
from gridloom.plans.ranking import with_position
from gridloom.plans.scratch import ScratchTable, discard, store

# Integer weights keep vote totals and ties independent of row order.
_FULL_VOTE_WEIGHT = 1000


def majority_communities(edges: DataFrame, rounds: int = 6) -> DataFrame:
    """Return `(id, label, size)` after `rounds` rounds of majority-vote label propagation.

    Labels are initialized to vertex ids. Each vertex adopts the most frequent label among itself
    and its neighbors, with ties going to the smallest label.
    """
    pairs, vertices = store_undirected(edges)
    labels = _propagate_labels(pairs, vertices, "1", "{}", rounds)
    discard(pairs, vertices)
    return with_group_stats(labels, "label").select("id", "label", "size")


def balanced_partition(edges: DataFrame, parts: int = 8, rounds: int = 6) -> DataFrame:
    """Return `(id, label)` for `parts` partitions with a small edge cut and sizes at most one apart.

    Vertices are sorted by community and divided into equal ranges, which splits at most `parts - 1`
    communities. Votes from vertices with more than twice the mean degree are down-weighted;
    otherwise a hub would merge half the graph into one community with no useful internal ordering.
    """
    pairs, vertices = store_undirected(edges)
    labels = _propagate_labels(
        pairs, vertices, hub_discount_sql(vertices), "xxhash64({})", rounds
    )
    communities = labels.selectExpr("id", "xxhash64(label) AS label")
    discard(pairs, vertices)
    return with_position(communities, ["label", "id"], "position").selectExpr(
        "id", f"int(position * {parts} DIV {max(vertices.rows, 1)}) AS label"
    )


def _propagate_labels(
    pairs: ScratchTable,
    vertices: ScratchTable,
    discount_sql: str,
    rank_template: str,
    rounds: int,
) -> DataFrame:
    """Run weighted label propagation, starting from the vertex ids, and return `(id, label)`.

    A vertex's vote on its own label has full weight; votes sent to its neighbors are scaled by
    `discount_sql`. `rank_template` is a SQL expression with a `{}` placeholder for the label.
    Ties go to the lowest rank.
    """
    vote_edges = with_self_loops(symmetrize_edges(pairs.frame), vertices.frame)
    hot_keys = HotKeys(
        vote_edges.selectExpr("dst AS id"), ["id"], 2 * pairs.rows + vertices.rows
    )
    weights = vertices.frame.selectExpr(
        "id", f"ceil({_FULL_VOTE_WEIGHT} * {discount_sql}) AS weight"
    )
    hub_weights = store(weights.filter(f"weight < {_FULL_VOTE_WEIGHT}"))
    weight_sql = (
        f"if(src = id OR weight IS NULL, {_FULL_VOTE_WEIGHT}, weight) AS weight"
    )

    def select_top_labels(votes: DataFrame) -> DataFrame:
        vote_totals = votes.groupBy("id", "label").agg(expr("sum(weight) AS votes"))
        sort_key = f"struct(-votes, {rank_template.format('label')})"
        return vote_totals.groupBy("id").agg(
            expr(f"min_by(label, {sort_key}) AS label")
        )

    labels = store(vertices.frame.selectExpr("id", "id AS label"))
    with Graph(vote_edges) as graph:
        for iteration in range(rounds):
            weighted_labels = lookup_join(
                labels.frame,
                hub_weights.frame,
                "id",
                "left",
                rows=hub_weights.rows,
                most_per_key=1,
            )
            votes = graph.send(weighted_labels, labels.rows).selectExpr(
                "id", "label", weight_sql
            )
            if not iteration:
                # Labels are unique in the first round, so any ranked after the receiver's cannot win.
                votes = votes.filter(
                    f"{rank_template.format('label')} <= {rank_template.format('id')}"
                )
            labels = labels.replace(hot_keys.aggregate(votes, select_top_labels))
    hub_weights.discard()
    return labels.frame
