"""Random-walk scores over the distinct edges of a graph, including self-loops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.functions.numeric import double_sql
from gridloom.operators.graph.edges import Graph, links
from gridloom.plans.joins import RepeatedLookupJoin, lookup_join
from gridloom.plans.scratch import ScratchTable, discard, store, store_all


def pagerank(edges: DataFrame, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """Return `(id, score)` after exactly `rounds` iterations from uniform scores that sum to 1.

    Teleport mass and the scores of dangling vertices are redistributed uniformly. Together they
    equal one minus the mass received over edges, which is measured during each iteration's write.
    """
    distinct_edges = store(edges.select("src", "dst").distinct())
    total_sql = "coalesce(sum(received), 0)"
    state = store(
        _compute_out_degrees(distinct_edges.frame).selectExpr("*", "0D AS received"),
        total=total_sql,
    )
    with Graph(distinct_edges.frame) as graph:
        for _ in range(rounds):
            contribution_sql = (
                f"try_divide({damping}D * {_score_sql(state)}, out_degree) AS share"
            )
            next_state = (
                graph.send(state.frame.selectExpr("id", contribution_sql), state.rows)
                .unionByName(
                    state.frame.select("id", "out_degree"), allowMissingColumns=True
                )
                .groupBy("id")
                .agg(
                    expr("max(out_degree) AS out_degree"),
                    expr("coalesce(sum(share), 0) AS received"),
                )
            )
            state = state.replace(next_state, total=total_sql)
    distinct_edges.discard()
    return state.frame.selectExpr("id", f"{_score_sql(state)} AS score")


def personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, rounds: int = 6, damping: float = 0.85
) -> DataFrame:
    """Return `(seed, id, score)` from a random walk with restart. Each seed's scores sum to 1.

    A walk also restarts when it reaches a dangling vertex. Small scores are never pruned.
    """
    distinct_edges, initial_scores = store_all(
        edges.select("src", "dst").distinct(),
        seeds.selectExpr("id AS seed", "id AS src", "1D AS score"),
    )
    vertices = store(
        _compute_out_degrees(distinct_edges.frame).withColumnRenamed("id", "src")
    )
    out_edges = lookup_join(
        links(distinct_edges.frame), vertices.frame, "src", rows=vertices.rows
    )
    dangling_vertices = vertices.frame.filter("out_degree = 0").selectExpr(
        "src", "NULL", "1"
    )
    transitions = distinct_edges.replace(out_edges.union(dangling_vertices))
    restarts = initial_scores.frame.selectExpr("seed", "src", f"1 - {damping}D")

    scores = initial_scores
    with RepeatedLookupJoin(transitions.frame, "src") as transition_join:
        for _ in range(rounds):
            next_scores = (
                transition_join.join(scores.frame, rows=scores.rows)
                .selectExpr(
                    "seed", "coalesce(dst, seed)", f"{damping}D * score / out_degree"
                )
                .union(restarts)
                .toDF("seed", "src", "score")
                .groupBy("seed", "src")
                .agg(expr("sum(score) AS score"))
            )
            scores = (
                store(next_scores)
                if scores is initial_scores
                else scores.replace(next_scores)
            )
    discard(transitions, vertices)
    return scores.frame.withColumnRenamed("src", "id")


def _compute_out_degrees(distinct_edges: DataFrame) -> DataFrame:
    """Return `(id, out_degree)` for every vertex."""
    endpoints_sql = "stack(2, src, dst IS NOT NULL, dst, false) AS (id, leaves)"
    vertices = (
        distinct_edges.selectExpr(endpoints_sql).filter("id IS NOT NULL").groupBy("id")
    )
    return vertices.agg(expr("count_if(leaves) AS out_degree"))


def _score_sql(state: ScratchTable) -> str:
    return (
        f"(received + {double_sql((1 - state.metrics['total']) / max(state.rows, 1))})"
    )
