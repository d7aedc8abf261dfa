"""Connected and strongly connected components, as `(id, component, size)`.

Both algorithms rank vertices by `xxhash64`, which is a bijection on 64-bit integers. Ranks
therefore identify vertices uniquely while avoiding the worst case of a chain with sorted ids.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from gridloom.operators.graph.edges import (
    Graph,
    all_vertices,
    join_vertex_attributes,
    symmetrize_edges,
    neighbor_pairs,
    with_group_stats,
)
from gridloom.operators.graph.traversal import run_bfs
from gridloom.plans.joins import lookup_join
from gridloom.plans.scratch import ScratchTable, store

_ROUNDS_PER_SHORTCUT = 3
# The BFS for a giant component runs to this depth, then continues only while the frontier is
# larger than both the chain count threshold and this fraction of the vertices visited so far.
_CORE_DEPTH = 7
_CHAIN_COUNT_THRESHOLD = 16
_CORE_SEARCH_THRESHOLD = 0.02
# Trimming repeats while each pass retains at most this fraction of the edges.
_TRIM_THRESHOLD = 0.8
# Ranks updated in the last round that still need to be propagated; null if unchanged.
_UPDATE_COLUMNS = ("new_up", "new_down")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the weakly connected components, each labeled by its smallest vertex id.

    Each round assigns every vertex the minimum rank in its neighborhood and contracts the graph
    (Bögeholz et al., 2020). No edges remain after a logarithmic number of shrinking rounds.
    """
    pairs = edges.selectExpr("src", "coalesce(dst, src) AS dst")
    remaining = None
    mappings = []
    min_rank = expr("min(least(xxhash64(src), xxhash64(dst))) AS piece")
    while remaining is None or remaining.rows:
        mappings.append(
            store(symmetrize_edges(pairs).groupBy(expr("src AS id")).agg(min_rank))
        )
        labeled_edges = join_vertex_attributes(
            pairs, mappings[-1].frame, rows=mappings[-1].rows
        )
        contracted = neighbor_pairs(
            labeled_edges.selectExpr("src_piece AS src", "dst_piece AS dst")
        )
        remaining = remaining.replace(contracted) if remaining else store(contracted)
        pairs = remaining.frame
    remaining.discard()

    labels, fallback_label = mappings.pop(), "piece"
    for mapping in reversed(mappings):
        # Rehash components that converged early once per later round to avoid label collisions.
        parent_labels = labels.frame.toDF("piece", "whole")
        fallback_label = f"xxhash64({fallback_label})"
        joined = lookup_join(
            mapping.frame, parent_labels, "piece", "left", rows=labels.rows
        )
        labels = labels.replace(
            joined.selectExpr("id", f"coalesce(whole, {fallback_label}) AS piece")
        )
        mapping.discard()
    return _label_by_min_id(labels.frame)


def strong_components(edges: DataFrame) -> DataFrame:
    """Return the strongly connected components, each labeled by its smallest vertex id.

    A forward-backward BFS finds most of a giant component, which is contracted to one vertex. The
    remaining graph is trimmed, and each vertex is assigned its minimum upstream and downstream
    ranks. If the two are equal, they identify its component. Otherwise, only edges whose endpoints
    share both ranks can lie on a cycle, and the process repeats on those edges until none remain.
    """
    non_loop_edges = edges.filter("src <> dst").select("src", "dst")
    core = store(_find_pivot_component(non_loop_edges))
    contracted = join_vertex_attributes(
        non_loop_edges, core.frame, "left", rows=core.rows
    ).selectExpr("coalesce(src_centre, src) AS src", "coalesce(dst_centre, dst) AS dst")
    remaining, candidates = _trim_acyclic_edges(
        store(contracted.filter("src <> dst").distinct())
    )
    resolved_dfs = [core.frame.filter("false").toDF("centre", "piece")]
    while remaining.rows:
        ranks = _propagate_min_ranks(remaining.frame, candidates)
        resolved_dfs.append(ranks.frame.filter("up = down").select("id", "up"))
        if not ranks.metrics["unresolved"]:
            break
        # Hash collisions are harmless: the colliding subgraphs are just processed together.
        unresolved = ranks.frame.filter("up <> down").selectExpr(
            "id", "xxhash64(up, down) AS part"
        )
        labeled_edges = join_vertex_attributes(
            remaining.frame, unresolved, rows=ranks.metrics["unresolved"]
        )
        internal_edges = labeled_edges.filter("src_part = dst_part").select(
            "src", "dst"
        )
        remaining, candidates = _trim_acyclic_edges(remaining.replace(internal_edges))

    resolved = store(reduce(DataFrame.union, resolved_dfs))
    vertices = lookup_join(
        all_vertices(edges), core.frame, "id", "left", rows=core.rows
    )
    vertices = vertices.selectExpr("id", "coalesce(centre, id) AS centre")
    labels = lookup_join(vertices, resolved.frame, "centre", "left", rows=resolved.rows)
    labels = labels.selectExpr("id", "coalesce(piece, xxhash64(centre)) AS piece")
    return _label_by_min_id(store(labels).frame)


def _expand_edge_directions(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, ahead)"
    )


def _find_cycle_candidates(edges: DataFrame) -> DataFrame:
    """Return `(id, passages)` for vertices with in- and out-edges; only these can be on a cycle."""
    degree_product = expr("double(count_if(ahead)) * count_if(NOT ahead) AS passages")
    return (
        _expand_edge_directions(edges)
        .groupBy(expr("src AS id"))
        .agg(degree_product)
        .filter("passages > 0")
    )


def _find_pivot_component(edges: DataFrame) -> DataFrame:
    """Return `(id, centre)` for most vertices in the pivot's strongly connected component.

    The pivot is the vertex with the largest product of in-degree and out-degree. Each layer of the
    forward and backward searches writes only its newly visited vertices.
    """
    pivot = _find_cycle_candidates(edges).orderBy(desc("passages"), "id").limit(1)
    seeds = pivot.selectExpr(
        "id", "explode(array(true, false)) AS onward", "id AS centre"
    )
    with Graph(_expand_edge_directions(edges)) as graph:

        def expand_frontier(
            frontier: ScratchTable, visited: DataFrame, _: int
        ) -> DataFrame:
            # An equality predicate would become a join key and force a shuffle of all edges.
            messages = graph.send(frontier.frame, frontier.rows).filter(
                "if(onward, ahead, NOT ahead)"
            )
            return (
                messages.select(seeds.columns)
                .distinct()
                .join(visited, ["id", "onward"], "anti")
            )

        reached = run_bfs(seeds, expand_frontier, None, until=_has_search_stalled)
    return reached.groupBy("id", "centre").count().filter("count = 2").drop("count")


def _has_search_stalled(layers: list[int]) -> bool:
    is_frontier_small = layers[-1] <= max(
        _CHAIN_COUNT_THRESHOLD, _CORE_SEARCH_THRESHOLD * sum(layers)
    )
    return is_frontier_small and len(layers) > _CORE_DEPTH


def _trim_acyclic_edges(edges: ScratchTable) -> tuple[ScratchTable, ScratchTable]:
    """Drop most acyclic edges and return the remaining edges and a superset of their vertices."""
    while True:
        candidates = store(
            _find_cycle_candidates(edges.frame),
            changed="count(*)",
            mask="xxhash64(max_by(id, passages)) ^ shiftleft(1L, 63)",
        )
        candidate_edges = join_vertex_attributes(
            edges.frame, candidates.frame.select("id"), rows=candidates.rows
        )
        previous_count = edges.rows
        edges = edges.replace(candidate_edges.select("src", "dst"))
        if not 0 < edges.rows <= _TRIM_THRESHOLD * previous_count:
            return edges, candidates
        candidates.discard()


def _propagate_min_ranks(edges: DataFrame, candidates: ScratchTable) -> ScratchTable:
    """Return `(id, up, down)` with hashes of the lowest-ranked upstream and downstream vertices.

    Ranks are hashes masked so that the best-connected vertex ranks lowest. That vertex most likely
    belongs to the largest component, which is then resolved in a single pass.
    """
    mask = f"bigint('{candidates.metrics['mask']}')"
    rank_expr = f"xxhash64(id) ^ {mask}"
    state = candidates.select(
        "id", *[f"{rank_expr} AS {name}" for name in ("up", "down", *_UPDATE_COLUMNS)]
    )

    has_changed = f"coalesce({', '.join(_UPDATE_COLUMNS)}) IS NOT NULL"
    metrics = {
        "changed": f"count_if({has_changed})",
        "unresolved": "count_if(up <> down)",
    }
    with Graph(_expand_edge_directions(edges)) as graph:
        for iteration in count(1):
            if not state.metrics["changed"]:
                break
            ranks = state.frame.selectExpr(
                "id", "up", "down", "up AS old_up", "down AS old_down"
            )
            if iteration % _ROUNDS_PER_SHORTCUT == 0:
                ranks = _apply_pointer_jumping(ranks, state, rank_expr)
            senders = state.frame.filter(has_changed).select("id", *_UPDATE_COLUMNS)
            messages = graph.send(senders, state.metrics["changed"])
            state = state.replace(_update_min_ranks(ranks, messages), **metrics)
    return state.select("id", f"up ^ {mask} AS up", f"down ^ {mask} AS down")


def _update_min_ranks(ranks: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the next state, propagating `up` forward along the edges and `down` backward."""
    candidate_ranks = messages.filter(
        "if(ahead, new_up, new_down) IS NOT NULL"
    ).selectExpr(
        "id", "if(ahead, new_up, NULL) AS up", "if(ahead, NULL, new_down) AS down"
    )
    return (
        ranks.unionByName(candidate_ranks, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            *[
                expr(f"min({name}) AS {name}")
                for name in ("up", "down", "old_up", "old_down")
            ]
        )
        .filter("old_up IS NOT NULL")
        .selectExpr(
            "id",
            "up",
            "down",
            "nullif(up, old_up) AS new_up",
            "nullif(down, old_down) AS new_down",
        )
    )


def _apply_pointer_jumping(
    ranks: DataFrame, state: ScratchTable, rank_expr: str
) -> DataFrame:
    """Replace each vertex's minimum ranks with those of the vertices they point to.

    This propagates a rank around a long cycle in far fewer rounds than the cycle has edges.
    """
    updated = ranks.drop("up", "down")
    for direction in ("up", "down"):
        rank_lookup = state.frame.selectExpr(
            f"{rank_expr} AS old_{direction}", direction
        )
        updated = lookup_join(
            updated, rank_lookup, f"old_{direction}", rows=state.rows, skewed_like=ranks
        )
    return updated


def _label_by_min_id(labels: DataFrame) -> DataFrame:
    return with_group_stats(labels, "piece").selectExpr(
        "id", "first_id AS component", "size"
    )
