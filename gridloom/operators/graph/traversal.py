"""Multi-source breadth-first search (BFS).

The search materializes one layer per depth. Each iteration joins only the frontier to the edges and
writes only newly discovered vertices. The search stops as soon as the frontier is empty.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.operators.graph.edges import Graph
from gridloom.operators.graph.labels import expand_neighbors, seed_labels
from gridloom.plans.joins import lookup_join
from gridloom.plans.ranking import with_position
from gridloom.plans.scratch import ScratchTable, read_scratch_tables, store

MAX_DEPTH = 8

_SEEDS_PER_MASK = 64


def assign_nearest_seeds(
    edges: DataFrame, seeds: DataFrame, max_depth: int | None = MAX_DEPTH
) -> DataFrame:
    """Return `(id, label, depth)` for every vertex reachable from a seed within `max_depth` hops.

    The label is the nearest seed, with ties broken by smallest id. `max_depth=None` means no limit.
    """
    with Graph(edges) as graph:

        def expand_frontier(
            frontier: ScratchTable, visited: DataFrame, _: int
        ) -> DataFrame:
            return select_next_frontier(
                expand_neighbors(frontier.frame, graph, frontier.rows), visited
            )

        return run_bfs(seed_labels(seeds), expand_frontier, max_depth)


def find_seed_paths(
    edges: DataFrame, seeds: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Label vertices like `assign_nearest_seeds`, adding `parent` and the shortest seed `path`.

    The parent is the smallest in-neighbour that has the same label and is one hop nearer the seed.
    """
    with Graph(edges) as graph:

        def expand_frontier(
            frontier: ScratchTable, visited: DataFrame, depth: int
        ) -> DataFrame:
            messages = graph.send(
                frontier.frame.drop("parent"), frontier.rows, 8 * (depth + 2)
            )
            return (
                messages.groupBy("id")
                .agg(expr("min(struct(label, src, depth, path)) AS best"))
                .join(visited, "id", "anti")
                .selectExpr(
                    "id",
                    "best.label",
                    "best.depth + 1 AS depth",
                    "best.src AS parent",
                    "array_append(best.path, id) AS path",
                )
            )

        initial_frontier = seed_labels(seeds).selectExpr(
            "*", "bigint(NULL) AS parent", "array(id) AS path"
        )
        return run_bfs(initial_frontier, expand_frontier, max_depth)


def compute_seed_distances(
    edges: DataFrame, seeds: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return `(seed, id, depth)` for each seed and each vertex it reaches within `max_depth` hops.

    Searches are batched into bitmasks with one bit per seed (Then et al., 2014), so an edge carries
    one message per iteration for every 64 seeds.
    """
    seed_masks = with_position(seeds, ["id"], "number").selectExpr(
        "id",
        f"number DIV {_SEEDS_PER_MASK} AS word",
        f"shiftleft(1L, int(number % {_SEEDS_PER_MASK})) AS mask",
    )
    with Graph(edges) as graph:

        def expand_frontier(
            frontier: ScratchTable, visited: DataFrame, _: int
        ) -> DataFrame:
            messages = graph.send(frontier.frame, frontier.rows).drop("src")
            return (
                messages.unionByName(
                    visited.selectExpr("id", "word", "mask AS seen"), True
                )
                .groupBy("id", "word")
                .agg(
                    expr("bit_or(mask) & ~coalesce(bit_or(seen), 0) AS mask"),
                    expr("max(depth) + 1 AS depth"),
                )
                .filter("mask <> 0")
            )

        reached = run_bfs(
            seed_masks.selectExpr("*", "0 AS depth"), expand_frontier, max_depth
        )
    seed_lookup = reached.filter("depth = 0").selectExpr(
        "id AS seed", "word", "mask AS bit"
    )
    decoded = lookup_join(
        reached, seed_lookup, "word", rows=seed_lookup.count()
    ).filter("mask & bit <> 0")
    return decoded.select("seed", "id", "depth")


def select_next_frontier(messages: DataFrame, visited: DataFrame) -> DataFrame:
    """Return the smallest label for each unvisited vertex, given the messages for one depth."""
    min_labels = messages.groupBy("id").agg(
        expr("min(label) AS label"), expr("min(depth) AS depth")
    )
    return min_labels.join(visited, "id", "anti")


def run_bfs(
    initial_frontier: DataFrame,
    expand_frontier: Callable[[ScratchTable, DataFrame, int], DataFrame],
    max_depth: int | None,
    min_depth: int = 0,
    until: Callable[[list[int]], bool] | None = None,
) -> DataFrame:
    """Run a breadth-first search and return the union of its layers.

    `expand_frontier` receives the latest layer, the union of all layers so far, and the new depth.
    `until` receives the row count of each layer so far and returns True to stop early.
    """
    layers = [store(initial_frontier)]
    for depth in count(1) if max_depth is None else range(1, max_depth + 1):
        if not layers[-1].rows and depth > min_depth:
            break
        if until and until([layer.rows for layer in layers]):
            break
        layers.append(
            store(expand_frontier(layers[-1], read_scratch_tables(layers), depth))
        )
    return read_scratch_tables(layers)
