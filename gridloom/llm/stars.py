"""Connected components by alternating large-star and small-star rounds.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Both steps preserve
connectivity without increasing the edge count. Each uses a per-vertex minimum with map-side partial
aggregation and a skew-resistant join, so no single task receives all the neighbours of a hub.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from gridloom.plans.joins import lookup_join
from gridloom.plans.scratch import ScratchTable, store


def star_components(edges: DataFrame) -> ScratchTable:
    """Return `(id, component_id)` for each non-root vertex, labelled with its component's root.

    The root is the smallest id in the component. `edges` has two id columns. Edge direction,
    duplicates, self-loops and edges with a null endpoint are ignored.
    """
    valid_edges = edges.toDF("a", "b").filter("a != b")
    state = store(
        valid_edges.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct()
    )
    while state.rows and not _is_star_forest(state.frame):
        state = state.replace(
            _small_star(_large_star(state.frame, state.rows), state.rows)
        )
    return state.select("high AS id", "low AS component_id")


def with_component(
    table: ScratchTable, id_column: str, components: ScratchTable
) -> DataFrame:
    """Add each row's `component_id`, defaulting to its own id if it is not in `components`."""
    lookup_df = components.frame.toDF(id_column, "component_id")
    joined_df = lookup_join(
        table.frame,
        lookup_df,
        id_column,
        "left",
        rows=components.rows,
        most_per_key=table.rows,
    )
    return joined_df.withColumn("component_id", coalesce("component_id", id_column))


def spanning_edges(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges within one tile to a star forest rooted at each component's smallest id."""
    sort_order = np.argsort(ids)
    roots = np.arange(len(ids))
    ranks = np.argsort(sort_order)
    left, right = ranks[left], ranks[right]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    non_roots = np.flatnonzero(roots != np.arange(len(ids)))
    return sort_order[non_roots], sort_order[roots[non_roots]]


def _large_star(edges: DataFrame, n_rows: int) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of the vertex and its neighbours."""
    min_neighbours = _min_neighbours(edges).toDF("low", "least")
    joined_df = lookup_join(
        edges, min_neighbours, "low", "left", rows=n_rows, most_per_key=n_rows
    )
    return joined_df.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame, n_rows: int) -> DataFrame:
    """Connect each vertex and its other smaller neighbours to its smallest neighbour."""
    joined_df = lookup_join(
        edges, _min_neighbours(edges), "high", rows=n_rows, most_per_key=n_rows
    )
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a smaller neighbour has degree 1."""
    by_id = edges.selectExpr(
        "stack(2, high, true, low, false) AS (id, is_high)"
    ).groupBy("id")
    return (
        not by_id.agg(expr("bool_or(is_high) AND count(*) > 1 AS open"))
        .filter("open")
        .count()
    )
