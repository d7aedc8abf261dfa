"""Divisive hierarchical clustering that repeatedly bisects the highest-cost cluster.

Splitting one cluster at a time with 2-means would take several passes per split. Instead, each
pass splits every remaining candidate cluster: it aggregates their points into histograms along four
directions and picks the bin boundary that reduces the cost most. The number of passes is then the
depth of the tree rather than a multiple of its size.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from gridloom.functions.numeric import double_sql
from gridloom.operators.clustering.nearest import filter_valid_points
from gridloom.plans.models import local_frame, collect_model_rows
from gridloom.plans.scratch import cached

_DIRECTIONS = ("x", "y", "(x + y)", "(x - y)")
_HISTOGRAM_BINS = 32
_TREE_SCHEMA = (
    "node string, x double, y double, size long, cost double, is_leaf boolean"
)

# Summary statistics for a set of points. Sums use a nearby origin for numerical stability.
_SUM_AGGS = ("count(*)", "sum(dx)", "sum(dy)", "sum(dx * dx + dy * dy)")
_SUMMARY_AGGS = (
    *_SUM_AGGS,
    *[f"{agg}({direction})" for agg in ("min", "max") for direction in _DIRECTIONS],
)


@dataclass
class _Cluster:
    """A tree node with its range along each direction and, once split, its SQL split predicate."""

    size: int
    mean: np.ndarray
    cost: float
    low: np.ndarray
    high: np.ndarray
    goes_left: str | None = None

    @classmethod
    def of(
        cls, summaries: np.ndarray, origin: np.ndarray, parent_cost: float
    ) -> _Cluster:
        """Build a cluster from the `_SUMMARY_AGGS` rows of its histogram bins."""
        sums, mins, maxes = np.split(
            summaries, [len(_SUM_AGGS), -len(_DIRECTIONS)], axis=1
        )
        size, *offset_sum, sum_squares = sums.sum(axis=0)
        cost = np.clip(
            sum_squares - np.dot(offset_sum, offset_sum) / size, 0, parent_cost
        )
        return cls(
            int(size),
            origin + offset_sum / size,
            cost,
            mins.min(axis=0),
            maxes.max(axis=0),
        )


def bisecting_kmeans(
    points: DataFrame, leaves: int = 25
) -> tuple[DataFrame, DataFrame]:
    """Return valid points with their `leaf`, and the tree as `(node, x, y, size, cost, is_leaf)`.

    A node's id is its path from the root as a string of 0s and 1s. The tree has fewer than `leaves`
    leaves only if there are too few distinct positions.
    """
    valid_points = filter_valid_points(points)
    with cached(valid_points.select("x", "y")) as positions:
        root_summary = (
            positions.selectExpr("*", "x AS dx", "y AS dy")
            .selectExpr(*_SUMMARY_AGGS)
            .first()
        )
        tree = (
            {"": _Cluster.of(np.array([root_summary]), np.zeros(2), np.inf)}
            if root_summary[0]
            else {}
        )
        while pending := [
            node
            for node in _highest_cost_nodes(tree, leaves - 1)
            if node + "0" not in tree
        ]:
            for node, histograms in _compute_histograms(
                positions, tree, pending
            ).items():
                tree[node + "0"], tree[node + "1"] = _apply_best_split(
                    tree[node], histograms
                )

    internal_nodes = set(_highest_cost_nodes(tree, leaves - 1))
    node_rows = [
        (
            node,
            *cluster.mean.tolist(),
            cluster.size,
            float(cluster.cost),
            node not in internal_nodes,
        )
        for node, cluster in tree.items()
        if not node or node[:-1] in internal_nodes
    ]
    assignments = valid_points.selectExpr(
        "*", f"{_leaf_sql(tree, internal_nodes)} AS leaf"
    )
    return assignments, local_frame(points.sparkSession, node_rows, _TREE_SCHEMA)


def _highest_cost_nodes(tree: dict[str, _Cluster], count: int) -> list[str]:
    """Return the top `count` splittable nodes by cost. No child costs more than its parent."""
    splittable = [
        node for node, cluster in tree.items() if (cluster.high > cluster.low).any()
    ]
    return sorted(splittable, key=lambda node: (-tree[node].cost, len(node), node))[
        :count
    ]


def _leaf_sql(
    tree: dict[str, _Cluster], internal_nodes: set[str], node: str = ""
) -> str:
    if node not in internal_nodes:
        return f"'{node}'"
    left, right = (_leaf_sql(tree, internal_nodes, node + branch) for branch in "01")
    return f"if({tree[node].goes_left}, {left}, {right})"


def _compute_histograms(
    positions: DataFrame, tree: dict[str, _Cluster], nodes: list[str]
) -> dict[str, dict[int, list]]:
    """Return the ordered summaries of the non-empty bins for each node and direction."""
    extents = local_frame(
        positions.sparkSession,
        [(node, *tree[node].mean, tree[node].low, tree[node].high) for node in nodes],
        "node string, mean_x double, mean_y double, low array<double>, high array<double>",
    )
    internal_nodes = {node for node, cluster in tree.items() if cluster.goes_left}
    fraction = "try_divide(along - low[direction], high[direction] - low[direction])"
    summaries = (
        positions.selectExpr("*", f"{_leaf_sql(tree, internal_nodes)} AS node")
        .join(broadcast(extents), "node")
        .selectExpr(
            "*", f"posexplode(array({', '.join(_DIRECTIONS)})) AS (direction, along)"
        )
        .selectExpr("*", "x - mean_x AS dx", "y - mean_y AS dy")
        .groupBy(
            "node",
            "direction",
            expr(f"floor({_HISTOGRAM_BINS} * coalesce({fraction}, 0))"),
        )
        .agg(*map(expr, _SUMMARY_AGGS))
    )
    histograms = {node: defaultdict(list) for node in nodes}
    for node, direction, _, *summary in sorted(collect_model_rows(summaries, "slices")):
        histograms[node][direction].append(summary)
    return histograms


def _apply_best_split(parent: _Cluster, histograms: dict[int, list]) -> list[_Cluster]:
    """Record the lowest-cost split on `parent` and return the two child clusters."""
    splits = []
    for direction, bins in histograms.items():
        for split_idx in range(1, len(bins)):
            parts = np.split(np.array(bins), [split_idx])
            children = [_Cluster.of(part, parent.mean, parent.cost) for part in parts]
            splits.append((direction, children))
    direction, children = min(
        splits, key=lambda split: sum(child.cost for child in split[1])
    )
    parent.goes_left = (
        f"{_DIRECTIONS[direction]} <= {double_sql(children[0].high[direction])}"
    )
    return children
