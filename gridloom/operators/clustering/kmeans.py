"""Lloyd's k-means on 2D points, with caller-supplied initial centroids.

Each step assigns every point to its nearest centroid and updates each centroid to the mean of its
points. Empty clusters are dropped permanently; the others keep their `cid`. Points are never
shuffled: they are aggregated map-side, so only one row per cluster and task is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.arguments import require_positive
from gridloom.functions.numeric import euclidean_distance
from gridloom.operators.clustering.nearest import (
    Codebook,
    assign_nearest,
    filter_valid_points,
)
from gridloom.plans.scratch import cached

STEPS = 5


def cluster_means(
    assigned: DataFrame, by: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Return each cluster's mean as `(cid, *by, x, y)`, plus any SQL aggregates in `extra_aggs`."""
    aggregates = {"x": "avg(x)", "y": "avg(y)", **extra_aggs}
    return assigned.groupBy("cid", *by).agg(
        *[expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    )


def cluster_partial_sums(assigned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return mergeable partial sums per cluster and group as `(cid, *by, sum_x, sum_y, n)`."""
    return assigned.groupBy("cid", *by).agg(
        expr("sum(x) AS sum_x"), expr("sum(y) AS sum_y"), expr("count(*) AS n")
    )


def merge_partial_sums(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial sums into means `(cid, *by, x, y, n)`, weighting each partial by its size."""
    return partials.groupBy("cid", *by).agg(
        expr("sum(sum_x) / sum(n) AS x"),
        expr("sum(sum_y) / sum(n) AS y"),
        expr("sum(n) AS n"),
    )


def cluster_costs(assigned: DataFrame) -> DataFrame:
    """Return each current centroid and its sum of squared distances as `(cid, x, y, n, cost)`."""
    return assigned.groupBy("cid").agg(
        expr("first(centroid_x) AS x"),
        expr("first(centroid_y) AS y"),
        expr("count(*) AS n"),
        expr("sum(distance * distance) AS cost"),
    )


def kmeans_step(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Run one step and return old and new centroids as `(cid, centroid_x, centroid_y, x, y)`."""
    return cluster_means(
        assign_nearest(points, centroids), ["centroid_x", "centroid_y"]
    )


def kmeans_step_combined(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Like `kmeans_step`, but merge partial sums and include each cluster's size in `n`."""
    keys = ["centroid_x", "centroid_y"]
    return merge_partial_sums(
        cluster_partial_sums(assign_nearest(points, centroids), keys), keys
    )


def fit(points: DataFrame, initial: Codebook, steps: int = STEPS) -> Codebook:
    """Run exactly `steps` steps and return the fitted codebook. All points must be valid."""
    group_cols = [initial.by] if initial.by else []
    codebook = initial
    for _ in range(steps):
        codebook = codebook.successor(
            cluster_means(codebook.assign(points), group_cols)
        )
    return codebook


def kmeans_iterate(
    points: DataFrame, centroids: DataFrame, steps: int = STEPS
) -> DataFrame:
    """Return the centroids `(cid, x, y)` after exactly `steps` steps, without early stopping."""
    with cached(filter_valid_points(points).select("x", "y")) as positions:
        return fit(positions, Codebook.required(centroids), steps).frame


def kmeans_converge(
    points: DataFrame,
    centroids: DataFrame,
    tolerance: float = 0.05,
    max_steps: int = 20,
) -> DataFrame:
    """Iterate until no centroid moves more than `tolerance`, or `max_steps` is reached.

    Returns `(cid, x, y, n, steps, converged)`.
    """
    require_positive(max_steps=max_steps)
    codebook = Codebook.required(centroids)
    steps = 0
    converged = False
    with cached(filter_valid_points(points).select("x", "y")) as positions:
        while steps < max_steps and not converged:
            codebook = codebook.successor(
                _update_centroids(codebook.assign(positions), n="count(*)")
            )
            steps, converged = steps + 1, (codebook.largest("shift") or 0) <= tolerance
    return codebook.frame.selectExpr(
        "cid", "x", "y", "n", f"{steps} AS steps", f"{converged} AS converged"
    )


def kmeans_trace(
    points: DataFrame, centroids: DataFrame, steps: int = STEPS
) -> DataFrame:
    """Return per-step training metrics as `(step, clusters, cost, reassigned, max_shift)`.

    To count reassigned points, the previous assignment is recomputed alongside the current one,
    which is far cheaper than materialising it and joining on a point id.
    """
    require_positive(steps=steps)
    previous = None
    current = Codebook.required(centroids)
    step_metrics = []
    with cached(filter_valid_points(points).select("x", "y")) as positions:
        for step in range(1, steps + 1):
            if previous is None:
                prev_assigned = positions.selectExpr(
                    "x", "y", "bigint(NULL) AS previous_cid"
                )
            else:
                prev_assigned = previous.assign(positions).selectExpr(
                    "x", "y", "cid AS previous_cid"
                )
            updated = _update_centroids(
                current.assign(prev_assigned),
                cost="sum(distance * distance)",
                reassigned="sum(int(cid <> previous_cid))",
            )
            previous, current = current, current.successor(updated)
            step_metrics.append(current.frame.selectExpr("*", f"{step} AS step"))
    by_step = reduce(DataFrame.unionByName, step_metrics).groupBy("step")
    return by_step.agg(
        expr("count(*) AS clusters"),
        expr("sum(cost) AS cost"),
        expr("sum(reassigned) AS reassigned"),
        expr("max(shift) AS max_shift"),
    )


def _update_centroids(assigned: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return the cluster means, with the distance from the previous centroid in `shift`."""
    means = cluster_means(assigned, ["centroid_x", "centroid_y"], **extra_aggs)
    return means.withColumn(
        "shift", euclidean_distance("x", "y", "centroid_x", "centroid_y")
    )
