"""Fit multiple k-means models in shared passes over the points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, explode, expr

from gridloom.arguments import require_positive
from gridloom.operators.clustering.kmeans import STEPS, cluster_means, fit
from gridloom.operators.clustering.nearest import (
    BYTES_PER_CANDIDATE,
    Codebook,
    candidate_lists,
    nearest_candidate,
    filter_valid_points,
)
from gridloom.plans.joins import RepeatedLookupJoin
from gridloom.plans.scratch import cached, discard, store


def kmeans_per_group(
    points: DataFrame, centroids: DataFrame, by: str, steps: int = STEPS
) -> DataFrame:
    """Fit one model per non-null value of `by` and return `(by, cid, x, y, n)`.

    All groups use the same initial centroids. The models are stored in a table that is joined to
    the points, so their number is unbounded and a skewed group stays distributed across tasks.
    """
    require_positive(steps=steps)
    initial = Codebook.required(centroids)
    valid_points = (
        filter_valid_points(points).filter(f"{by} IS NOT NULL").select(by, "x", "y")
    )
    row_bytes = BYTES_PER_CANDIDATE * len(initial)
    means = cluster_means(initial.assign(valid_points), [by], n="count(*)")
    scratch_tables = []
    with RepeatedLookupJoin(valid_points, by) as group_lookup:
        for _ in range(steps - 1):
            models = store(candidate_lists(means, by))
            scratch_tables.append(models)
            candidates = group_lookup.join(
                models.frame, rows=models.rows, payload_bytes=row_bytes
            )
            means = cluster_means(
                nearest_candidate(candidates, len(initial)), [by], n="count(*)"
            )
        fitted = store(means.select(by, "cid", "x", "y", "n"))
    discard(*scratch_tables)
    return fitted.frame


def compare_initializations(
    points: DataFrame, centroids: DataFrame, by: str = "set_name", steps: int = STEPS
) -> DataFrame:
    """Fit each initialisation in `by` to all points and return `(by, k_start, k_end, cost, best)`.

    `cost` is measured against the final centroids, and `best` flags the lowest cost among the
    initialisations with the same `k_start`. All models share each scan of the points.
    """
    initial = Codebook(
        centroids.select(by, "cid", "x", "y").filter(f"{by} IS NOT NULL"), by
    )
    k_start = initial.frame.groupBy(by).agg(expr("count(*) AS k_start"))
    set_names = explode(k_start.agg(collect_list(by)).scalar())

    with cached(filter_valid_points(points).select("x", "y")) as positions:
        replicated = positions.withColumn(by, set_names)
        fitted = fit(replicated, initial, steps)
    k_end = fitted.frame.groupBy(by).agg(expr("count(*) AS k_end"))
    cost = (
        fitted.assign(replicated)
        .groupBy(by)
        .agg(expr("sum(distance * distance) AS cost"))
    )
    report = (
        k_start.join(k_end, by, "left")
        .join(cost, by, "left")
        .fillna(0, ["k_end", "cost"])
    )
    best_expr = (
        f"row_number() OVER (PARTITION BY k_start ORDER BY cost, {by}) = 1 AS best"
    )
    return report.selectExpr("*", best_expr)
