"""K-means on the rows of a sparse matrix that has too many columns for dense centroids.

Centroids are stored as a table with one row per matrix column and one `c<cid>` column per centroid.
A row's squared distance to a centroid is the sum of squared differences over its stored entries,
plus the centroid's squared values in all other columns. The second term is the centroid's squared
norm minus its squares at the row's entries, so only stored entries are read. To avoid catastrophic
cancellation in that subtraction, large squares are split into terms that can be summed exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.functions.numeric import double_sql
from gridloom.plans.joins import RepeatedLookupJoin
from gridloom.plans.models import local_frame, collect_model_rows
from gridloom.plans.scratch import ScratchTable, store

# Rounding error is negligible for sums up to this value.
_MAX_SAFE_SUM = 2.0**12


def kmeans_sparse_rows(entries: DataFrame, k: int = 8, steps: int = 5) -> DataFrame:
    """Run `steps` k-means iterations and return each row's nearest centroid as `(i, cid, cost)`.

    `entries` has one `(i, j, v)` row per matrix entry. Centroids are initialized from the first `k`
    matrix rows. Ties go to the smallest `cid`, empty clusters are dropped, and `cost` is the
    squared distance.
    """
    matrix = store(entries)
    seed_rows = collect_model_rows(
        matrix.frame.select("i").distinct().orderBy("i").limit(k), "centroids"
    )
    initial_assignments = [(row.i, cid, 0.0) for cid, row in enumerate(seed_rows)]
    assignments = store(
        local_frame(
            entries.sparkSession, initial_assignments, "i long, cid long, cost double"
        )
    )
    cluster_sizes = dict.fromkeys(range(len(seed_rows)), 1)

    by_row = RepeatedLookupJoin(matrix.frame, "i")
    by_column = RepeatedLookupJoin(matrix.frame, "j")
    with by_row, by_column:
        for _ in range(steps + 1 if seed_rows else 0):
            assigned_entries = by_row.join(
                assignments.frame.drop("cost"), rows=assignments.rows
            )
            centroids = _compute_centroids(assigned_entries, cluster_sizes)
            joined = by_column.join(centroids.frame, "left", rows=centroids.rows)
            count_exprs = {str(cid): f"count_if(cid = {cid})" for cid in cluster_sizes}
            assignments = assignments.replace(
                _assign_nearest_centroid(joined, centroids), **count_exprs
            )
            cluster_sizes = {
                int(cid): size for cid, size in assignments.metrics.items() if size
            }
            centroids.discard()
    matrix.discard()
    return assignments.frame


def _compute_centroids(
    assigned_entries: DataFrame, cluster_sizes: dict[int, int]
) -> ScratchTable:
    """Compute each cluster's mean row and record its squared norm as a metric keyed by cid."""
    means = [
        f"sum(if(cid = {cid}, v, 0)) / {size} AS c{cid}"
        for cid, size in cluster_sizes.items()
    ]
    squared_norms = {str(cid): f"sum(c{cid} * c{cid})" for cid in cluster_sizes}
    return store(assigned_entries.groupBy("j").agg(*map(expr, means)), **squared_norms)


def _assign_nearest_centroid(entries: DataFrame, centroids: ScratchTable) -> DataFrame:
    terms_by_cid = {
        cid: _split_for_exact_sum(
            f"coalesce(c{cid} * c{cid}, 0)", centroids.metrics[cid], centroids.rows
        )
        for cid in sorted(centroids.metrics, key=int)
    }
    sum_exprs = [f"sum({term})" for terms in terms_by_cid.values() for term in terms]
    totals = dict(zip(sum_exprs, centroids.frame.selectExpr(*sum_exprs).first()))
    costs = []
    for cid, terms in terms_by_cid.items():
        zero_entry_cost = " + ".join(
            f"({double_sql(totals[f'sum({t})'])} - sum({t}))" for t in terms
        )
        costs.append(
            expr(
                f"sum(pow(v - coalesce(c{cid}, 0), 2)) + abs({zero_entry_cost}) AS d{cid}"
            )
        )
    candidates = ", ".join(
        f"struct(d{cid} AS cost, {cid}L AS cid)" for cid in terms_by_cid
    )
    nearest = (
        entries.groupBy("i")
        .agg(*costs)
        .selectExpr("i", f"array_min(array({candidates})) AS best")
    )
    return nearest.select("i", "best.cid", "best.cost")


def _split_for_exact_sum(value_sql: str, total: float, count: int) -> list[str]:
    """Split `value_sql` into additive SQL terms, given `count` non-negative values summing to `total`.

    Every term but the last is a multiple of a unit large enough that summing the term over any
    subset of rows is exact in double precision.
    """
    terms, residual = [], value_sql
    while _MAX_SAFE_SUM < total < math.inf:
        unit = 2 * math.ulp(total)
        remainder = f"({value_sql} % {double_sql(unit)})"
        terms.append(f"({residual} - {remainder})")
        residual, total = remainder, unit * count
    return [*terms, residual]
