"""Clustering quality metrics. Most take `assigned`, the output of `assign_nearest`."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx

from gridloom.operators.clustering.kdtree import KdTree
from gridloom.operators.clustering.kmeans import cluster_means
from gridloom.operators.clustering.nearest import Codebook, filter_valid_points
from gridloom.plans.batches import columns_as_matrix
from gridloom.plans.joins import lookup_join
from gridloom.plans.model_blocks import ModelBlocks
from gridloom.plans.models import register_module_by_value
from gridloom.plans.ranking import top_n_per_group

register_module_by_value(__name__)

_MEANS_PER_LEAF = 8
_POINTS_PER_SEARCH = 2048


def cluster_profile(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each cluster's size, mean, covariance, radius and cost; `n` is 0 if it is empty."""
    codebook = Codebook(centroids.select("cid", "x", "y"))
    assigned = codebook.assign(filter_valid_points(points))
    stats = assigned.groupBy("cid").agg(
        expr("count(*) AS n"),
        expr("avg(x) AS mean_x"),
        expr("avg(y) AS mean_y"),
        expr("var_pop(x) AS var_x"),
        expr("var_pop(y) AS var_y"),
        expr("covar_pop(x, y) AS cov_xy"),
        expr("max(distance) AS radius"),
        expr("sum(distance * distance) AS cost"),
    )
    return codebook.frame.select("cid").join(stats, "cid", "left").fillna(0, ["n"])


def cluster_silhouette(assigned: DataFrame) -> DataFrame:
    """Return each cluster's exact mean silhouette under squared distance as `(cid, n, silhouette)`.

    A point's mean squared distance to a cluster's points equals its squared distance to their mean
    plus their variance, so this needs only two passes and no pairwise distances.
    """
    model = ModelBlocks(
        cluster_means(assigned, variance="var_pop(x) + var_pop(y)", n="count(*)")
    )
    points = assigned.selectExpr("cid", "x", "y", "1L AS n")
    schema = "cid long, x double, y double, n long, within double, beside double"
    if model.is_whole:
        distances = model.meet(points, _mean_squared_distances, schema)
    else:
        distinct = points.groupBy("cid", "x", "y").agg(expr("count(*) AS n"))
        partials = model.meet(distinct, _mean_squared_distances, schema).groupBy(
            distinct.columns
        )
        distances = partials.agg(
            expr("min(within) AS within"), expr("min(beside) AS beside")
        )
    score = "coalesce(try_divide(beside - within, greatest(within, beside)), 0)"
    return distances.groupBy("cid").agg(
        F.sum("n").alias("n"), expr(f"sum(n * {score}) / sum(n) AS silhouette")
    )


def _mean_squared_distances(
    batches: Iterator[pa.RecordBatch], clusters: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Add the mean squared intra-cluster (`within`) and nearest-cluster (`beside`) distances.

    Either is null if `clusters` has no points to compare against. The means in the point's own k-d
    tree leaf bound the search radius, since the variance term can only increase a distance.
    """
    cids = clusters["cid"].to_numpy()
    sizes = clusters["n"].to_numpy()
    means = columns_as_matrix(clusters.select(["x", "y"]))
    variances = clusters["variance"].to_numpy()
    tree = KdTree(means, _MEANS_PER_LEAF)

    def find_min_inter_dist(
        coords: np.ndarray, own_cids: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        members = tree.members[leaves]
        sq_dists = ((means[members] - coords[:, None]) ** 2).sum(axis=2) + variances[
            members
        ]
        is_other = (members >= 0) & (cids[members] != own_cids[:, None])
        return np.where(is_other, sq_dists, np.inf).min(axis=1)

    for batch in batches:
        for start in range(0, len(batch), _POINTS_PER_SEARCH):
            points = batch[start : start + _POINTS_PER_SEARCH]
            own_cids, coords = points["cid"].to_numpy(), columns_as_matrix(
                points.select(["x", "y"])
            )
            inter_dist = find_min_inter_dist(coords, own_cids, tree.leaf_of(coords))
            row, leaves = tree.leaves_within(coords, np.sqrt(inter_dist))
            np.minimum.at(
                inter_dist, row, find_min_inter_dist(coords[row], own_cids[row], leaves)
            )

            own_idx = np.minimum(np.searchsorted(cids, own_cids), len(cids) - 1)
            mean_sq_dist = ((means[own_idx] - coords) ** 2).sum(axis=1) + variances[
                own_idx
            ]
            intra_dist = (
                mean_sq_dist * sizes[own_idx] / np.maximum(sizes[own_idx] - 1, 1)
            )
            null_mask = (cids[own_idx] != own_cids) | (sizes[own_idx] == 1)
            points = points.append_column(
                "within", pa.array(intra_dist, mask=null_mask)
            )
            yield points.append_column(
                "beside", pa.array(inter_dist, mask=np.isinf(inter_dist))
            )


def cluster_outliers(
    points: DataFrame, centroids: DataFrame, factor: float = 3
) -> DataFrame:
    """Return the points farther from their centroid than `factor` times the cluster's `spread`.

    `spread` is the root mean square distance to the centroid, including the outliers.
    """
    codebook = Codebook(centroids.select("cid", "x", "y"))
    assigned = codebook.assign(filter_valid_points(points))
    spreads = assigned.groupBy("cid").agg(
        expr("sqrt(avg(distance * distance)) AS spread")
    )
    with_spread = lookup_join(assigned, spreads, "cid", rows=len(codebook))
    return with_spread.filter(f"distance > {factor} * spread")


def cluster_representatives(assigned: DataFrame, count: int = 5) -> DataFrame:
    """Return the `count` points nearest to each centroid, breaking ties by lowest `point_id`."""
    members = assigned.select("cid", "point_id", "x", "y", "distance")
    nearest = top_n_per_group(members, ["cid"], "distance, point_id", count)
    return nearest.select("cid", "place", "point_id", "x", "y", "distance")


def cluster_tag_purity(assigned: DataFrame) -> DataFrame:
    """Summarise each cluster's non-null tags as `(cid, n, tagged, top_tag, purity, entropy)`."""
    tag_counts = assigned.groupBy("cid", "tag").agg(
        expr("count(*) AS points"), expr("count(tag) AS votes")
    )
    clusters = tag_counts.groupBy("cid").agg(
        expr("sum(points) AS n"),
        expr("sum(votes) AS tagged"),
        expr("min(struct(-votes, tag)).tag AS top_tag"),
        expr("try_divide(max(votes), sum(votes)) AS purity"),
        expr(
            "log2(sum(votes)) - try_divide(sum(votes * log2(votes)), sum(votes)) AS entropy"
        ),
    )
    return clusters.withColumn("entropy", expr("if(purity = 1, 0D, entropy)"))


def cluster_distance_quantiles(
    assigned: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate distance quantiles `(cid, n, p50, ...)` to `rank_error` using mergeable sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = assigned.groupBy("cid").agg(
        expr("count(*) AS n"),
        percentile_approx("distance", fractions, round(1 / rank_error)).alias(
            "quantiles"
        ),
    )
    exprs = [
        f"quantiles[{index}] AS p{percentile}"
        for index, percentile in enumerate(percentiles)
    ]
    return quantiles.selectExpr("cid", "n", *exprs)
