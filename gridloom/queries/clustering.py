"""Queries that fit and evaluate clustering models on the point and embedding tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators.clustering import (
    bisecting,
    density,
    kmeans,
    many_models,
    mixture,
    nearest,
    neighbors,
    prototypes,
    quality,
    sampling,
    vectors,
)
from gridloom.plans.scratch import scratch_folder, store
from gridloom.queries.inputs import load_assigned_points, load_points_and_centroids
from gridloom.sources.graphs import write_adjacency
from gridloom.sources.points import write_centroids
from gridloom.sources.tables import load_table, save_table


def assign_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid point with its nearest centroid and distance; quarantine invalid points."""
    points, centroids = load_points_and_centroids(spark, data_dir)
    assignments = nearest.assign_nearest(points, centroids)
    save_table(
        nearest.filter_invalid_points(points),
        f"{scratch_folder(spark, 'assign')}/quarantine",
    )
    return assignments.select("point_id", "x", "y", "cid", "distance")


def cluster_partial_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mergeable coordinate sums and point counts per source and cluster."""
    return kmeans.cluster_partial_sums(
        load_assigned_points(spark, data_dir), ["source_id"]
    )


def kmeans_converge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means from the 'k25' set to convergence; return the centroids and iteration count."""
    return kmeans.kmeans_converge(*load_points_and_centroids(spark, data_dir, "k25"))


def kmeans_step_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace cost, reassignments and centroid shift over five iterations to assess convergence."""
    return kmeans.kmeans_trace(*load_points_and_centroids(spark, data_dir))


def kmeans_compare_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the final cost of every initial centroid set except the 'fine' codebook."""
    initial_centroids = load_table(spark, data_dir, "centroids").filter(
        "set_name <> 'fine'"
    )
    return many_models.compare_initializations(
        load_table(spark, data_dir, "points"), initial_centroids
    )


def kmeans_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate k-means model for each source, initialized from the 'k4' set."""
    return many_models.kmeans_per_group(
        *load_points_and_centroids(spark, data_dir, "k4"), "source_id"
    )


def kmeans_large_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one iteration on the large 'fine' codebook and report quantization error per cluster."""
    assignments = load_assigned_points(spark, data_dir, "fine")
    return kmeans.cluster_means(
        assignments, n="count(*)", cost="sum(distance * distance)"
    )


def kmeans_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the 64-dimensional embeddings in five iterations, initialized from the first ten."""
    valid_vectors = vectors.usable_vectors(
        load_table(spark, data_dir, "embeddings"), "embedding", 64
    )
    initial_centroids = vectors.first_vectors(valid_vectors, 10, "vec_id")
    return vectors.kmeans_vectors(valid_vectors, initial_centroids).select(
        "vec_id", "cid", "distance"
    )


def kmeans_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit centroids on a sample for speed, then compute exact cluster sizes and costs."""
    return sampling.kmeans_sampled(*load_points_and_centroids(spark, data_dir))


def kmeans_auto_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 centroids with automatic initialization and save them as a centroid file."""
    centroids = sampling.kmeans_auto_start(load_table(spark, data_dir, "points"))
    write_centroids(
        centroids.coalesce(1), f"{scratch_folder(spark, 'start')}/centroids", ["cid"]
    )
    return centroids


def kmeans_bisecting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to one of 25 leaf clusters with bisecting k-means and save the tree."""
    assignments, tree = bisecting.bisecting_kmeans(
        load_table(spark, data_dir, "points")
    )
    save_table(tree.coalesce(1), f"{scratch_folder(spark, 'bisecting')}/tree")
    return assignments.select("point_id", "leaf")


def gaussian_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Gaussian mixture model initialized from the 'k25' set."""
    return mixture.gaussian_mixture(*load_points_and_centroids(spark, data_dir, "k25"))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, mean, variance and radius of every cluster, including empty ones."""
    return quality.cluster_profile(*load_points_and_centroids(spark, data_dir))


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of each cluster."""
    return quality.cluster_silhouette(load_assigned_points(spark, data_dir))


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points that are unusually far from their centroid after five iterations."""
    points, initial_centroids = load_points_and_centroids(spark, data_dir)
    outliers = quality.cluster_outliers(
        points, kmeans.kmeans_iterate(points, initial_centroids)
    )
    return outliers.select("point_id", "cid", "distance", "spread")


def cluster_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five points nearest to each centroid as representatives of its cluster."""
    return quality.cluster_representatives(load_assigned_points(spark, data_dir))


def cluster_tag_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's purity with respect to the known tags."""
    return quality.cluster_tag_purity(load_assigned_points(spark, data_dir))


def cluster_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail distance quantiles per cluster, for setting outlier thresholds."""
    return quality.cluster_distance_quantiles(load_assigned_points(spark, data_dir))


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its connected component of dense unit grid cells, if any."""
    return density.density_clusters(load_table(spark, data_dir, "points"))


def point_neighbor_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's five nearest neighbors and save adjacency files for the graph jobs."""
    knn_graph = store(
        neighbors.nearest_neighbors(load_table(spark, data_dir, "points"))
    ).frame
    adjacency = knn_graph.selectExpr("point_id AS id", "nearest.site_id AS neighbors")
    write_adjacency(adjacency, f"{scratch_folder(spark, 'neighbors')}/graph")
    return knn_graph.selectExpr("point_id", "posexplode(nearest)").selectExpr(
        "point_id", "pos + 1 AS place", "col.site_id AS neighbor_id", "col.distance"
    )


def point_tag_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train prototypes on tagged points in the first ten batches and predict tags for the rest."""
    points = load_table(spark, data_dir, "points")
    train_filter = "tag IS NOT NULL AND batch_no < 10"
    model = prototypes.learn_prototypes(points.filter(train_filter))
    saved_model = save_table(model, f"{scratch_folder(spark, 'classifier')}/prototypes")
    predictions = prototypes.classify(
        points.filter(f"NOT ({train_filter})"), saved_model
    )
    return predictions.select("point_id", "tag", "predicted")
