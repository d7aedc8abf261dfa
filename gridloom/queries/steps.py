"""Individual steps of the three main jobs, each run over a full table.

Use them to inspect a job's intermediate results and trace unexpected output to a specific step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions import numeric
from gridloom.jobs.kmeans import START_ORDER
from gridloom.operators.clustering import kmeans
from gridloom.operators.clustering.quality import cluster_profile
from gridloom.operators.graph import labels, seeds
from gridloom.operators.graph.edges import Graph
from gridloom.operators.graph.traversal import assign_nearest_seeds
from gridloom.operators.matrix import cells, product
from gridloom.plans.scratch import scratch_folder, store
from gridloom.queries import inputs
from gridloom.sources import graphs, matrices, points, text
from gridloom.sources.snapshots import SnapshotStore


def read_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the centroid and point files and return each centroid with its assigned point count."""
    centroids_df = points.read_centroids(
        spark, inputs.text_files(spark, data_dir, "centroid_lines")
    )
    points_df = points.read_points(
        spark, inputs.text_files(spark, data_dir, "point_lines")
    )
    return centroids_df.join(
        cluster_profile(points_df, centroids_df).select("cid", "n"), "cid"
    )


def euclidean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance each centroid moves in one k-means iteration."""
    new_centroids = kmeans.kmeans_step(
        *inputs.load_points_and_centroids(spark, data_dir)
    )
    return new_centroids.select(
        "cid", numeric.euclidean_distance("x", "y", *START_ORDER).alias("distance")
    )


def cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of the points in each non-empty cluster."""
    return kmeans.cluster_means(inputs.load_assigned_points(spark, data_dir))


def write_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cluster means as `x,y` lines and read them back."""
    output_path = _make_output_path(spark)
    points.write_centroids(cluster_means(spark, data_dir), output_path)
    return points.read_points(spark, output_path)


def ordered_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cluster means sorted by previous centroid and read them back with line numbers."""
    output_path = _make_output_path(spark)
    new_centroids = store(
        kmeans.kmeans_step(*inputs.load_points_and_centroids(spark, data_dir))
    )
    points.write_centroids(new_centroids.frame, output_path, order_by=START_ORDER)
    return points.read_centroids(spark, output_path).toDF("line_order", "x", "y")


def write_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cluster assignments as `(point_id,cid)` lines and read them back."""
    output_path = _make_output_path(spark)
    text.write_tuples(
        inputs.load_assigned_points(spark, data_dir).select("point_id", "cid"),
        output_path,
    )
    return text.read_tuples(spark, output_path, "point_id long, cid long")


def first_k_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select seed vertices from the first ten valid lines of the adjacency files."""
    lines = graphs.read_adjacency_lines(
        spark, inputs.text_files(spark, data_dir, "graph_lines")
    )
    return seeds.first_k_seeds(lines, order_by=text.LINE_ORDER)


def init_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial state of every declared vertex."""
    edges, seeds_df = inputs.load_edges_and_seeds(spark, data_dir)
    return labels.init_labels(edges.selectExpr("src AS id"), seeds_df)


def expand_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first round's candidate labels, one per outgoing edge of a seed."""
    return _run_first_round(spark, data_dir, _get_candidate_labels)


def label_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the initial vertex state with the first round's candidate labels."""
    return _run_first_round(
        spark,
        data_dir,
        lambda state, graph: labels.label_candidates(
            state, _get_candidate_labels(state, graph)
        ),
    )


def join_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vertex's initial state with its best candidate label from the first round."""
    return _run_first_round(
        spark,
        data_dir,
        lambda state, graph: labels.join_label_messages(
            state, _get_candidate_labels(state, graph)
        ),
    )


def bfs_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's label and depth after the first BFS round."""
    return _run_first_round(
        spark, data_dir, lambda state, graph: labels.bfs_round(state, graph, 1)
    )


def propagate_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's label after the first propagation round, without tracking depth."""
    return _run_first_round(spark, data_dir, labels.propagate_round)


def labeled_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices that have a label after the first round."""
    return labels.labeled_vertices(bfs_round(spark, data_dir))


def graph_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the state after the first round as a snapshot and reload it."""
    snapshots = SnapshotStore(spark, scratch_folder(spark, "state"), "round")
    snapshots.save(bfs_round(spark, data_dir), 1)
    return snapshots.load(snapshots.latest())


def partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partition sizes after propagating labels up to eight hops from the listed roots."""
    edges, seeds_df = inputs.load_edges_and_seeds(spark, data_dir)
    state = labels.with_unreached(
        assign_nearest_seeds(edges, seeds_df), edges.selectExpr("src AS id")
    )
    return labels.compute_partition_sizes(state)


def write_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the partition sizes as tab-separated lines and read them back."""
    output_path = _make_output_path(spark)
    graphs.write_partition_sizes(partition_sizes(spark, data_dir), output_path)
    return graphs.read_partition_sizes(spark, output_path)


def matrix_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the left and right matrix entries on their inner index."""
    return product.matrix_join(*inputs.load_matrix_entries(spark, data_dir))


def sum_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the partial products of the joined entries per output cell."""
    return cells.sum_cells(product.partial_products(matrix_join(spark, data_dir)))


def write_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cells of the left matrix as `i,j,v` lines and read them back."""
    output_path = _make_output_path(spark)
    matrices.write_matrix(inputs.load_matrix_cells(spark, data_dir), output_path)
    return matrices.read_matrix(spark, output_path)


def _make_output_path(spark: SparkSession) -> str:
    return f"{scratch_folder(spark, 'step')}/output"


def _get_candidate_labels(state: DataFrame, graph: Graph) -> DataFrame:
    return labels.expand_neighbors(labels.labeled_vertices(state), graph)


def _run_first_round(
    spark: SparkSession, data_dir: str, step_fn: Callable[[DataFrame, Graph], DataFrame]
) -> DataFrame:
    edges, _ = inputs.load_edges_and_seeds(spark, data_dir)
    with Graph(edges) as graph:
        return store(step_fn(store(init_labels(spark, data_dir)).frame, graph)).frame
