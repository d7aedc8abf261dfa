"""Streaming jobs backfilled from tables. Each job is restarted between backfill batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.plans.scratch import scratch_folder
from gridloom.queries import inputs
from gridloom.sources.points import read_centroids
from gridloom.sources.tables import load_table
from gridloom.sources.text import InvalidLinePolicy
from gridloom.streaming.graphs import EdgeStateTracker, VertexLabelTracker
from gridloom.streaming.inbox import backfill
from gridloom.streaming.matrices import IncrementalMatrixProduct
from gridloom.streaming.points import (
    DailyClusterAggregator,
    DecayingKMeans,
    PointAssigner,
)

_AFTER_FIRST_WEEK_SQL = f"int(batch_no >= {inputs.BATCHES_PER_WEEK})"


def stream_assign_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point in a stream of text files to its nearest centroid."""
    work_dir = scratch_folder(spark, "stream")
    centroids_path = inputs.text_files(spark, data_dir, "centroid_lines")
    job = PointAssigner(
        read_centroids(
            spark, centroids_path, InvalidLinePolicy(f"{work_dir}/quarantine")
        ),
        work_dir,
    )
    lines = load_table(spark, data_dir, "point_lines").select("line")
    backfill(lines, "pmod(xxhash64(line), 2)", job.writer, as_text=True)
    return job.read()


def stream_cluster_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's daily size and drift by event time, including late-arriving points."""
    points, centroids = inputs.load_points_and_centroids(spark, data_dir)
    job = DailyClusterAggregator(centroids, scratch_folder(spark, "stream"))
    backfill(
        points.select("x", "y", "seen_at", "batch_no"),
        _AFTER_FIRST_WEEK_SQL,
        job.writer,
    )
    return job.read()


def stream_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update centroids with streaming k-means, exponentially decaying older batches."""
    points, centroids = inputs.load_points_and_centroids(spark, data_dir)
    job = DecayingKMeans(centroids, scratch_folder(spark, "stream"))
    backfill(points.select("x", "y", "batch_no"), _AFTER_FIRST_WEEK_SQL, job.writer)
    return job.read()


def stream_link_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each changed edge's latest state from a stream with late and duplicate events."""
    job = EdgeStateTracker(spark, scratch_folder(spark, "stream"))
    backfill(
        load_table(spark, data_dir, "edge_changes"), _AFTER_FIRST_WEEK_SQL, job.writer
    )
    return job.read()


def stream_vertex_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each reached vertex's nearest seed as edges arrive."""
    job = VertexLabelTracker(
        inputs.load_root_ids(spark, data_dir), scratch_folder(spark, "stream")
    )
    backfill(
        load_table(spark, data_dir, "edges"), "pmod(xxhash64(src, dst), 3)", job.writer
    )
    return job.read()


def stream_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute M * N incrementally as the entries of M arrive."""
    left, right = inputs.load_matrix_entries(spark, data_dir)
    job = IncrementalMatrixProduct(right, scratch_folder(spark, "stream"))
    backfill(left, "pmod(xxhash64(i, j, v), 2)", job.writer)
    return job.read()
