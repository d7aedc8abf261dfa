"""K-means jobs that read point and centroid files and write the updated centroids.

Invalid lines are written to `<output>-quarantine` unless `screening` specifies otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom import folders
from gridloom.operators.clustering import kmeans
from gridloom.operators.clustering.nearest import Codebook
from gridloom.plans.concurrency import run_concurrently
from gridloom.plans.scratch import outside_scope, scratch_scope
from gridloom.sources.points import read_centroids, read_points, write_centroids
from gridloom.sources.snapshots import SnapshotStore, checksum
from gridloom.sources.text import LENIENT, InvalidLinePolicy, write_tuples

# Output files sort the updated centroids by their coordinates before the step.
START_ORDER = ("centroid_x", "centroid_y")


def run_step(
    spark: SparkSession,
    points: str,
    centroids: str,
    output: str,
    screening: InvalidLinePolicy = LENIENT,
) -> DataFrame:
    """Run one k-means step and write the new centroids as x,y lines.

    Returns `(cid, x, y)`.
    """
    folders.require_path_absent(spark, output)
    with scratch_scope(spark):
        inputs = _read_inputs(spark, points, centroids, screening.beside(output))
        return _write_step(kmeans.kmeans_step(*inputs), output)


def run_combined_step(
    spark: SparkSession,
    points: str,
    centroids: str,
    output: str,
    screening: InvalidLinePolicy = LENIENT,
) -> DataFrame:
    """Run one k-means step using partial aggregation and write the new centroids as x,y lines.

    Returns `(cid, x, y, n)`.
    """
    folders.require_path_absent(spark, output)
    with scratch_scope(spark):
        inputs = _read_inputs(spark, points, centroids, screening.beside(output))
        return _write_step(kmeans.kmeans_step_combined(*inputs), output)


def run_iterations(
    spark: SparkSession,
    points: str,
    centroids: str,
    output: str,
    screening: InvalidLinePolicy = LENIENT,
    steps: int = kmeans.STEPS,
) -> DataFrame:
    """Run a fixed number of k-means steps and write the final centroids as (x,y) lines.

    Returns `(cid, x, y)`.
    """
    folders.require_path_absent(spark, output)
    with scratch_scope(spark):
        inputs = _read_inputs(spark, points, centroids, screening.beside(output))
        centroids_df = _kept(kmeans.kmeans_iterate(*inputs, steps)).frame
    write_tuples(centroids_df.select("x", "y"), output)
    return centroids_df


def run_chain(
    spark: SparkSession,
    points: str,
    centroids: str,
    output: str,
    screening: InvalidLinePolicy = LENIENT,
    runs: int = 3,
    resume: bool = False,
) -> str:
    """Run a chain of k-means steps, each reading the centroid file written by the previous one.

    Writes to `<output>/run-00001` onwards and returns the last directory. With `resume`, runs
    completed by an earlier call are skipped; the inputs must be the same.
    """
    if not resume:
        folders.require_path_absent(spark, output)
    snapshots = SnapshotStore(spark, output, "run")
    screening = screening.beside(output)
    with scratch_scope(spark):
        points_df, initial_df = _read_inputs(spark, points, centroids, screening)
        snapshots.claim(checksum(points_df), checksum(initial_df))
        for run in range((snapshots.latest() or 0) + 1, runs + 1):
            centroids_df = (
                read_centroids(spark, snapshots.path(run - 1), screening)
                if run > 1
                else initial_df
            )
            _write_step(
                kmeans.kmeans_step(points_df, centroids_df), snapshots.new_path(run)
            )
    return snapshots.path(runs) or centroids


def _read_inputs(
    spark: SparkSession, points: str, centroids: str, screening: InvalidLinePolicy
) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda: read_points(spark, points, screening),
        lambda: read_centroids(spark, centroids, screening),
    )


def _write_step(centroids_df: DataFrame, output: str) -> DataFrame:
    codebook = _kept(centroids_df)
    write_centroids(codebook.for_writing, output, START_ORDER)
    return codebook.frame.drop(*START_ORDER)


def _kept(centroids: DataFrame) -> Codebook:
    """Materialize the centroids outside the job's scratch scope so they survive its cleanup."""
    with outside_scope():
        return Codebook(centroids)
