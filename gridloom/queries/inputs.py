"""Input loaders shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators.clustering.nearest import assign_nearest
from gridloom.operators.graph.seeds import select_listed_seeds
from gridloom.operators.matrix.cells import to_cells
from gridloom.sources.archives import restore_text
from gridloom.sources.tables import load_table

# Feed batches are numbered by day. Incremental queries process one week of batches at a time.
BATCHES_PER_WEEK = 7


def load_centroid_set(
    spark: SparkSession, data_dir: str, set_name: str = "main"
) -> DataFrame:
    """Load a named set of initial centroids as `(cid, x, y)`."""
    centroids = load_table(spark, data_dir, "centroids")
    return centroids.filter(centroids.set_name == set_name).select("cid", "x", "y")


def load_points_and_centroids(
    spark: SparkSession, data_dir: str, set_name: str = "main"
) -> tuple[DataFrame, DataFrame]:
    """Load all points and a named set of initial centroids."""
    return load_table(spark, data_dir, "points"), load_centroid_set(
        spark, data_dir, set_name
    )


def load_assigned_points(
    spark: SparkSession, data_dir: str, set_name: str = "main"
) -> DataFrame:
    """Load the valid points and assign each to its nearest centroid in the named set."""
    return assign_nearest(*load_points_and_centroids(spark, data_dir, set_name))


def load_root_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `id` of each candidate seed in the roots table."""
    return load_table(spark, data_dir, "roots").toDF("id")


def load_edges_and_seeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the edge table and the listed roots that are valid seeds for it."""
    edges = load_table(spark, data_dir, "edges")
    return edges, select_listed_seeds(edges, load_root_ids(spark, data_dir))


def load_matrix_entries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the raw entries of the left matrix M and the right matrix N."""
    return load_table(spark, data_dir, "matrix_m"), load_table(
        spark, data_dir, "matrix_n"
    )


def load_matrix_cells(
    spark: SparkSession, data_dir: str, table: str = "matrix_m"
) -> DataFrame:
    """Load a matrix, dropping invalid entries and aggregating to one row per cell."""
    return to_cells(load_table(spark, data_dir, table))


def text_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Restore a table of lines to text files, preserving centroid and adjacency line order."""
    keep_order = table in ("centroid_lines", "graph_lines")
    return restore_text(load_table(spark, data_dir, table), keep_order)
