"""Queries that create persisted tables and incrementally update them from the feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.jobs.feeds import EdgeTable, MatrixTable
from gridloom.jobs.refresh import ClusterTotals, LabelTable, ProductTable
from gridloom.operators.graph.traversal import assign_nearest_seeds
from gridloom.plans.scratch import scratch_folder
from gridloom.queries import inputs
from gridloom.sources.tables import load_table


def merge_partial_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily sums and counts into the persisted totals and return the resulting centroids."""
    points, centroids = inputs.load_points_and_centroids(spark, data_dir)
    totals = ClusterTotals(spark, scratch_folder(spark, "totals"))
    for increment in _split_after_first_week(points):
        totals.record(increment, centroids)
        totals.merge()
    return totals.centroids()


def graph_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed of edge inserts and deletes into the edge table and return its rows."""
    table = EdgeTable(spark, scratch_folder(spark, "links"))
    table.create(load_table(spark, data_dir, "edges"))
    for increment in _split_after_first_week(
        load_table(spark, data_dir, "edge_changes")
    ):
        table.merge(increment)
    return table.read()


def partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the edge changes and return the vertices whose label or depth changed."""
    edges, seeds = inputs.load_edges_and_seeds(spark, data_dir)
    table = LabelTable(spark, scratch_folder(spark, "labels"))
    table.create(assign_nearest_seeds(edges, seeds))
    return table.refresh(edges, load_table(spark, data_dir, "edge_changes"))


def matrix_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed of cell updates and deletes into the persisted matrix M and return it."""
    table = MatrixTable(spark, scratch_folder(spark, "matrix"))
    table.create(load_table(spark, data_dir, "matrix_m"))
    for increment in _split_after_first_week(
        load_table(spark, data_dir, "matrix_updates")
    ):
        table.merge(increment)
    return table.read()


def matrix_product_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persisted product of M and N after recomputing the rows affected by updates."""
    table = ProductTable(spark, scratch_folder(spark, "product"))
    table.create(*inputs.load_matrix_entries(spark, data_dir))
    table.refresh(load_table(spark, data_dir, "matrix_updates"))
    return table.read()


def _split_after_first_week(feed: DataFrame) -> list[DataFrame]:
    in_first_week = f"batch_no < {inputs.BATCHES_PER_WEEK}"
    return [feed.filter(in_first_week), feed.filter(f"NOT {in_first_week}")]
