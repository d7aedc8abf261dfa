"""The file jobs, readers and writers, run on the text that the line tables hold."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridloom.jobs import audit, kmeans, multiply, partitioning
from gridloom.plans.concurrency import run_concurrently
from gridloom.plans.scratch import scratch_folder
from gridloom.queries.inputs import text_files
from gridloom.sources import graphs, matrices, points
from gridloom.sources.archives import (
    read_partitioned_text,
    restore_text,
    restore_partitioned_text,
)
from gridloom.sources.tables import load_table, save_table
from gridloom.sources.text import LENIENT


def kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One k-means step from a points file and a centroids file to a file of new centroids."""
    return kmeans.run_step(
        spark, *_restore_point_files(spark, data_dir), _make_output_path(spark)
    )


def kmeans_step_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same step through mergeable sums and counts, with each cluster's size."""
    return kmeans.run_combined_step(
        spark, *_restore_point_files(spark, data_dir), _make_output_path(spark)
    )


def kmeans_iterate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five k-means steps from files, and the centroids that are left."""
    return kmeans.run_iterations(
        spark, *_restore_point_files(spark, data_dir), _make_output_path(spark)
    )


def kmeans_chained_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two single-step runs chained by their centroid files, then a restart that adds a third."""
    chain = partial(
        kmeans.run_chain,
        spark,
        *_restore_point_files(spark, data_dir),
        _make_output_path(spark),
    )
    chain(runs=2)
    return points.read_centroids(spark, chain(runs=3, resume=True)).toDF(
        "line_order", "x", "y"
    )


def graph_partition_bfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partition sizes around an adjacency file's first ten vertices, eight hops deep."""
    graph = text_files(spark, data_dir, "graph_lines")
    return partitioning.run_bfs(
        spark, graph, scratch_folder(spark, "state"), _make_output_path(spark)
    )


def graph_partition_propagate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of vertices per label after six rounds from the first ten vertices."""
    graph = text_files(spark, data_dir, "graph_lines")
    return partitioning.run_propagation(spark, graph, _make_output_path(spark))


def graph_snapshot_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final vertex state of a partitioning run that is stopped after round 3 and resumed."""
    graph = text_files(spark, data_dir, "graph_lines")
    run = partial(partitioning.run_bfs_rounds, spark, graph, _make_output_path(spark))
    run(max_depth=3)
    return run(resume=True)


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product of two matrix files, as read back from the file that it is written to."""
    return multiply.run_multiply(
        spark, *_restore_matrix_files(spark, data_dir), _make_output_path(spark)
    )


def input_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The good, blank and bad lines of every point, graph and matrix file."""
    lines = {
        kind: load_table(spark, data_dir, f"{kind}_lines") for kind in audit.PARSERS
    }
    return audit.audit_lines(lines, f"{scratch_folder(spark, 'audit')}/bad_lines")


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point files loaded into a typed table, with unreadable lines set aside."""
    files = text_files(spark, data_dir, "point_lines")
    output = _make_output_path(spark)
    return save_table(points.read_points(spark, files, LENIENT.beside(output)), output)


def read_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency files loaded into a vertex table that keeps neighbour order and line order."""
    files = text_files(spark, data_dir, "graph_lines")
    output = _make_output_path(spark)
    return save_table(
        graphs.read_adjacency(spark, files, LENIENT.beside(output)), output
    )


def read_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files of each matrix loaded into a typed table, with unreadable fields as nulls."""
    files = restore_partitioned_text(
        load_table(spark, data_dir, "matrix_lines"), "operand"
    )
    entries = matrices.parse_entries(read_partitioned_text(spark, files, "operand"))
    typed = entries.selectExpr("operand", "i", "j", "v", "operand AS matrix")
    return save_table(typed, _make_output_path(spark), "matrix").drop("matrix")


def write_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge table exported as adjacency files, and the lines as they were written."""
    output = _make_output_path(spark)
    graphs.write_adjacency(
        graphs.edges_to_adjacency(load_table(spark, data_dir, "edges")), output
    )
    first_field = "bigint(substring_index(value, ',', 1)) AS id"
    return spark.read.text(output).selectExpr(first_field, "value AS line")


def _make_output_path(spark: SparkSession) -> str:
    return f"{scratch_folder(spark, 'job')}/output"


def _restore_point_files(spark: SparkSession, data_dir: str) -> list[str]:
    tables = ("point_lines", "centroid_lines")
    return run_concurrently(
        spark, *[partial(text_files, spark, data_dir, table) for table in tables]
    )


def _restore_matrix_files(spark: SparkSession, data_dir: str) -> list[str]:
    lines = load_table(spark, data_dir, "matrix_lines")
    operands = [lines.filter(f"operand = '{operand}'") for operand in "MN"]
    return run_concurrently(
        spark, *[partial(restore_text, operand) for operand in operands]
    )
