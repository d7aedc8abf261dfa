"""Tests that the side outputs written by queries are consistent with the query results."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from gridloom.queries import clustering, matrices
from gridloom.sources.graphs import read_adjacency
from gridloom.sources.matrices import read_matrix
from gridloom.sources.points import read_centroids
from gridloom.sources.tables import load_table
from tests.comparison import assert_rows


@pytest.fixture
def saved(monkeypatch, tmp_path):
    """Redirect query side outputs to a temporary directory and return its path."""
    for module in (clustering, matrices):
        monkeypatch.setattr(module, "scratch_folder", lambda *_: str(tmp_path))
    return tmp_path


def test_every_point_is_assigned_or_quarantined(spark, data_dir, saved):
    assigned_df = clustering.assign_nearest(spark, data_dir).select("point_id")
    quarantined_df = spark.read.parquet(f"{saved}/quarantine").select("point_id")
    all_point_ids = load_table(spark, data_dir, "points").select("point_id").collect()
    assert not quarantined_df.isEmpty()
    assert_rows(assigned_df.union(quarantined_df), all_point_ids)


def test_neighbor_graph_is_saved_in_adjacency_format(spark, data_dir, saved):
    expected = defaultdict(list)
    for point, _, neighbor, _ in sorted(
        clustering.point_neighbor_graph(spark, data_dir).collect()
    ):
        expected[point].append(neighbor)
    assert_rows(
        read_adjacency(spark, f"{saved}/graph").drop("line_order"), expected.items()
    )


def test_fitted_centroids_are_saved_in_centroid_format(spark, data_dir, saved):
    centroids = (
        clustering.kmeans_auto_start(spark, data_dir).select("cid", "x", "y").collect()
    )
    assert_rows(read_centroids(spark, f"{saved}/centroids"), centroids)


def test_chain_product_is_saved_in_matrix_format(spark, data_dir, saved):
    product = matrices.matrix_chain_product(spark, data_dir).collect()
    assert_rows(read_matrix(spark, f"{saved}/product"), product)


def test_saved_factor_tables_reproduce_predictions(spark, data_dir, saved):
    predictions = matrices.matrix_completion(spark, data_dir).collect()
    row_factors, col_factors = (
        {row[0]: row[1:] for row in spark.read.parquet(f"{saved}/{axis}").collect()}
        for axis in ("rows", "columns")
    )
    cells_with_factors = [
        cell for cell in predictions if cell.i in row_factors and cell.j in col_factors
    ]
    assert cells_with_factors
    for cell in cells_with_factors:
        (row_bias, *row_vector, mean), (col_bias, *col_vector) = (
            row_factors[cell.i],
            col_factors[cell.j],
        )
        reconstructed = mean + row_bias + col_bias + np.dot(row_vector, col_vector)
        assert cell.predicted == pytest.approx(reconstructed)
