"""Test matrix operators against NumPy and hand-computed results."""

from __future__ import annotations

import math

import numpy as np
import pytest
from gridloom.operators.matrix import cells, columns, completion, profile
from gridloom.operators.matrix.least_squares import (
    find_densest_column,
    fit_ridge_regression,
)
from gridloom.sources.tables import MATRIX_SCHEMA
from tests.comparison import assert_rows


def make_arrowhead_matrix(seed, size=25):
    """Build a sparse matrix with a dense first row and column, the worst case for multiplication."""
    rng = np.random.default_rng(seed)
    mask = rng.random((size, size)) < 0.1
    mask[0, :] = mask[:, 0] = True
    return mask * rng.choice([-2, -1, -0.25, 0.5, 1, 3], (size, size))


def to_coo_entries(values, mask=None):
    mask = values != 0 if mask is None else mask
    return [(i, j, float(v)) for (i, j), v in np.ndenumerate(values) if mask[i, j]]


A = make_arrowhead_matrix(1)
B = make_arrowhead_matrix(2)
PRODUCT_TERM_COUNTS = (A != 0).astype(int) @ (B != 0)


@pytest.fixture
def matrix(table):
    def build(rows):
        return table(
            to_coo_entries(rows) if isinstance(rows, np.ndarray) else rows,
            MATRIX_SCHEMA,
        )

    return build


def test_symmetrize_averages_matrix_and_transpose(matrix):
    entries_df = matrix([(0, 1, 3), (1, 0, -3), (2, 2, 1), (2, 2, 1), (0, 4, 1)])
    expected = [(0, 1, 0.0), (1, 0, 0.0), (2, 2, 2.0), (0, 4, 0.5), (4, 0, 0.5)]
    assert_rows(cells.symmetrize(entries_df), expected)
    assert_rows(
        cells.scale(cells.add(entries_df, cells.transpose(entries_df)), 0.5), expected
    )


@pytest.mark.usefixtures("shuffled")
def test_gram_matrix_handles_dense_row(matrix):
    overlap_counts = (A.T != 0).astype(int) @ (A != 0)
    expected = [
        (a, b, v, int(overlap_counts[a, b]))
        for a, b, v in to_coo_entries(A.T @ A, np.triu(overlap_counts))
    ]
    assert_rows(columns.compute_gram_matrix(matrix(A)), expected)


@pytest.mark.usefixtures("shuffled")
def test_similarity_ignores_rounding_noise_and_columns_without_positive_overlap(matrix):
    values = np.array([[1, 0.3, 0.1, -1, 0, 3], [3, 0.9, 0.3, -3, 0, -1]])
    similar_df = columns.find_similar_columns(
        matrix(to_coo_entries(values[:, :5], np.ones((2, 5)))), count=1
    )
    assert_rows(similar_df, [(0, 1, 1, 1.0), (1, 1, 0, 1.0), (2, 1, 0, 1.0)])
    assert_rows(columns.find_similar_columns(matrix(values[:, [0, 5]])), [])


def test_profile_handles_dirty_and_empty_matrices(matrix):
    dirty_df = matrix(
        [(1, 2, 1), (1, 2, -1), (1, 3, 2), (None, 1, 1), (1, 1, math.nan)]
    )
    expected = [
        ("M", 5, 2, 2, 1, 1, 2, 1, 3, 2, 1, 2.0, 2),
        ("N", 0, 0, 0, 0, 0, 0, None, None, None, None, 0.0, 0),
    ]
    assert_rows(profile.profile_matrices(dirty_df, matrix([])), expected)


def test_product_size_is_zero_without_matching_inner_indices(matrix):
    assert tuple(
        profile.estimate_product_size(matrix([(0, 1, 1)]), matrix([(2, 3, 1)])).first()
    ) == (0, 0)


@pytest.mark.usefixtures("shuffled")
def test_factors_predict_held_out_cells_of_low_rank_matrix(matrix):
    rng = np.random.default_rng(6)
    values = 1000 * (5 + rng.normal(size=(60, 2)) @ rng.normal(size=(2, 50)))
    train_mask = rng.random(values.shape) < 0.6
    factors = completion.factorize(matrix(to_coo_entries(values, train_mask)))
    test_df = matrix([*to_coo_entries(values, ~train_mask), (99, 99, 0)])
    *held_out_rows, cold_start_row = sorted(factors.predict(test_df).collect())
    assert (
        np.sqrt(np.mean([(row.v - row.predicted) ** 2 for row in held_out_rows]))
        < 0.25 * values.std()
    )
    assert cold_start_row.predicted == factors.mean


def test_ridge_regression_ignores_rows_without_target(matrix):
    entries_df = matrix([(0, 3, 6), (1, 3, 0), (0, 4, 2), (2, 4, 9), (2, 5, 1)])
    assert find_densest_column(entries_df) == 3
    assert_rows(fit_ridge_regression(entries_df, 3), [(4, 1, 12 / 5), (5, 0, 0.0)])
    assert_rows(fit_ridge_regression(matrix([]), find_densest_column(matrix([]))), [])
