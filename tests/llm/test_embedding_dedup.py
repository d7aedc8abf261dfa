"""Tests for the pivot-permutation index against all-pairs cosine similarity."""

from __future__ import annotations

import math

import numpy as np

from gridloom.llm.embedding_dedup import PivotIndex, near_duplicate_vectors
from tests.comparison import assert_rows
from tests.llm.corpus import find_connected_components, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(matrix), dtype=bool
    )
    component_ids = find_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(degree), component_ids[n], component_ids[n] == n)
        for n, degree in enumerate(adjacency.sum(axis=1))
    ]


def test_high_recall_and_no_false_positives_near_threshold(table):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(1500, 64))
    matrix = np.vstack([base, 3 * (base + 0.33 * rng.normal(size=base.shape))])
    result = sorted(
        near_duplicate_vectors(
            table(enumerate(matrix.tolist()), VECTORS_SCHEMA)
        ).collect()
    )
    actual, expected = (
        np.array([row[1] for row in rows])
        for rows in (result, brute_force_dedup(matrix))
    )
    assert 500 < expected.sum() < 2500
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum()


def test_large_duplicate_clusters_are_fully_counted_across_tiles(table, shuffled):
    rng = np.random.default_rng(4)
    cluster = rng.normal(size=64) + 0.23 * rng.normal(size=(200, 64))
    matrix = rng.permutation(
        np.vstack([cluster, [cluster[0]] * 150, rng.normal(size=(250, 64))])
    )
    vectors = table(enumerate(matrix.tolist()), VECTORS_SCHEMA)
    assert_rows(
        near_duplicate_vectors(vectors, index=PivotIndex(block_rows=40)),
        brute_force_dedup(matrix),
    )


def test_invalid_vectors_have_no_matches(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        *[(22, [0.0, 1.0])] * 2,
        (23, [1.0, 0, 0]),
    ]
    vectors = table(
        [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])], VECTORS_SCHEMA
    )
    expected = [(n, 0, n, True) for n in (*range(12), 23, None)]
    expected += [(20, 1, 20, True), (21, 1, 20, False), *[(22, 1, 22, True)] * 2]
    assert_rows(near_duplicate_vectors(with_conflicting_columns(vectors)), expected)


def test_empty_input_returns_no_rows(table):
    assert near_duplicate_vectors(table([], VECTORS_SCHEMA)).collect() == []
