"""Tests for k-means and related clustering algorithms on small edge-case inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from gridloom.operators.clustering import kmeans, many_models, quality
from gridloom.operators.clustering.bisecting import bisecting_kmeans
from gridloom.operators.clustering.density import density_clusters
from gridloom.operators.clustering.mixture import gaussian_mixture
from gridloom.operators.clustering.nearest import assign_nearest
from gridloom.operators.clustering.prototypes import classify, learn_prototypes
from gridloom.operators.clustering.sparse_rows import kmeans_sparse_rows
from tests import brute_force
from tests.comparison import assert_rows

SLOW_CONVERGENCE_COORDS = [0, 1, 2, 3, 10, math.nan, None]


@pytest.fixture
def on_axis(table):
    """Return a factory for points on the x-axis, with zero-based IDs and optional tags."""

    def make_points(xs, tags=None):
        rows = [
            (point_id, x, 0.0, tags and tags[point_id]) for point_id, x in enumerate(xs)
        ]
        return table(rows, "point_id long, x double, y double, tag string")

    return make_points


@pytest.fixture
def start(on_axis):
    return lambda *xs: on_axis(xs).withColumnRenamed("point_id", "cid")


def test_merged_partial_sums_are_weighted_by_size(on_axis, start):
    assigned = assign_nearest(on_axis([0, 0, 0, 8], ["a", "a", "a", None]), start(0))
    merged = kmeans.merge_partial_sums(kmeans.cluster_partial_sums(assigned, ["tag"]))
    assert_rows(merged, [(0, 2.0, 0.0, 4)])


@pytest.mark.usefixtures("huge_models")
def test_kmeans_iterates_with_codebook_too_large_for_memory(on_axis, start):
    fitted = kmeans.kmeans_iterate(
        on_axis(SLOW_CONVERGENCE_COORDS), start(0, 1, 1, 99), steps=2
    )
    assert_rows(fitted, [(0, 1.0, 0.0), (1, 6.5, 0.0)])


@pytest.mark.parametrize(
    ("max_steps", "expected"),
    [
        (2, [(0, 1.0, 0.0, 3, 2, False), (1, 6.5, 0.0, 2, 2, False)]),
        (9, [(0, 1.5, 0.0, 4, 4, True), (1, 10.0, 0.0, 1, 4, True)]),
    ],
)
def test_convergence_is_reported(on_axis, start, max_steps, expected):
    fitted = kmeans.kmeans_converge(
        on_axis(SLOW_CONVERGENCE_COORDS), start(0, 1), max_steps=max_steps
    )
    assert_rows(fitted, expected)


def test_trace_counts_reassigned_points(on_axis, start):
    trace = kmeans.kmeans_trace(
        on_axis(SLOW_CONVERGENCE_COORDS), start(0, 1, 99), steps=2
    )
    assert_rows(trace, [(1, 2, 86.0, None, 3.0), (2, 2, 42.0, 2, 2.5)])


@pytest.mark.usefixtures("shuffled")
def test_groups_are_fitted_independently(on_axis, start):
    points = on_axis(
        SLOW_CONVERGENCE_COORDS * 9 + [7, 50], ["big"] * 63 + ["small", None]
    )
    models = many_models.kmeans_per_group(points, start(0, 1), "tag", steps=3)
    expected = [
        ("big", 0, 1.5, 0.0, 36),
        ("big", 1, 10.0, 0.0, 9),
        ("small", 1, 7.0, 0.0, 1),
    ]
    assert_rows(models, expected)


@pytest.mark.usefixtures("huge_models")
def test_initialization_cost_ties_are_broken_by_name(on_axis):
    initializations = on_axis([0, 9, 0, 9, 0, 2, 9, math.nan], [*"bbBBccc", "unusable"])
    report = many_models.compare_initializations(
        on_axis([0, 2]),
        initializations.withColumnRenamed("point_id", "cid"),
        by="tag",
        steps=1,
    )
    assert_rows(
        report,
        [("B", 2, 1, 2.0, True), ("b", 2, 1, 2.0, False), ("c", 3, 2, 0.0, True)],
    )


@pytest.mark.parametrize(
    ("centroids", "expected"),
    [((0, 10), [(0, 2, (0.96 + 0.9375) / 2), (1, 1, 0.0)]), ((0, 99), [(0, 3, 0.0)])],
)
def test_silhouette_is_zero_for_singleton_or_only_cluster(
    on_axis, start, centroids, expected
):
    assigned = assign_nearest(on_axis([0, 2, 10]), start(*centroids))
    assert_rows(quality.cluster_silhouette(assigned), expected)


def test_tags_are_compared_exactly(on_axis, start):
    points = on_axis([0, 0, 0, 5, 5, 9], ["a", "A", None, "", "", None])
    expected = [
        (0, 3, 2, "A", 0.5, 1.0),
        (1, 2, 2, "", 1.0, 0.0),
        (2, 1, 0, None, None, None),
    ]
    assert_rows(
        quality.cluster_tag_purity(assign_nearest(points, start(0, 5, 9))), expected
    )


def test_dense_cells_merge_only_when_adjacent(on_axis):
    xs = (
        [-1e-20] * 3
        + [0.5] * 3
        + [1.5] * 2
        + [2.0] * 3
        + [1e30] * 3
        + [2e30] * 3
        + [None]
    )
    clusters = (
        [(0, 6)] * 6 + [(None, None)] * 2 + [(8, 3)] * 3 + [(11, 3)] * 3 + [(14, 3)] * 3
    )
    assert_rows(
        density_clusters(on_axis(xs)),
        [(n, *cluster) for n, cluster in enumerate(clusters)],
    )


def test_mixture_assigns_outlier_and_drops_empty_component(on_axis, start):
    mixture = gaussian_mixture(on_axis([0, 2e4, None]), start(0, -1e3), rounds=1)
    assert_rows(mixture, [(0, 1.0, 1e4, 0.0, 1e8 + 0.01, 0.01, 0.0)])


def test_bisecting_splits_highest_cost_cluster_first(on_axis):
    assigned, tree = bisecting_kmeans(on_axis([0, 1, 100, 110, None]), leaves=3)
    assert_rows(
        assigned.select("point_id", "leaf"), [(0, "0"), (1, "0"), (2, "10"), (3, "11")]
    )
    nodes = [
        ("", 52.75, 4),
        ("0", 0.5, 2),
        ("1", 105.0, 2),
        ("10", 100.0, 1),
        ("11", 110.0, 1),
    ]
    assert_rows(tree.select("node", "x", "size"), nodes)


def test_bisecting_separates_adjacent_floats_but_not_identical_points(on_axis):
    assigned, _ = bisecting_kmeans(on_axis([0.1, 0.1, 0.1, math.nextafter(0.1, 1)]))
    assert_rows(assigned.select("leaf"), [("0",), ("0",), ("0",), ("1",)])


def test_prediction_is_null_without_training_points(on_axis):
    points = on_axis([1, None])
    assert_rows(classify(points, learn_prototypes(points)), [(0, 1.0, 0.0, None, None)])


@pytest.mark.usefixtures("shuffled")
def test_sparse_kmeans_matches_dense_reference(table):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(40, 12)) * (rng.random((40, 12)) < 0.3)
    matrix[:, 0] += 1
    cells = [(i, j << 40, v) for (i, j), v in np.ndenumerate(matrix) if v]
    distances = brute_force.pairwise_distances(
        matrix, brute_force.run_lloyd(matrix, matrix[:3], steps=2)
    )
    expected = zip(
        range(40), distances.argmin(1).tolist(), (distances.min(1) ** 2).tolist()
    )
    fitted = kmeans_sparse_rows(table(cells, "i long, j long, v double"), k=3, steps=2)
    assert_rows(fitted, expected)


@pytest.mark.parametrize("shared", [1e6, 1e9, 1e15])
def test_sparse_kmeans_is_numerically_stable_with_large_constant_column(table, shared):
    cells = [*((i, 0, shared) for i in range(4)), (0, 1, 1), (1, 1, 5), (2, 1, 6)]
    fitted = kmeans_sparse_rows(table(cells, "i long, j long, v double"), k=2, steps=1)
    assert_rows(fitted, [(0, 0, 0.25), (1, 1, 0.25), (2, 1, 0.25), (3, 0, 0.25)])


@pytest.mark.parametrize("far", [1e8, 1e12])
def test_mixture_isolates_diagonal_outlier_in_its_own_component(table, start, far):
    inliers = np.random.default_rng(8).normal(size=(99, 2))
    points = table([*inliers.tolist(), (far, far)], "x double, y double")
    mixture = gaussian_mixture(points, start(-1, 1))
    (var_x, cov_xy), (_, var_y) = (
        np.cov(inliers.T, bias=True) + 0.01 * np.eye(2)
    ).tolist()
    inlier_component = (0, 0.99, *inliers.mean(axis=0).tolist(), var_x, var_y, cov_xy)
    assert_rows(mixture, [inlier_component, (1, 0.01, far, far, 0.01, 0.01, 0.0)])


def test_prototypes_learn_tags_of_thousands_of_grid_cells(table):
    rng = np.random.default_rng(11)
    coords = rng.uniform(-300, 300, (52_000, 2))
    tags = rng.choice(list("abcdef"), (60, 60))
    coords[-500:] = coords[-500:] // 10 * 10
    rows = [
        (n, x, y, tags[int(x // 10), int(y // 10)])
        for n, (x, y) in enumerate(coords.tolist())
    ]
    points = table(rows, "point_id long, x double, y double, tag string")
    prototypes = learn_prototypes(points.filter("point_id < 50000"))
    assert (
        classify(points.filter("point_id >= 50000"), prototypes)
        .filter("tag <> predicted")
        .isEmpty()
    )


def test_profile_outliers_and_representatives_of_skewed_cluster(on_axis, start):
    points = on_axis([1, -1, 0, 0, 10, None])
    centroids = start(0, 99)
    profile = [(0, 5, 2.0, 0.0, 16.4, 0.0, 0.0, 10.0, 102.0), (1, 0, *[None] * 7)]
    assert_rows(quality.cluster_profile(points, centroids), profile)
    outliers = quality.cluster_outliers(points, centroids, factor=2)
    assert_rows(
        outliers.select("point_id", "distance", "spread"), [(4, 10.0, math.sqrt(20.4))]
    )
    representatives = quality.cluster_representatives(
        assign_nearest(points, centroids), 3
    )
    assert_rows(representatives.select("place", "point_id"), [(1, 2), (2, 3), (3, 0)])
