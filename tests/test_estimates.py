"""The queries that SQL does not state, held to their error bounds against brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from gridloom.operators.clustering.nearest import filter_valid_points
from gridloom.operators.graph.structure import reach_estimate
from gridloom.queries import clustering, graphs, inputs, matrices
from gridloom.sources.tables import load_table
from tests import brute_force
from tests.comparison import assert_rows
from tests.odd_tables import make_planted_rows, write_tables

APPROXIMATE_QUERIES = (
    graphs.markov_clusters,
    graphs.spectral_partition,
    graphs.strong_components,
    graphs.balanced_partition,
    graphs.reach_estimate,
    graphs.graph_core_numbers,
    matrices.matrix_least_squares,
    clustering.kmeans_sampled,
    clustering.kmeans_auto_start,
    clustering.kmeans_bisecting,
    clustering.cluster_distance_quantiles,
    clustering.point_tag_classifier,
    matrices.product_size_estimate,
    matrices.matrix_truncated_svd,
    matrices.matrix_completion,
)


@pytest.fixture(scope="module", params=["given", "planted"])
def tables(request, spark, data_dir, tmp_path_factory):
    if request.param == "given":
        return data_dir
    return write_tables(tmp_path_factory.mktemp("planted"), make_planted_rows())


@pytest.fixture(scope="module")
def rows_of(spark, tables):
    """A query's rows by its name. They run several at a time: on tiny tables each mostly waits."""

    def run(query):
        return query(spark, tables).collect()

    with ThreadPoolExecutor(6) as pool:
        running = {
            query.__name__: pool.submit(run, query) for query in APPROXIMATE_QUERIES
        }
        yield lambda name: running[name].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def points(spark, tables):
    return sorted(filter_valid_points(load_table(spark, tables, "points")).collect())


@pytest.fixture(scope="module")
def positions(points):
    return np.array([(point.x, point.y) for point in points])


@pytest.fixture(scope="module")
def edges(spark, tables):
    return [tuple(edge) for edge in load_table(spark, tables, "edges").collect()]


@pytest.fixture(scope="module")
def cells(spark, tables):
    return inputs.load_matrix_cells(spark, tables).collect()


def compute_baseline_kmeans_cost(positions, k):
    start = np.array(list(dict.fromkeys(map(tuple, positions)))[:k])
    return brute_force.cost(positions, brute_force.run_lloyd(positions, start))


def validate_and_sum_costs(clusters, positions):
    """The total cost of `(cid, x, y, n, cost)` rows, whose sizes and costs must be exact."""
    measured = brute_force.pairwise_distances(
        positions, np.array([(row.x, row.y) for row in clusters])
    )
    nearest = measured.argmin(axis=1)
    squares = measured.min(axis=1) ** 2
    assert [row.n for row in clusters] == np.bincount(nearest).tolist()
    assert [row.cost for row in clusters] == pytest.approx(
        np.bincount(nearest, squares)
    )
    return squares.sum()


def test_sampled_fit_costs_little_more_than_the_full_one(
    spark, tables, rows_of, positions
):
    start = np.array(sorted(inputs.load_centroid_set(spark, tables).collect()))[:, 1:]
    fitted = sorted(rows_of("kmeans_sampled"))
    full_cost = brute_force.cost(positions, brute_force.run_lloyd(positions, start))
    assert validate_and_sum_costs(fitted, positions) <= 1.25 * full_cost


def test_learned_start_beats_an_arbitrary_one(rows_of, positions):
    learned = sorted(rows_of("kmeans_auto_start"))
    assert [row.cid for row in learned] == list(range(100))
    assert [(row.x, row.y) for row in learned] == sorted(
        {(row.x, row.y) for row in learned}
    )
    assert validate_and_sum_costs(learned, positions) <= compute_baseline_kmeans_cost(
        positions, 100
    )


def test_bisecting_gives_a_full_and_cheap_tree(rows_of, points, positions):
    placed = sorted(rows_of("kmeans_bisecting"))
    assert [row.point_id for row in placed] == [point.point_id for point in points]
    leaf_of = np.array([row.leaf for row in placed])
    leaves = set(leaf_of)
    assert len(leaves) == 25 and sum(0.5 ** len(leaf) for leaf in leaves) == 1
    assert not any(
        leaf[:length] in leaves for leaf in leaves for length in range(len(leaf))
    )
    members = [positions[leaf_of == leaf] for leaf in leaves]
    cost = sum(len(own) * own.var(axis=0).sum() for own in members)
    assert cost <= 1.5 * compute_baseline_kmeans_cost(positions, 25)


def test_quantiles_are_distances_of_nearly_the_right_rank(spark, tables, rows_of):
    by_cluster = defaultdict(list)
    for row in inputs.load_assigned_points(spark, tables).collect():
        by_cluster[row.cid].append(row.distance)
    report = rows_of("cluster_distance_quantiles")
    assert {row.cid: row.n for row in report} == {
        cid: len(own) for cid, own in by_cluster.items()
    }
    for cid, n, *quantiles in report:
        ranked = list(enumerate(sorted(by_cluster[cid]), 1))
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in [
                far for rank, far in ranked if abs(rank - q * n) <= 0.005 * n + 1
            ]


def test_classifier_beats_voting_by_coarse_squares(rows_of, points):
    votes, others = defaultdict(Counter), []
    for point in points:
        if point.tag is not None and point.batch_no < 10:
            votes[point.x // 10, point.y // 10][point.tag] += 1
        else:
            others.append(point)
    top = {square: max(sorted(tags), key=tags.get) for square, tags in votes.items()}
    by_squares = sum(
        point.tag == top.get((point.x // 10, point.y // 10), "") for point in others
    )

    classified = sorted(rows_of("point_tag_classifier"))
    assert [row[:2] for row in classified] == [
        (point.point_id, point.tag) for point in others
    ]
    assert all(row.predicted is not None for row in classified)
    assert sum(row.tag == row.predicted for row in classified) >= by_squares


def test_strong_components_are_exact(rows_of, edges):
    assert_rows(rows_of("strong_components"), brute_force.strong_components(edges))


def test_core_numbers_are_exact(rows_of, edges):
    assert_rows(rows_of("graph_core_numbers"), brute_force.compute_core_numbers(edges))


def test_reach_is_close_and_does_not_depend_on_partitioning(
    spark, tables, rows_of, edges
):
    neighbors = brute_force.out_neighbors(edges)
    exact = {
        vertex: len(brute_force.bfs_distances(vertex, neighbors, 4))
        for vertex in neighbors
    }
    reach = dict(rows_of("reach_estimate"))
    assert reach.keys() == exact.keys()
    assert (
        np.mean([abs(reach[v] - exact[v]) <= max(0.2 * exact[v], 1) for v in exact])
        >= 0.95
    )

    reordered = load_table(spark, tables, "edges").repartition(7, "dst")
    assert (
        dict(reach_estimate(reordered.sortWithinPartitions("dst")).collect()) == reach
    )


def test_balanced_partition_is_even_and_cuts_few_links(rows_of, edges):
    label = dict(rows_of("balanced_partition"))
    assert label.keys() == brute_force.out_neighbors(edges).keys()
    sizes = Counter(label.values())
    assert sizes.keys() == set(range(8)) and max(sizes.values()) == math.ceil(
        len(label) / 8
    )
    assert brute_force.cut_share(edges, label) <= 0.5


@pytest.mark.parametrize("query", ["spectral_partition", "markov_clusters"])
def test_clusters_keep_far_more_links_than_chance(rows_of, edges, query):
    label = {vertex: found for vertex, found, *_ in rows_of(query)}
    assert label.keys() == brute_force.out_neighbors(edges).keys()
    by_chance = sum(
        (size / len(label)) ** 2 for size in Counter(label.values()).values()
    )
    assert 1 - brute_force.cut_share(edges, label) > by_chance + 0.3


def test_product_sizes_are_close(spark, tables, rows_of, cells):
    m = [(i, j) for i, j, _ in cells]
    n = [
        (i, j)
        for i, j, _ in inputs.load_matrix_cells(spark, tables, "matrix_n").collect()
    ]
    transposed = [(j, i) for i, j in m]
    operands = {"mn": (m, n), "mtm": (transposed, m), "mmt": (m, transposed)}
    report = rows_of("product_size_estimate")
    assert sorted(row.product for row in report) == sorted(operands)
    for name, terms, size in report:
        left, right = map(brute_force.out_neighbors, operands[name])
        met = [[right.get(k, set()) for k in row] for row in left.values()]
        assert terms == sum(len(columns) for row in met for columns in row)
        assert size == pytest.approx(
            sum(len(set().union(*row)) for row in met), rel=0.1
        )


def test_singular_vectors_are_orthonormal_and_their_values_close(rows_of, cells):
    matrix, _, columns = brute_force.dense(cells)
    found = rows_of("matrix_truncated_svd")
    vectors, components, indices = brute_force.dense(row[:3] for row in found)
    sigmas = [
        sigma for _, sigma in sorted({(row.component, row.sigma) for row in found})
    ]
    assert (components, indices) == ([1, 2, 3, 4, 5], columns)
    assert vectors @ vectors.T == pytest.approx(np.eye(5), abs=1e-6)
    assert sigmas == pytest.approx(np.linalg.norm(matrix @ vectors.T, axis=0))
    assert sigmas == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:5], rel=0.02
    )


def test_ridge_weights_have_nearly_the_least_loss(rows_of, cells):
    matrix, _, columns = brute_force.dense(cells)
    stored = brute_force.dense((i, j, 1) for i, j, _ in cells)[0] > 0
    target = stored.sum(axis=0).argmax()
    y = matrix[stored[:, target], target]
    known = np.delete(matrix[stored[:, target]], target, 1)
    equations = stored[stored[:, target]].sum(axis=0)
    found = sorted(rows_of("matrix_least_squares"))
    expected = [
        (j, count) for j, count in zip(columns, equations) if j != columns[target]
    ]
    assert [row[:2] for row in found] == expected

    def loss(weights):
        return np.sum((known @ weights - y) ** 2) + np.dot(weights, weights)

    best = np.linalg.solve(known.T @ known + np.eye(len(found)), known.T @ y)
    assert loss([row.weight for row in found]) <= 1.001 * loss(best)


def test_completion_beats_the_mean_on_held_out_cells(rows_of, cells):
    predicted = rows_of("matrix_completion")
    assert_rows(
        [row[:3] for row in predicted], [c for c in cells if (c.i + c.j) % 10 == 0]
    )
    mean = np.mean([c.v for c in cells if (c.i + c.j) % 10])
    truth, guess = np.array([row[2:] for row in predicted]).T
    assert np.linalg.norm(truth - guess) <= 0.85 * np.linalg.norm(truth - mean)
