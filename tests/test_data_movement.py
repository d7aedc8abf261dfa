"""Tests for the shuffles and intermediate writes of the more expensive operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from gridloom.jobs.refresh import LabelTable
from gridloom.operators.clustering.prototypes import classify
from gridloom.operators.graph import communities, components, structure
from gridloom.operators.matrix.cells import to_cells
from gridloom.operators.matrix.completion import factorize
from gridloom.operators.matrix.least_squares import fit_ridge_regression
from gridloom.plans.limits import MIN_HOT_KEY_ROWS
from gridloom.plans.scratch import store
from gridloom.sources.tables import MATRIX_SCHEMA, SCHEMAS
from tests import brute_force
from tests.comparison import assert_rows
from tests.settings import settings
from tests.test_matrices import A, to_coo_entries
from tests.test_upkeep import LABELS_SCHEMA, to_change_feed


@pytest.mark.usefixtures("no_broadcast")
def test_ridge_iterations_do_not_shuffle_per_row_sums(table, stored_plans):
    y, features = A[:, 0], A[:, 1:3]
    expected = np.linalg.solve(features.T @ features + np.eye(2), features.T @ y)
    result = fit_ridge_regression(
        table(to_coo_entries(A[:, :3]), MATRIX_SCHEMA), 0, tolerance=1e-12
    )
    assert_rows(result.drop("equations"), enumerate(expected, 1))
    assert "keys=[i#" not in "".join(stored_plans)


@pytest.mark.usefixtures("no_broadcast")
def test_label_refresh_does_not_rescan_edges_every_iteration(spark, table, tmp_path):
    chain = [(n, n + 1) for n in range(4)]
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    edges = table(chain, SCHEMAS["edges"]).mapInArrow(count_rows, SCHEMAS["edges"])
    label_table = LabelTable(spark, str(tmp_path))
    label_table.create(table(brute_force.find_nearest_seeds(chain, [0]), LABELS_SCHEMA))
    feed = table(
        to_change_feed([(0, 1), (3, 4)], [(0, 2), (3, 9)]), SCHEMAS["edge_changes"]
    )
    label_table.refresh(edges, feed)
    assert_rows(label_table.read(), [(0, 0, 0), (2, 0, 1), (3, 0, 2), (9, 0, 3)])
    assert rows_scanned.value <= 4 * len(chain)


@pytest.mark.usefixtures("no_broadcast")
def test_finds_deep_giant_component_without_reshuffling_edges(table, stored_plans):
    tree = [(n // 2, n) for n in range(2, 512)]
    result = components.strong_components(
        table(tree + [(n, 1) for _, n in tree], SCHEMAS["edges"])
    )
    assert_rows(result, [(n, 1, 511) for n in range(1, 512)])
    assert not re.search(r"hashpartitioning\([^)]*ahead", "".join(stored_plans))
    assert "new_up" not in "".join(stored_plans)


@pytest.mark.usefixtures("no_broadcast")
def test_balanced_partition_does_not_shuffle_label_counts(table, stored_plans):
    edges = table(
        [*combinations(range(5), 2), *combinations(range(5, 10), 2)], SCHEMAS["edges"]
    )
    labels = dict(communities.balanced_partition(edges, parts=2, rounds=2).collect())
    assert [labels[n] == labels[0] for n in range(10)] == [True] * 5 + [False] * 5
    assert not re.search(r"hashpartitioning\(id#\w+, label#", "".join(stored_plans))


@pytest.mark.usefixtures("no_broadcast")
def test_factorize_does_not_shuffle_normal_equations(table, stored_plans):
    factors = factorize(table(to_coo_entries(A), MATRIX_SCHEMA), sweeps=1)
    assert factors.rows.count() == factors.columns.count() == 25
    assert not re.search(r"Exchange .*\n.*partial_sum", "".join(stored_plans))


@pytest.mark.usefixtures("huge_models", "either_plan")
def test_classify_with_large_model_does_not_materialize_prototypes_per_point(
    table, stored_plans
):
    rows = [(n, n, 0, str(n)) for n in range(4)]
    prototypes = table(rows, "cid long, x double, y double, tag string")
    result = classify(
        table([(0.5, 1), (2.6, 1), (2.6, 1)], "x double, y double"), prototypes
    )
    assert_rows(result, [(0.5, 1.0, "0"), (2.6, 1.0, "3"), (2.6, 1.0, "3")])
    assert "xs#" not in "".join(stored_plans)


def test_compute_degrees_skips_map_side_aggregation_of_input_edges(table, stored_plans):
    store(
        structure.compute_degrees(
            store(table([(1, 2), (2, 1)], SCHEMAS["edges"])).frame
        )
    )
    assert "Aggregate" not in stored_plans[-1].rsplit("Exchange", 1)[1]


@pytest.mark.usefixtures("either_plan")
def test_compute_degrees_handles_heavily_duplicated_edge(table):
    edges = table(
        [(1, 2)] * 500 + [(2, 1), (2, 2), (2, 2), (2, 3), (4, None)], SCHEMAS["edges"]
    )
    expected = [(1, True, 1, 1, 1, False, 499), (2, True, 2, 1, 1, True, 1)]
    expected += [(3, False, 0, 1, 0, False, 0), (4, True, 0, 0, 0, False, 0)]
    assert_rows(structure.compute_degrees(edges), expected)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("fan", [3, 3000])
def test_two_hop_walks_are_shuffled_individually_only_near_hubs(
    table, stored_plans, fan
):
    edges = [(n, (n * n + step) % 40) for n in range(30) for step in (0, 1, 2)]
    edges += [(5, n) for n in range(fan)] + edges[:5]
    adjacency = brute_force.out_neighbors(edges)
    counts = Counter(
        (a, c) for a in adjacency for b in adjacency[a] for c in adjacency[b]
    )
    result = store(structure.count_two_hop_walks(table(edges, SCHEMAS["edges"]))).frame
    assert_rows(
        result, [(a, c, count, c in adjacency[a]) for (a, c), count in counts.items()]
    )
    assert bool(re.search(r"Exchange .*\n.*partial_count", stored_plans[-1])) == (
        fan > 3
    )


def compute_two_hop_rows(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src] |= {dst} - {None}
    counts = Counter(
        (a, c) for a in list(adjacency) for b in adjacency[a] for c in adjacency[b]
    )
    return [(a, c, count, c in adjacency[a]) for (a, c), count in counts.items()]


@pytest.mark.parametrize(("fan", "passes"), [(0, 4), (3000, 6)])
def test_two_hop_walks_count_join_keys_once(table, rows_read, fan, passes):
    edges = [(n, n + 1) for n in range(30_000)] + [(-1, n) for n in range(fan)]
    assert_rows(
        structure.count_two_hop_walks(table(edges, SCHEMAS["edges"])),
        compute_two_hop_rows(edges),
    )
    assert rows_read() // len(edges) == passes


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(1, None), (None, None)],
        [(1, 1), (1, 2), (1, 2), (2, 1), (2, None), (None, 1), (None, 2), (2, 2**40)],
        [(1, 2), (2, 3), (2, 3), (3, None), *((None, n) for n in range(3000))],
    ],
    ids=["empty", "no links", "nulls and repeats", "null hub"],
)
def test_two_hop_walks_handle_empty_input_nulls_and_duplicates(table, edges):
    assert_rows(
        structure.count_two_hop_walks(table(edges, SCHEMAS["edges"])),
        compute_two_hop_rows(edges),
    )


@pytest.mark.usefixtures("no_broadcast")
def test_two_hop_walks_split_hot_keys_detected_by_sampling(spark, table, stored_plans):
    edges = [(n, -1) for n in range(5000)] + [(-1, 0), (-1, 1)]
    edges += [(-2, n) for n in range(2000)] + [(n, -2) for n in range(10)]
    with settings(spark, {MIN_HOT_KEY_ROWS: "1000"}):
        result = store(
            structure.count_two_hop_walks(table(edges, SCHEMAS["edges"]))
        ).frame
    assert_rows(result, compute_two_hop_rows(edges))
    for join in ("ShuffledHashJoin", "SortMergeJoin"):
        assert re.search(rf"{join} \[via#\w+, _tile#", stored_plans[-1])


@pytest.mark.usefixtures("no_broadcast")
def test_majority_communities_prunes_losing_first_round_votes_before_shuffle(
    table, stored_plans
):
    edges = table([(1, 2), (2, 3), (3, 4), (7, None)], SCHEMAS["edges"])
    result = communities.majority_communities(edges, rounds=1)
    assert_rows(result, [(1, 1, 2), (2, 1, 2), (3, 2, 1), (4, 3, 1), (7, 7, 1)])
    assert re.search(r"label#\w+ <= ", "".join(stored_plans))
    assert not re.search(r"hashpartitioning\(id#\w+, label#", "".join(stored_plans))


@pytest.mark.usefixtures("no_broadcast")
def test_reach_estimate_does_not_shuffle_or_materialize_per_sketch_rows(
    table, stored_plans
):
    result = structure.reach_estimate(
        table([(n, n + 1) for n in range(9)], SCHEMAS["edges"])
    )
    assert_rows(result, [(n, min(5, 10 - n)) for n in range(10)])
    assert "hashpartitioning(id#" not in "".join(stored_plans)
    assert len(stored_plans) == 1
