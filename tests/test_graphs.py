"""Test graph operators on small edge-case graphs, mostly using the query plans for large graphs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from gridloom.jobs.partitioning import export_partitions
from gridloom.operators.graph import (
    communities,
    components,
    labels,
    partitions,
    seeds,
    structure,
    traversal,
    walks,
)
from gridloom.operators.graph.edges import Graph, source_vertices
from gridloom.plans.scratch import store
from tests import brute_force
from tests.comparison import assert_rows

STATE_SCHEMA = "id long, label long, depth int"
HUB_ID = 2**63 - 1
SEEDS = [0, 7, -(2**63)]


def make_edge_case_graph():
    """Build edges with a hub in a third of the rows, duplicates, self-loops, isolated vertices and extreme IDs."""
    rng = random.Random(5)
    edges = [(rng.randrange(40), rng.randrange(45)) for _ in range(55)]
    edges += [(n, HUB_ID) for n in range(10, 40)] + [(HUB_ID, n) for n in range(30, 50)]
    return (
        edges
        + edges[:9]
        + [(0, 1), (7, 1), (-(2**63), -1), (-1, 60), (70, None), (71, 71)]
    )


EDGES = make_edge_case_graph()
NEIGHBORS = brute_force.out_neighbors(EDGES)
UNDIRECTED_EDGES = EDGES + [(dst, src) for src, dst in EDGES if dst is not None]


@pytest.fixture
def graph(table):
    return lambda edges=EDGES: table(edges, "src long, dst long")


@pytest.fixture
def ids(table):
    return lambda values: table([(value,) for value in values], "id long")


def groups(labeled_df):
    vertices_by_label = {}
    for vertex, label, *_ in labeled_df.collect():
        vertices_by_label.setdefault(label, []).append(vertex)
    return sorted(map(sorted, vertices_by_label.values()))


def make_ring_of_cliques(count, size):
    cliques = [
        list(range(start, start + size)) for start in range(0, count * size, size)
    ]
    bridges = [(cliques[n - 1][-1], cliques[n][0]) for n in range(count)]
    return cliques, bridges + [
        pair for clique in cliques for pair in combinations(clique, 2)
    ]


def test_seed_selection_rejects_undeclared_vertices_and_minus_one(graph, ids):
    requested_df = ids([0, 0, -1, 60, 70, 999])
    accepted_df = seeds.select_listed_seeds(graph(), requested_df)
    assert_rows(accepted_df, [(0,), (70,)])
    assert_rows(
        seeds.rejected_seeds(requested_df, accepted_df).select("id"),
        [(-1,), (60,), (999,)],
    )


def test_hubs_are_ranked_by_distinct_neighbors_excluding_self_loops(graph):
    edges = [
        (-1, 1),
        (-1, 2),
        (-1, 3),
        (5, 5),
        (5, 1),
        (5, 1),
        (6, 1),
        (6, 2),
        (4, 1),
        (3, None),
    ]
    assert_rows(seeds.select_hub_seeds(graph(edges), 2), [(6,), (4,)])


@pytest.mark.usefixtures("shuffled")
@pytest.mark.parametrize("max_depth", [2, None])
def test_assigns_nearest_seed_and_breaks_ties_by_smallest_id(graph, ids, max_depth):
    result_df = traversal.assign_nearest_seeds(
        graph().repartition(3), ids(SEEDS), max_depth
    )
    assert_rows(
        result_df, brute_force.find_nearest_seeds(EDGES, SEEDS, max_depth or np.inf)
    )


@pytest.mark.usefixtures("shuffled")
def test_seed_distances_when_seeds_span_multiple_bitmasks(graph, ids):
    edges = [(n, (n * n + step) % 131) for n in range(131) for step in (1, 5)]
    neighbors = brute_force.out_neighbors(edges)
    expected = [
        (seed, vertex, depth)
        for seed in range(130)
        for vertex, depth in brute_force.bfs_distances(seed, neighbors, 3).items()
    ]
    assert_rows(
        traversal.compute_seed_distances(graph(edges), ids(range(130)), 3), expected
    )


def test_six_propagation_rounds_match_bfs_to_depth_six(graph, ids):
    edges = [*EDGES, *((n, n + 1) for n in range(100, 110))]
    state_df = labels.init_labels(source_vertices(graph(edges)), ids([*SEEDS, 100]))
    with Graph(graph(edges)) as prepared_graph:
        for _ in range(6):
            state_df = store(labels.propagate_round(state_df, prepared_graph)).frame
    reached = brute_force.find_nearest_seeds(edges, [*SEEDS, 100], 6)
    expected = {src: None for src, _ in edges} | {
        vertex: label for vertex, label, _ in reached
    }
    assert_rows(state_df, expected.items())


def test_label_messages_join_existing_vertices_or_add_new_ones(table):
    state_rows = [(1, 1, 0), (2, None, None)]
    message_rows = [(2, 7, 1), (2, 5, 1), (2, 5, 1), (3, 7, 1)]
    state_df = table(state_rows, STATE_SCHEMA)
    messages_df = table(message_rows, STATE_SCHEMA)
    expected_joined = [(1, 1, 0, None), (2, None, None, 5), (3, None, None, 7)]
    assert_rows(labels.join_label_messages(state_df, messages_df), expected_joined)
    expected_candidates = [(*row, "own") for row in state_rows] + [
        (*row, "offer") for row in message_rows
    ]
    assert_rows(labels.label_candidates(state_df, messages_df), expected_candidates)


def test_partition_growth_is_cumulative_by_depth(table):
    state_df = table(
        [(1, 1, 0), (2, 1, 1), (3, 1, 1), (4, 1, 2), (9, 9, 0)], STATE_SCHEMA
    )
    expected = [(1, 0, 1, 1), (1, 1, 2, 3), (1, 2, 1, 4), (9, 0, 1, 1)]
    assert_rows(partitions.compute_partition_growth(state_df), expected)


def test_exported_partition_contains_its_edges_and_endpoints(
    spark, graph, table, tmp_path
):
    edges_df = graph([(1, 3), (1, 3), (2, 3), (4, 1), (5, None)])
    state_df = table([(1, 1, 0), (2, 2, 0), (3, 1, 1)], STATE_SCHEMA)
    expected_vertices = [(1, 1, 1, 1), (1, 3, 1, 0), (2, 2, 2, 1), (2, 3, 1, 0)]
    expected_vertices += [(-1, 4, -1, 1), (-1, 1, 1, 0), (-1, 5, -1, 0)]
    assert_rows(
        export_partitions(edges_df, state_df, f"{tmp_path}/out"), expected_vertices
    )
    for label, edge in {1: (1, 3), 2: (2, 3), -1: (4, 1)}.items():
        assert_rows(spark.read.parquet(f"{tmp_path}/out/links/label={label}"), [edge])


def test_seed_path_stays_within_its_partition(graph, ids):
    edges_df = graph([(1, 9), (1, 8), (2, 3), (3, 5), (9, 5), (8, 5)])
    paths_df = traversal.find_seed_paths(edges_df, ids([1, 2]))
    assert_rows(paths_df.filter("id = 5"), [(5, 1, 2, 8, [1, 8, 5])])


@pytest.mark.usefixtures("shuffled")
def test_partition_reports(graph, table):
    edges_df = graph(
        [(1, 3), (1, 3), (2, 3), (3, 3), (4, 1), (4, 5), (6, None), (7, None)]
    )
    state_df = table([(1, 1, 0), (2, 2, 0), (3, 1, 1), (7, 7, 0)], STATE_SCHEMA)
    assert_rows(
        partitions.find_contested_vertices(edges_df, state_df), [(3, 1, 1, 2, [1, 2])]
    )

    labeled_df = partitions.label_edges(edges_df, state_df)
    assert_rows(
        partitions.build_quotient_graph(labeled_df),
        [(1, 1, 2), (2, 1, 1), (-1, 1, 1), (-1, -1, 1)],
    )
    expected_cut = [
        (1, 2, 2, 0, 2, 2, 0.0),
        (2, 1, 0, 1, 0, 1, 1.0),
        (7, 1, 0, 0, 0, 0, None),
        (-1, 3, 1, 1, 0, 1, 0.5),
    ]
    assert_rows(partitions.compute_edge_cut(labeled_df), expected_cut)


@pytest.mark.usefixtures("shuffled")
def test_connected_components(graph):
    assert_rows(
        components.connected_components(graph()),
        brute_force.strong_components(UNDIRECTED_EDGES),
    )


def test_long_ordered_chain_is_one_component(graph):
    result_df = components.connected_components(
        graph([(n, n + 1) for n in range(2000)])
    )
    assert_rows(result_df, [(n, 0, 2001) for n in range(2001)])


@pytest.mark.usefixtures("shuffled")
def test_strong_components(graph):
    assert_rows(
        components.strong_components(graph()), brute_force.strong_components(EDGES)
    )


def test_chained_cycles_are_separate_strong_components(graph):
    cycles = [
        (n + step, n + (step + 1) % 3) for n in range(0, 12, 3) for step in range(3)
    ]
    edges = [*cycles, (0, 3), (3, 6), (6, 9), (9, 20), (20, 21), (21, 20)]
    assert_rows(
        components.strong_components(graph(edges)), brute_force.strong_components(edges)
    )


def test_long_cycle_converges_in_far_fewer_rounds_than_edges(graph, monkeypatch):
    send_calls = []
    original_send = components.Graph.send
    monkeypatch.setattr(
        components.Graph,
        "send",
        lambda *args: send_calls.append(1) or original_send(*args),
    )
    result_df = components.strong_components(
        graph([(n, (n + 1) % 500) for n in range(500)])
    )
    assert_rows(result_df, [(n, 0, 500) for n in range(500)])
    assert len(send_calls) < 50


@pytest.mark.usefixtures("shuffled")
def test_triangle_counts_are_exact_including_hubs(graph):
    adjacency = {
        v: neighbors - {v}
        for v, neighbors in brute_force.out_neighbors(UNDIRECTED_EDGES).items()
    }
    expected = [
        (
            vertex,
            len(neighbors),
            sum(b in adjacency[a] for a, b in combinations(neighbors, 2)),
        )
        for vertex, neighbors in adjacency.items()
    ]
    assert_rows(structure.count_triangles(graph()).drop("coefficient"), expected)


@pytest.mark.usefixtures("shuffled")
def test_two_hop_walks_through_hub(graph):
    counts = Counter(
        (a, c) for a in NEIGHBORS for b in NEIGHBORS[a] for c in NEIGHBORS[b]
    )
    expected = [(a, c, count, c in NEIGHBORS[a]) for (a, c), count in counts.items()]
    assert_rows(structure.count_two_hop_walks(graph()), expected)


def reference_pagerank(personalization, rounds):
    """Compute PageRank, using the `personalization` distribution for restarts and dangling vertices."""
    scores = personalization
    for _ in range(rounds):
        next_scores = Counter()
        for vertex, score in scores.items():
            for neighbor in NEIGHBORS[vertex]:
                next_scores[neighbor] += 0.85 * score / len(NEIGHBORS[vertex])
        restart_mass = 1 - sum(next_scores.values())
        next_scores.update(
            {
                vertex: restart_mass * weight
                for vertex, weight in personalization.items()
            }
        )
        scores = next_scores
    return scores.items()


@pytest.mark.usefixtures("shuffled")
def test_pagerank(graph):
    uniform_weights = dict.fromkeys(NEIGHBORS, 1 / len(NEIGHBORS))
    assert_rows(
        walks.pagerank(graph(), rounds=3), reference_pagerank(uniform_weights, 3)
    )


@pytest.mark.usefixtures("shuffled")
def test_personalized_pagerank_includes_isolated_seed(graph, ids):
    expected = [
        (seed, *score)
        for seed in (0, 70, HUB_ID)
        for score in reference_pagerank({seed: 1.0}, 3)
    ]
    assert_rows(
        walks.personalized_pagerank(graph(), ids([0, 70, HUB_ID]), rounds=3), expected
    )


@pytest.mark.usefixtures("shuffled")
def test_majority_vote_updates_labels_synchronously(graph):
    adjacency = brute_force.out_neighbors(UNDIRECTED_EDGES)
    vertex_labels = {vertex: vertex for vertex in adjacency}
    for _ in range(2):
        votes = {
            v: Counter(vertex_labels[voter] for voter in adjacency[v] | {v})
            for v in adjacency
        }
        vertex_labels = {
            v: min((-n, label) for label, n in votes[v].items())[1] for v in adjacency
        }
    sizes = Counter(vertex_labels.values())
    expected = [
        (vertex, label, sizes[label]) for vertex, label in vertex_labels.items()
    ]
    assert_rows(communities.majority_communities(graph(), rounds=2), expected)


def test_balanced_partition_finds_planted_cliques(graph):
    cliques, edges = make_ring_of_cliques(4, 7)
    assert (
        groups(communities.balanced_partition(graph(edges), parts=4, rounds=3))
        == cliques
    )
