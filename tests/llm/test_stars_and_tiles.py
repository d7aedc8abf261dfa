"""Tests for connected components and tiled pairwise comparison of large groups."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from gridloom.llm.stars import spanning_edges, star_components
from gridloom.llm.tiles import compare_tiles, split_into_tiles
from tests.comparison import assert_rows
from tests.llm.corpus import find_connected_components


def test_star_components_handles_chain_hub_and_random_edges(table, shuffled):
    rng = random.Random(2)
    edges = [
        *pairwise(range(-20, 20)),
        *((5000, n) for n in range(100, 300)),
        (7, 7),
        (3, 2),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    expected = find_connected_components(
        {vertex for edge in edges for vertex in edge}, edges
    )
    result = star_components(table([*edges, (None, 1)], "one long, other long")).frame
    assert_rows(
        result, [(vertex, root) for vertex, root in expected.items() if vertex != root]
    )


@given(st.lists(st.tuples(st.integers(0, 15), st.integers(0, 15))))
def test_spanning_edges_preserve_connectivity(edges):
    forest = list(
        zip(*spanning_edges(-np.arange(16), *np.array(edges, int).reshape(-1, 2).T))
    )
    assert (
        find_connected_components(range(16), forest)
        == find_connected_components(range(16), edges)
        and len(forest) < 16
    )


def test_each_pair_with_an_unsettled_row_is_compared_in_exactly_one_bounded_tile(table):
    def list_pairs(tile, left, right):
        ids = tile["id"].to_pylist()
        pairs = {
            (min(ids[i], ids[j]), max(ids[i], ids[j]))
            for i in left
            for j in right
            if i != j
        }
        return {"pair": list(pairs), "rows": [len(tile)] * len(pairs)}

    rows = [(0, n, n >= 25) for n in range(120)]
    rows += [(1, 200, False), (1, 201, True), (2, 202, False)]
    rows += [(3, n, True) for n in range(300, 340)]
    members = table(rows, "group long, id long, settled boolean")
    tiled = split_into_tiles(members, len(rows), "id", 10)
    result = compare_tiles(tiled, list_pairs, "pair array<long>, rows long").collect()
    expected = [pair for pair in combinations(range(120), 2) if pair[0] < 25] + [
        (200, 201)
    ]
    assert Counter(tuple(row.pair) for row in result) == Counter(expected)
    assert max(row.rows for row in result) <= 32
