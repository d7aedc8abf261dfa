"""Test nearest-centroid and nearest-neighbor search against brute-force pairwise distances."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.operators.clustering import nearest, tiling
from gridloom.operators.clustering.candidates import CandidateIndex
from gridloom.operators.clustering.nearest import assign_nearest, filter_invalid_points
from gridloom.operators.clustering.neighbors import nearest_neighbors
from tests.brute_force import pairwise_distances
from tests.comparison import assert_rows

POINTS_SCHEMA = "point_id long, x double, y double"
CENTROIDS_SCHEMA = "cid long, x double, y double"
INVALID_POINTS = [
    (-1, None, 0.0),
    (-2, 0.0, math.nan),
    (-3, math.inf, 0.0),
    (-4, 0.0, -math.inf),
]

random = np.random.default_rng(7)
LATTICE = np.array([(x, y) for x in range(12) for y in range(12)], dtype=float)
ANGLES = np.linspace(0, 2 * np.pi, 90)
LAYOUTS = {
    "lattice with copies": random.permutation(np.vstack([LATTICE, LATTICE[:20]])),
    "blobs and strays": random.normal(size=(400, 2))
    * random.choice([0.01, 1, 900], (400, 1)),
    "ring": np.column_stack([np.cos(ANGLES), np.sin(ANGLES)]),
    "line": np.column_stack([np.zeros(150), np.arange(150.0)]),
    "far from the origin": 1e15 + LATTICE / 4,
    "tiny": LATTICE * 1e-170,
    "huge": (LATTICE - 5) * 1e160,
    "two regions": random.uniform(0, 100, (3000, 2))
    + random.choice([0, 1e5], (3000, 1)) * (1, 0),
    "nested clumps": random.normal(size=(3000, 2))
    + random.choice([0, 1e4, 1e9], (3000, 2)),
    "single": np.array([(3.0, 4.0)]),
}


def to_indexed_rows(positions):
    return [(index, x, y) for index, (x, y) in enumerate(positions.tolist())]


def make_query_points(centroids):
    """Return the centroids, midpoints of random pairs, increasingly distant points and Gaussian samples."""
    rng = np.random.default_rng(1)
    left, right = rng.choice(centroids, (2, 600))
    extrapolated = left + (left - right) * 10.0 ** rng.integers(-2, 20, (600, 1))
    return np.vstack(
        [centroids, (left + right) / 2, extrapolated, rng.normal(size=(100, 2))]
    )


def assert_nearest_centroids(table, positions, centroids):
    points_df = table(to_indexed_rows(positions) + INVALID_POINTS, POINTS_SCHEMA)
    assigned_df = assign_nearest(
        points_df, table(to_indexed_rows(centroids)[::-1], CENTROIDS_SCHEMA)
    )
    distances = pairwise_distances(positions, centroids)
    expected = zip(
        range(len(positions)), distances.argmin(1).tolist(), distances.min(1).tolist()
    )
    assert sorted(assigned_df.select("point_id", "cid", "distance").collect()) == list(
        expected
    )


def assert_nearest_neighbors(table, positions):
    actual = nearest_neighbors(
        table(to_indexed_rows(positions) + INVALID_POINTS, POINTS_SCHEMA)
    ).collect()
    expected = {
        point_id: sorted(
            (distance, neighbor_id)
            for neighbor_id, distance in enumerate(row)
            if neighbor_id != point_id
        )[:5]
        for point_id, row in enumerate(
            pairwise_distances(positions, positions).tolist()
        )
    }
    assert {
        point_id: list(map(tuple, neighbors)) for point_id, neighbors in actual
    } == expected
    assert len(actual) == len(positions)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_assignment_is_exact(table, layout):
    assert_nearest_centroids(table, make_query_points(LAYOUTS[layout]), LAYOUTS[layout])


@pytest.mark.parametrize("layout", ["two regions", "nested clumps"])
def test_candidate_lists_stay_short_for_clustered_centroids(table, monkeypatch, layout):
    monkeypatch.setattr(nearest, "nearest_candidate", lambda candidates, _: candidates)
    centroids = LAYOUTS[layout]
    points_df = table(to_indexed_rows(centroids + 0.01), POINTS_SCHEMA)
    candidates_df = assign_nearest(
        points_df, table(to_indexed_rows(centroids), CENTROIDS_SCHEMA)
    )
    assert candidates_df.selectExpr("percentile(size(cids), 0.98)").first()[0] <= 32


@pytest.mark.parametrize("allowed", [6000, 20_000, 100_000])
def test_candidate_index_respects_size_limit(allowed):
    assert (
        len(CandidateIndex(LAYOUTS["nested clumps"], np.zeros(3000), allowed).members)
        <= allowed
    )


coordinate_strategy = st.integers(-8, 8).map(float) | st.floats(
    allow_nan=False, allow_infinity=False
)
positions_strategy = st.lists(
    st.tuples(coordinate_strategy, coordinate_strategy), min_size=8, max_size=40
).map(np.array)


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(positions=positions_strategy, centres=positions_strategy)
def test_assignment_is_exact_for_any_finite_coordinates(table, positions, centres):
    assert_nearest_centroids(table, positions, centres)


@pytest.mark.usefixtures("huge_models", "either_plan")
def test_assignment_is_exact_without_broadcasting_centroids(table):
    centroids = LAYOUTS["lattice with copies"]
    assert_nearest_centroids(
        table,
        np.vstack([make_query_points(centroids), np.full((500, 2), 0.5)]),
        centroids,
    )


def test_filter_invalid_points_returns_null_and_non_finite_points(table):
    assert_rows(
        filter_invalid_points(table([(0, 1.0, 1.0), *INVALID_POINTS], POINTS_SCHEMA)),
        INVALID_POINTS,
    )


def test_assignment_requires_valid_centroid(table):
    with pytest.raises(ValueError, match="no usable centroid"):
        assign_nearest(
            table([(0, 1.0, 1.0)], POINTS_SCHEMA),
            table(INVALID_POINTS, CENTROIDS_SCHEMA),
        )


@pytest.mark.usefixtures("shuffled")
@pytest.mark.parametrize(
    "positions",
    [
        pytest.param(
            np.vstack([LAYOUTS["blobs and strays"], LATTICE]), id="blobs and strays"
        ),
        pytest.param(
            np.vstack([LAYOUTS["line"], [(0.0, -0.0), (-0.0, 0.0)] * 60]), id="pile"
        ),
        pytest.param(LATTICE[:3], id="fewer than five"),
        pytest.param(LATTICE[:0], id="none"),
    ],
)
def test_neighbors_are_exact(table, positions):
    assert_nearest_neighbors(table, positions)


@pytest.mark.usefixtures("shuffled")
def test_neighbors_are_exact_when_regions_are_subdivided(table, monkeypatch):
    monkeypatch.setattr(tiling, "_MAX_REGIONS", 3)
    layouts = ["blobs and strays", "lattice with copies", "line", "tiny"]
    assert_nearest_neighbors(table, np.vstack([LAYOUTS[name] for name in layouts]))


def test_tiles_stay_small_when_region_limit_is_exceeded(table, monkeypatch):
    monkeypatch.setattr(tiling, "_MAX_REGIONS", 3)
    monkeypatch.setattr(tiling, "_SITES_PER_TILE", 50)
    sites_df = table(
        to_indexed_rows(LAYOUTS["nested clumps"]), "site_id long, x double, y double"
    )
    tiled_df = tiling.Tiling(sites_df, 3000, 1).locate(sites_df, 3000)
    sizes = [size for _, size in tiled_df.groupBy("tile").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 150
