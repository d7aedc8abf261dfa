"""Brute-force reference implementations for results that have no reference SQL query."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np

Edge = tuple[int, int | None]


def pairwise_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from every point to every centroid."""
    with np.errstate(over="ignore"):
        return np.sqrt(((points[:, None] - centroids[None]) ** 2).sum(axis=2))


def run_lloyd(points: np.ndarray, centroids: np.ndarray, steps: int = 5) -> np.ndarray:
    """Return the centroids after `steps` k-means iterations, dropping empty clusters."""
    for _ in range(steps):
        labels = pairwise_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids


def cost(points: np.ndarray, centroids: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its nearest centroid."""
    return (pairwise_distances(points, centroids).min(axis=1) ** 2).sum()


def out_neighbors(edges: Iterable[Edge]) -> dict[int, set[int]]:
    """Map every source and destination vertex to its out-neighbors."""
    neighbors: dict[int, set[int]] = {}
    for src, dst in edges:
        neighbors.setdefault(src, set())
        if dst is not None:
            neighbors[src].add(dst)
            neighbors.setdefault(dst, set())
    return neighbors


def bfs_distances(
    source: int, neighbors: dict[int, set[int]], max_depth: float = np.inf
) -> dict[int, int]:
    """Return the hop count from `source` to every vertex within `max_depth` hops."""
    distances, queue = {source: 0}, [source]
    for vertex in queue:
        if distances[vertex] < max_depth:
            for neighbor in neighbors[vertex]:
                if neighbor not in distances:
                    distances[neighbor] = distances[vertex] + 1
                    queue.append(neighbor)
    return distances


def find_nearest_seeds(
    edges: list[Edge], seeds: Iterable[int], max_depth: float = 8
) -> list[tuple]:
    """Return `(id, label, depth)` for each reached vertex, running a separate BFS per seed."""
    neighbors = out_neighbors(edges)
    candidates = defaultdict(list)
    for seed in seeds:
        for vertex, depth in bfs_distances(seed, neighbors, max_depth).items():
            candidates[vertex].append((depth, seed))
    return [
        (vertex, min(pairs)[1], min(pairs)[0]) for vertex, pairs in candidates.items()
    ]


def strong_components(edges: list[Edge]) -> list[tuple]:
    """Return `(id, component, size)` for each vertex, grouping by mutual reachability."""
    neighbors = out_neighbors(edges)
    reachable = {vertex: bfs_distances(vertex, neighbors) for vertex in neighbors}
    components = {u: [v for v in reachable[u] if u in reachable[v]] for u in reachable}
    return [
        (vertex, min(members), len(members)) for vertex, members in components.items()
    ]


def build_adjacency_matrix(edges: list[Edge]) -> tuple[np.ndarray, list[int]]:
    """Return the symmetric 0-1 adjacency matrix and the sorted vertex ids of its rows."""
    ids = sorted(out_neighbors(edges))
    index = {vertex: n for n, vertex in enumerate(ids)}
    adjacency = np.zeros((len(ids), len(ids)))
    for src, dst in edges:
        if dst not in (None, src):
            adjacency[index[src], index[dst]] = adjacency[index[dst], index[src]] = 1
    return adjacency, ids


def compute_core_numbers(edges: list[Edge]) -> list[tuple]:
    """Return `(id, core, core_degree)` for each vertex, using iterative k-core peeling."""
    adjacency, ids = build_adjacency_matrix(edges)
    active = np.ones(len(ids), bool)
    core = np.zeros(len(ids), int)
    while active.any():
        while (low_degree := active & (adjacency @ active <= core)).any():
            active &= ~low_degree
        core += active
    degrees = (adjacency * (core >= core[:, None])).sum(axis=1).astype(int)
    return list(zip(ids, core.tolist(), degrees.tolist()))


def cut_share(edges: list[Edge], labels: dict[int, int]) -> float:
    """Return the edge-cut ratio: the fraction of adjacent vertex pairs whose labels differ."""
    pairs = {
        frozenset(edge) for edge in edges if edge[1] is not None and edge[0] != edge[1]
    }
    return sum(labels[a] != labels[b] for a, b in pairs) / len(pairs)


def dense(entries: Iterable[tuple]) -> tuple[np.ndarray, list[int], list[int]]:
    """Convert sparse `(i, j, v)` entries to a dense array, with its row and column ids."""
    i, j, v = zip(*entries)
    row_ids, row_positions = np.unique(i, return_inverse=True)
    column_ids, column_positions = np.unique(j, return_inverse=True)
    matrix = np.zeros((len(row_ids), len(column_ids)))
    matrix[row_positions, column_positions] = v
    return matrix, row_ids.tolist(), column_ids.tolist()
