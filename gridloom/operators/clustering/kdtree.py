"""Vectorised k-d tree used by the nearest-neighbour join for tiling and for per-tile search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from gridloom.plans.models import register_module_by_value

register_module_by_value(__name__)


class KdTree:
    """A 2D median-split tree whose leaves hold one to two times `leaf_size` positions.

    Node `n` has the children `2n + 1` and `2n + 2`. Row `n` of `members` holds the indices of the
    positions in leaf `n`, padded with -1.
    """

    def __init__(self, positions: np.ndarray, leaf_size: int):
        self._depth = max(len(positions) // leaf_size, 1).bit_length() - 1
        self._inner = 2**self._depth - 1
        self._axis = np.zeros(self._inner, dtype=np.int64)
        self._pivot = np.zeros((self._inner, 2))
        self._low = np.full((2 * self._inner + 1, 2), -np.inf)
        self._high = np.full((2 * self._inner + 1, 2), np.inf)

        node_indices = {0: np.arange(len(positions))}
        for node in range(self._inner):
            indices = node_indices.pop(node)
            coords = positions[indices]
            axis = np.ptp(coords / 2, axis=0).argmax()
            indices = indices[np.lexsort((coords[:, 1 - axis], coords[:, axis]))]
            mid = len(indices) // 2
            left = 2 * node + 1
            right = 2 * node + 2
            node_indices[left], node_indices[right] = indices[:mid], indices[mid:]
            self._axis[node], self._pivot[node] = axis, positions[indices[mid]]
            self._low[left] = self._low[right] = self._low[node]
            self._high[left] = self._high[right] = self._high[node]
            self._high[left, axis] = self._low[right, axis] = self._pivot[node, axis]

        self.members = np.full(
            (len(node_indices), max(map(len, node_indices.values()))),
            -1,
            dtype=np.int32,
        )
        for leaf, indices in enumerate(node_indices.values()):
            self.members[leaf, : len(indices)] = indices

    def leaf_of(self, positions: np.ndarray) -> np.ndarray:
        """Return each position's leaf. Ties on the split axis are broken by the other axis."""
        rows = np.arange(len(positions))
        node = np.zeros(len(positions), dtype=np.int64)
        for _ in range(self._depth):
            axis = self._axis[node]
            coord = positions[rows, axis]
            split = self._pivot[node, axis]
            right_on_tie = positions[rows, 1 - axis] >= self._pivot[node, 1 - axis]
            node = 2 * node + 1 + ((coord > split) | ((coord == split) & right_on_tie))
        return node - self._inner

    def margins(self, positions: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return each position's distance to its leaf boundary, a lower bound for other leaves."""
        nodes = leaves + self._inner
        with np.errstate(over="ignore"):
            gaps = np.minimum(
                positions - self._low[nodes], self._high[nodes] - positions
            )
        return _lengths(np.column_stack([gaps.min(axis=1), np.zeros(len(gaps))]))

    def leaves_within(
        self, positions: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (position index, leaf) pairs for all leaves within `radius`, sorted by index."""
        row = np.arange(len(positions))
        node = np.zeros(len(positions), dtype=np.int64)
        for _ in range(self._depth):
            row = row.repeat(2)
            node = (2 * node[:, None] + (1, 2)).ravel()
            coords = positions[row]
            in_range = (
                _lengths(coords - coords.clip(self._low[node], self._high[node]))
                <= radius[row]
            )
            row, node = row[in_range], node[in_range]
        return row, node - self._inner


class NeighborResult(NamedTuple):
    """Neighbours sorted by query `row`, then `distance`, then `site`.

    `reach` is each query's distance to its k-th neighbour, or infinity if fewer were found.
    """

    row: np.ndarray
    distance: np.ndarray
    site: np.ndarray
    reach: np.ndarray


class SiteIndex:
    """Spatial index for finding the `count` nearest sites within one tile."""

    def __init__(
        self, ids: np.ndarray, positions: np.ndarray, count: int, leaf_size: int
    ):
        self._count = count
        self._tree = KdTree(positions, max(leaf_size, count))
        self._leaf_ids = np.append(ids, 0)[self._tree.members]
        self._leaf_positions = np.vstack([positions, (np.nan, np.nan)])[
            self._tree.members
        ]

    def nearest(self, queries: np.ndarray) -> NeighborResult:
        """Find each query's nearest sites, using its own leaf to bound the search radius."""
        kth = self._count - 1
        radius = np.full(len(queries), np.inf)
        if self._leaf_ids.shape[1] > kth:
            leaf_coords = self._leaf_positions[self._tree.leaf_of(queries)]
            radius = np.partition(_lengths(leaf_coords - queries[:, None]), kth)[:, kth]

        row, leaf = self._tree.leaves_within(queries, radius)
        distance = _lengths(self._leaf_positions[leaf] - queries[row, None])
        pair, slot = np.nonzero(distance <= radius[row, None])
        row = row[pair]
        distance = distance[pair, slot]
        site = self._leaf_ids[leaf[pair], slot]

        order = np.lexsort((site, distance, row))
        distance, site = distance[order], site[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        radius[row[rank == kth]] = distance[rank == kth]
        return NeighborResult(
            row[rank <= kth], distance[rank <= kth], site[rank <= kth], radius
        )


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Return Euclidean norms along the last axis, with the same rounding as the SQL distance."""
    with np.errstate(over="ignore"):
        return np.sqrt(
            vectors[..., 0] * vectors[..., 0] + vectors[..., 1] * vectors[..., 1]
        )
