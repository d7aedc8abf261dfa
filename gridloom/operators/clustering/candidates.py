"""A grid index mapping each cell to the few centroids that can be nearest to a point in it.

It turns nearest-centroid search into an equi-join on the cell, so each point is compared with only
a few candidates regardless of the number of centroids. A centroid is pruned from a cell only if
another is nearer throughout the cell, so the search stays exact, including ties.

Three quarters of the cells on each axis divide the centroids' range evenly; the rest widen outwards
to `_GRID_BOUND` times that range. Out-of-bounds points map to one extra cell that lists every
centroid. A cell containing a dense group of centroids is refined by a subgrid fitted to that group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_GRID_BOUND = 1e4
_OUT_OF_BOUNDS_CELL = -1
_ROUNDING_MARGIN = 1e-12

# Maps a maximum cell count to the candidate list length above which the grid is subdivided.
_LIST_LENGTH_LIMITS = {2**10: 4, 2**12: 8, 2**14: 16, 2**16: 32}
_LONG_LIST_THRESHOLD = 32
_DENSE_GROUP_SIZE = 8
_MAX_REFINEMENTS = 6
_ENTRIES_PER_REFINED_CENTROID = 96
# Cell ids of the n-th grid start at n times this stride.
_GRID_STRIDE = 2**32


def cell_sql(frame: Sequence[str]) -> str:
    """Build SQL for the cell id of columns `x` and `y`, given a grid's `frame` as expressions."""
    centre_x, centre_y, radius_x, radius_y, resolution = frame
    scaled = f"((x - {centre_x}) / {radius_x})", f"((y - {centre_y}) / {radius_y})"
    in_bounds = " AND ".join(f"abs({t}) < {_GRID_BOUND}D" for t in scaled)
    column, row = (
        f"floor(({t} / greatest(1D, 0.75D * abs({t}) + 0.25D) * 0.375D + 0.5D) * {resolution})"
        for t in scaled
    )
    # A non-nullable join key avoids a second evaluation in an inferred IS NOT NULL filter.
    return f"coalesce(if({in_bounds}, {column} * bigint({resolution}) + {row}, NULL), {_OUT_OF_BOUNDS_CELL})"


class CandidateIndex:
    """Candidate lists for the centroids at `positions`, partitioned by the sorted ids in `groups`.

    A point's cell is first computed in the root grid's `frame`. Each refinement level in `zooms`
    has rows of `(a centroid of the group, cell, cell id offset, *frame)`, and a point in such a
    cell is remapped to that offset plus its cell in that frame. List `n` belongs to `cells[n]` and
    holds the centroids `members[offsets[n]:offsets[n + 1]]` in input order. Few lists are longer
    than `usual_length`.

    Subdivision stops before the lists exceed `max_entries` entries in total.
    """

    def __init__(self, positions: np.ndarray, groups: np.ndarray, max_entries: int):
        all_idx = np.arange(len(positions))
        root = _Grid(positions, groups, all_idx, max_entries // 2)
        self.frame, self.zooms = root.frame, []
        grids = level = [(root, 0, all_idx)]
        remaining_budget = max_entries - len(root.members)
        while level and len(self.zooms) < _MAX_REFINEMENTS:
            next_level, refinements = [], []
            for grid, cell_offset, centroid_idx in level:
                for cell, candidates, dense_idx in grid.clumps():
                    budget_share = remaining_budget * len(dense_idx) // len(all_idx)
                    budget = min(
                        budget_share, _ENTRIES_PER_REFINED_CENTROID * len(candidates)
                    )
                    if budget < 2 * len(candidates):
                        continue
                    candidates = centroid_idx[candidates]
                    subgrid_offset = (len(grids) + len(next_level)) * _GRID_STRIDE
                    subgrid = _Grid(
                        positions[candidates], groups[candidates], dense_idx, budget
                    )
                    remaining_budget -= len(subgrid.members)
                    next_level.append((subgrid, subgrid_offset, candidates))
                    refinements.append(
                        (
                            int(candidates[0]),
                            cell_offset + cell,
                            subgrid_offset,
                            *subgrid.frame,
                        )
                    )
            grids, level = grids + next_level, next_level
            self.zooms += [refinements] if refinements else []

        sizes = np.concatenate([grid.sizes for grid, _, _ in grids])
        self.cells = np.concatenate(
            [cell_offset + grid.cells for grid, cell_offset, _ in grids]
        )
        self.members = np.concatenate(
            [centroid_idx[grid.members] for grid, _, centroid_idx in grids]
        )
        self.offsets = np.concatenate([[0], sizes]).cumsum()
        lengths = [
            grid.usual_length
            for grid, _, _ in grids
            if grid.usual_length <= _LONG_LIST_THRESHOLD
        ]
        self.usual_length = max(lengths, default=_LONG_LIST_THRESHOLD)


class _Grid:
    """A single grid covering the whole plane, fitted to the centroids indexed by `fit_idx`."""

    def __init__(
        self,
        positions: np.ndarray,
        groups: np.ndarray,
        fit_idx: np.ndarray,
        max_entries: int,
    ):
        self._positions, self._focus = positions, fit_idx
        all_idx = np.arange(len(positions))
        group_sizes = np.unique(groups, return_counts=True)[1]
        self._side = 1
        members = all_idx
        sizes = group_sizes
        corners = np.zeros((len(sizes), 2), dtype=np.int64)

        lengths = [_dense_list_length(sizes, members, fit_idx)]
        with np.errstate(all="ignore"):
            self._centre, self._radius = _robust_extent(positions[fit_idx])
            while _should_subdivide(len(sizes), lengths):
                finer_corners, finer_sizes, finer_members = self._divide(
                    corners, sizes, members
                )
                if len(finer_members) + len(all_idx) > max_entries:
                    break
                corners, sizes, members = finer_corners, finer_sizes, finer_members
                self._side *= 2
                lengths.append(_dense_list_length(sizes, members, fit_idx))

        self.usual_length = lengths[-1]
        self.frame = (*self._centre.tolist(), *self._radius.tolist(), float(self._side))
        out_of_bounds_cells = np.full(len(group_sizes), _OUT_OF_BOUNDS_CELL)
        self.cells = np.concatenate([corners @ [self._side, 1], out_of_bounds_cells])
        self.members = np.concatenate([members, all_idx])
        self.sizes = np.concatenate([sizes, group_sizes])

    def clumps(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each cell that has a long candidate list and contains a dense group of centroids.

        Each item is the cell id, its candidate list, and the dense group's indices in that list.
        """
        with np.errstate(all="ignore"):
            scaled = (self._positions - self._centre) / self._radius
            fraction = scaled / np.maximum(1, 0.75 * abs(scaled) + 0.25) * 0.375 + 0.5
            cells = np.floor(fraction * self._side) @ [self._side, 1]
        centroid_cells = np.where(
            (abs(scaled) < _GRID_BOUND).all(axis=1), cells, _OUT_OF_BOUNDS_CELL
        )
        in_cell = centroid_cells[self.members] == np.repeat(self.cells, self.sizes)
        starts = self.sizes.cumsum() - self.sizes
        occupancy = np.add.reduceat(in_cell, starts)
        # Refitting a grid to the same centroids would give no improvement.
        is_dense = (
            (self.sizes > _LONG_LIST_THRESHOLD)
            & (_DENSE_GROUP_SIZE < occupancy)
            & (occupancy < len(self._focus))
        )
        for i in np.flatnonzero(is_dense):
            cell_slice = slice(starts[i], starts[i] + self.sizes[i])
            yield int(self.cells[i]), self.members[cell_slice], np.flatnonzero(
                in_cell[cell_slice]
            )

    def _place(self, fraction: np.ndarray) -> np.ndarray:
        """Convert a fraction of the grid's width and height to a position, inverting `cell_sql`."""
        linear = (fraction - 0.5) / 0.375
        scaled = linear / np.clip(4 - 3 * np.abs(linear), 1 / _GRID_BOUND, 1)
        return self._centre + self._radius * scaled

    def _divide(
        self, corners: np.ndarray, sizes: np.ndarray, members: np.ndarray
    ) -> list[np.ndarray]:
        """Split every cell into quadrants and prune each quadrant's candidate list."""
        starts = sizes.cumsum() - sizes
        quadrants = []
        for offset in ((0, 0), (0, 1), (1, 0), (1, 1)):
            quadrant = 2 * corners + offset
            keep_mask = self._unbeaten(
                quadrant, starts, sizes, self._positions[members]
            )
            quadrants.append(
                (quadrant, np.add.reduceat(keep_mask, starts), members[keep_mask])
            )
        return [np.concatenate(part) for part in zip(*quadrants)]

    def _unbeaten(
        self,
        corners: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the candidates not dominated by the one nearest their cell's centre.

        A candidate is dominated if it is farther away throughout the cell. The difference of two
        squared distances is linear in the position, so it is enough to compare them at the corner
        most favourable to the candidate.
        """
        low, centre, high = (
            self._place((corners + step) / (2 * self._side))
            for step in (-1e-6, 0.5, 1 + 1e-6)
        )
        low = np.nextafter(low, -np.inf)
        high = np.nextafter(high, np.inf)
        cell_idx = np.repeat(np.arange(len(sizes)), sizes)
        low, high = low[cell_idx], high[cell_idx]

        centre_sq_dist = _squared_norm(candidates - centre[cell_idx])
        is_nearest = ~(
            centre_sq_dist > np.minimum.reduceat(centre_sq_dist, starts)[cell_idx]
        )
        nearest = candidates[
            np.maximum.reduceat(np.arange(len(candidates)) * is_nearest, starts)
        ][cell_idx]

        corner = np.where(candidates > nearest, high, low)
        sq_dist_diff = _squared_norm(corner - candidates) - _squared_norm(
            corner - nearest
        )
        max_sq_dist = _squared_norm(np.maximum(candidates - low, high - candidates))
        return ~(sq_dist_diff > _ROUNDING_MARGIN * max_sq_dist + np.finfo(float).tiny)


def _robust_extent(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the centre and half-width of the positions' range, excluding outliers.

    Both are rounded coarsely, so most iterations of a fit reuse one compiled cell expression.
    The range is kept roughly square, since an elongated cell has many candidates however thin.
    """
    low, high = np.quantile(positions / 2, [0.02, 0.98], axis=0)
    spread = np.maximum(high - low, (high - low).max() / 2)
    radius = np.exp2(np.ceil(4 * np.log2(np.where(spread > 1e-300, spread, 1.0))) / 4)
    return np.round((low + high) / radius * 8) / 8 * radius + 0.0, radius


def _dense_list_length(
    sizes: np.ndarray, members: np.ndarray, fit_idx: np.ndarray
) -> int:
    """Estimate the candidate list length in centroid-dense regions, where most points lie."""
    list_counts = np.bincount(members, minlength=fit_idx[-1] + 1)
    mean_lengths = np.bincount(
        members, np.repeat(sizes, sizes), len(list_counts)
    ) / np.maximum(list_counts, 1)
    return int(np.ceil(np.quantile(mean_lengths[fit_idx], 0.95)))


def _should_subdivide(cell_count: int, lengths: list[int]) -> bool:
    """Return whether the grid should be subdivided again.

    Stop if the last two subdivisions barely shortened long lists, which indicates dense groups.
    """
    if len(lengths) > 4 and lengths[-1] > max(0.8 * lengths[-3], _LONG_LIST_THRESHOLD):
        return False
    return any(
        cell_count <= max_cells and lengths[-1] > max_length
        for max_cells, max_length in _LIST_LENGTH_LIMITS.items()
    )


def _squared_norm(vectors: np.ndarray) -> np.ndarray:
    return vectors[:, 0] ** 2 + vectors[:, 1] ** 2
