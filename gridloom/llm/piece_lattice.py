"""Batched sampling of subword segmentations from the lattice of a piece vocabulary.

A segmentation's probability is proportional to the product of its piece weights. Forward filtering
sums the weights of all paths up to each byte. Backward sampling then starts at the end and samples
each piece in proportion to its contribution to that sum (Kudo, "Subword Regularization", 2018).

The lattice splits into independent segments at positions that no piece spans. The segments are
processed in lockstep, and the forward pass is shared by all occurrences of a word.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from gridloom.llm.ragged import GOLDEN, mix, offsets_of, run_heads, spans


class Edges(NamedTuple):
    """Piece matches in a text, as arrays of exclusive end offset, byte length and piece id."""

    end: np.ndarray
    length: np.ndarray
    piece: np.ndarray


class PieceTrie:
    """A byte trie of vocabulary pieces for vectorized matching at every position of a text."""

    def __init__(self, pieces: dict[bytes, int]):
        prefixes = sorted(
            {piece[:n] for piece in pieces for n in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        # Node n + 1 is reached by transition n; the root is node 0.
        self._transitions = pd.Index(
            [256 * node_ids[path[:-1]] + path[-1] for path in prefixes[1:]]
        )
        self._pieces = np.array(
            [pieces.get(prefix, -1) for prefix in prefixes], np.int32
        )

    def match(self, data: np.ndarray, offsets: np.ndarray) -> Edges:
        """Return every occurrence of a piece within each string, shortest pieces first."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        end = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        matches = []
        while len(end):
            node = self._transitions.get_indexer(256 * node + data[end]) + 1
            end = end + 1
            piece = self._pieces[node]
            terminal = np.flatnonzero(piece >= 0)
            matches.append(
                (
                    end[terminal],
                    np.full(len(terminal), len(matches) + 1, np.int32),
                    piece[terminal],
                )
            )
            active = np.flatnonzero((node > 0) & ~is_boundary[end])
            end, node = end[active], node[active]
        return Edges(*map(np.concatenate, zip(*matches)))


class Lattice:
    """A forward-filtered lattice over concatenated strings. At least one must be non-empty."""

    def __init__(
        self,
        trie: PieceTrie,
        log_weights: np.ndarray,
        data: np.ndarray,
        offsets: np.ndarray,
    ):
        edges = trie.match(data, offsets)
        num_nodes = len(data) + 1
        start_counts = np.bincount(edges.end - edges.length + 1, minlength=num_nodes)
        in_degree = np.bincount(edges.end, minlength=num_nodes)
        self._cuts = np.flatnonzero(np.cumsum(start_counts - in_degree) == 0)
        self._first_cut = np.searchsorted(self._cuts, offsets)
        self._offsets = offsets

        # Edges are grouped by end node, and nodes are ordered by depth within their segment.
        depth = spans(1, np.diff(self._cuts))
        nodes_by_depth = (
            np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable") + 1
        )
        edge_starts = offsets_of(in_degree[nodes_by_depth])
        self._first_edge = np.zeros(num_nodes, np.int64)
        self._first_edge[nodes_by_depth] = edge_starts[:-1]
        self._edges = self._longest_first(edges, in_degree)
        depth_starts = offsets_of(np.bincount(depth))
        self._shares = self._filter(
            log_weights, nodes_by_depth, edge_starts, depth_starts
        )

    def sample(
        self, string_ids: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample an independent segmentation for each occurrence of a string.

        Returns the piece ids and their starting byte offsets in the concatenated occurrences.

        The random value at byte b of an occurrence is a hash of `seed + b * GOLDEN`.
        """
        lengths = np.diff(self._offsets)[string_ids]
        segment_counts = np.diff(self._first_cut)[string_ids]
        cut_idx = spans(self._first_cut[string_ids], segment_counts)
        start_node = self._cuts[cut_idx]
        node = self._cuts[cut_idx + 1]
        string_starts = self._offsets[string_ids]
        shift = np.repeat(offsets_of(lengths)[:-1] - string_starts, segment_counts)
        seed = np.repeat(seeds - string_starts.view(np.uint64) * GOLDEN, segment_counts)

        piece_at = np.full(lengths.sum(), -1, np.int32)
        while len(node):
            uniform = (mix(seed + node.view(np.uint64) * GOLDEN) >> 11).view(
                np.int64
            ) * 2.0**-53
            edge = self._first_edge[node]
            pending = np.flatnonzero(uniform >= self._shares[edge])
            while len(pending):
                edge[pending] += 1
                pending = pending[uniform[pending] >= self._shares[edge[pending]]]
            node = node - self._edges.length[edge]
            piece_at[node + shift] = self._edges.piece[edge]
            active = np.flatnonzero(node > start_node)
            node = node[active]
            start_node = start_node[active]
            shift = shift[active]
            seed = seed[active]
        starts = np.flatnonzero(piece_at >= 0)
        return piece_at[starts], starts

    def _longest_first(self, edges: Edges, in_degree: np.ndarray) -> Edges:
        """Group edges by end node, longest first. Edges into the same node have distinct lengths."""
        write_pos = self._first_edge + in_degree
        order = np.empty(len(edges.end), np.int64)
        for start, stop in pairwise(
            [*np.flatnonzero(run_heads(edges.length)), len(order)]
        ):
            write_pos[edges.end[start:stop]] -= 1
            order[write_pos[edges.end[start:stop]]] = np.arange(start, stop)
        return Edges(*(column[order] for column in edges))

    def _filter(
        self,
        log_weights: np.ndarray,
        nodes: np.ndarray,
        edge_starts: np.ndarray,
        depth_starts: np.ndarray,
    ) -> np.ndarray:
        """Run the forward pass and return cumulative probabilities of each node's incoming edges."""
        edges = self._edges
        forward = np.zeros(len(nodes) + 1)
        edge_values = log_weights[edges.piece]
        is_cut = np.zeros(len(forward), bool)
        is_cut[self._cuts] = True
        for start, stop in pairwise(depth_starts[1:].tolist()):
            level_edges = slice(edge_starts[start], edge_starts[stop])
            level_nodes = nodes[start:stop]
            bounds = edge_starts[start : stop + 1] - level_edges.start
            offsets, counts = bounds[:-1], np.diff(bounds)
            path_scores = (
                forward[edges.end[level_edges] - edges.length[level_edges]]
                + edge_values[level_edges]
            )
            max_scores = np.maximum.reduceat(path_scores, offsets)
            weights = np.exp(path_scores - np.repeat(max_scores, counts))
            active = np.flatnonzero(counts > 1)
            for i in range(1, counts.max()):
                active = active[counts[active] > i]
                weights[offsets[active] + i] += weights[offsets[active] + i - 1]
            totals = weights[offsets + counts - 1]
            edge_values[level_edges] = weights / np.repeat(totals, counts)
            forward[level_nodes] = np.where(
                is_cut[level_nodes], 0, max_scores + np.log(totals)
            )
        return edge_values
