"""Word shingle sets for a batch of texts, with MinHash signatures and exact intersection sizes."""

from __future__ import annotations

from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridloom.llm.ragged import mix, offsets_of, owners, run_heads, spans
from gridloom.llm.words import Words, window_hashes


class ShingleSets:
    """The sorted 64-bit hashes of each text's distinct shingles of `width` words.

    Only ASCII letters are lowercased. A text with fewer than `width` words forms a single shingle,
    and a text with no words has an empty set.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = Words(pc.ascii_lower(texts))
        padded_sizes = np.maximum(words.counts, width)
        starts = offsets_of(padded_sizes)[:-1]
        padded = np.zeros(padded_sizes.sum(), np.uint64)
        padded[spans(starts, words.counts)] = words.hashes()

        window_counts = np.where(words.counts > 0, padded_sizes - width + 1, 0)
        hashes = window_hashes(padded, spans(starts, window_counts), width)
        for start, stop in pairwise(offsets_of(window_counts).tolist()):
            hashes[start:stop].sort()
        text_ids = owners(window_counts)
        is_first = run_heads(hashes, text_ids)
        self.hashes = hashes[is_first]
        self.sizes = np.bincount(text_ids[is_first], minlength=len(texts))
        self.offsets = offsets_of(self.sizes)

    def digests(self) -> pa.BinaryArray:
        """Return a 128-bit digest of each set, for detecting identical sets."""
        sets = np.split(self.hashes, self.offsets[1:-1])
        return pa.array(
            [blake2b(hashes, digest_size=16).digest() for hashes in sets], pa.binary()
        )

    def minima(self, n_hashes: int) -> np.ndarray:
        """Return each set's MinHash signature as a row of `n_hashes` values. Empty sets get zeros.

        The hash functions come from the strongly universal multiply-add-shift family: the upper
        32 bits of the 64-bit value a * x + b, for a 32-bit key x.
        """
        nonempty = self.sizes > 0
        starts = self.offsets[:-1][nonempty]
        keys = self.hashes >> 32
        hashed = np.empty_like(keys)
        min_hashes = np.empty((n_hashes, len(starts)), np.uint64)
        coefficients = mix(np.arange(2 * n_hashes, dtype=np.uint64)).reshape(
            n_hashes, 2
        )
        for (factor, addend), row in zip(coefficients, min_hashes):
            np.multiply(keys, factor, out=hashed)
            hashed += addend
            np.minimum.reduceat(hashed, starts, out=row)
        signatures = np.zeros((len(nonempty), n_hashes), np.uint64)
        signatures[nonempty] = min_hashes.T >> 32
        return signatures

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairwise intersection sizes of the sets indexed by `left` and `right`."""
        codes = (
            pa.array(self.hashes).dictionary_encode().indices.to_numpy().astype(np.intp)
        )
        nonempty = np.flatnonzero(self.sizes[right])
        sizes = self.sizes[right[nonempty]]
        probes = codes[spans(self.offsets[right[nonempty]], sizes)]
        starts = offsets_of(sizes)[:-1]
        present = np.zeros(len(codes), np.int32)
        overlaps = np.zeros((len(left), len(right)), np.int64)
        for text_id, row in zip(left, overlaps):
            left_codes = codes[self.offsets[text_id] : self.offsets[text_id + 1]]
            present[left_codes] = 1
            row[nonempty] = np.add.reduceat(present[probes], starts, dtype=np.int32)
            present[left_codes] = 0
        return overlaps
