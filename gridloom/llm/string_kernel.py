"""The blended-spectrum presence kernel between texts and a fixed set of landmark texts.

k(x, z) is the number of distinct character n-grams of lengths 1 to p that x and z share, divided by
the geometric mean of their distinct n-gram counts. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gridloom.llm.ragged import GOLDEN, chunks, mix, offsets_of, owners, run_heads

_CHUNK_BYTES = 2**17
_CHUNK_TEXTS = 256
_GRAMS_PER_PRODUCT = 2**12


class SpectrumKernel:
    """A kernel backed by an index of the landmarks' n-grams and a bit-packed presence matrix."""

    def __init__(self, landmarks: pa.Array, max_n: int):
        self._longest = max_n
        self.landmarks = len(landmarks)
        ngrams = [np.zeros(0, np.uint64)]
        landmark_ids = [np.zeros(0, np.int64)]
        for chunk in chunks(landmarks, _CHUNK_BYTES, _CHUNK_TEXTS):
            for hashes, sizes in _hash_distinct_ngrams(landmarks[chunk], max_n):
                ngrams.append(hashes)
                landmark_ids.append(owners(sizes) + chunk.start)
        landmark_ids = np.concatenate(landmark_ids)
        vocabulary, ngram_ids = np.unique(np.concatenate(ngrams), return_inverse=True)
        self._grams = pd.Index(vocabulary)
        self._presence = np.zeros((len(self._grams), -(-self.landmarks // 8)), np.uint8)
        bit_masks = (128 >> landmark_ids % 8).astype(np.uint8)
        np.bitwise_or.at(self._presence, (ngram_ids, landmark_ids // 8), bit_masks)
        self._norms = _norms(np.bincount(landmark_ids, minlength=self.landmarks))

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Compute the text-by-landmark kernel matrix. A null or empty text gets zeros."""
        slices = chunks(texts, _CHUNK_BYTES, _CHUNK_TEXTS)
        return np.vstack(
            [np.zeros((0, self.landmarks)), *(self._rows(texts[s]) for s in slices)]
        )

    def times(self, coefficients: np.ndarray) -> KernelExpansion:
        """Return a callable that computes `self(texts) @ coefficients`."""
        scaled = coefficients.T / self._norms
        weights = np.zeros((len(scaled), len(self._grams) + 1))
        for start in range(0, len(self._grams), _GRAMS_PER_PRODUCT):
            block = slice(start, min(start + _GRAMS_PER_PRODUCT, len(self._grams)))
            presence = np.unpackbits(
                self._presence[block], axis=1, count=self.landmarks
            )
            weights[:, block] = scaled @ presence.T
        return KernelExpansion(self._longest, self.landmarks, self._grams, weights)

    def _rows(self, texts: pa.Array) -> np.ndarray:
        shared_counts = np.zeros((len(texts), self.landmarks))
        ngram_counts = np.zeros(len(texts))
        for ngrams, sizes in _hash_distinct_ngrams(texts, self._longest):
            shared_counts += self._shared(ngrams, sizes)
            ngram_counts += sizes
        return shared_counts / _norms(ngram_counts)[:, None] / self._norms

    def _shared(self, ngrams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Count shared n-grams by multiplying presence matrices restricted to common n-grams."""
        ngram_ids = self._grams.get_indexer(ngrams)
        codes, ids = pd.factorize(ngram_ids[ngram_ids >= 0])
        text_ids = owners(sizes)[ngram_ids >= 0]

        shared_counts = np.zeros((len(sizes), self.landmarks))
        for start in range(0, len(ids), _GRAMS_PER_PRODUCT):
            stop = start + _GRAMS_PER_PRODUCT
            presence = np.unpackbits(
                self._presence[ids[start:stop]], axis=1, count=self.landmarks
            )
            text_presence = np.zeros((len(sizes), len(presence)), np.float32)
            block = np.flatnonzero((start <= codes) & (codes < stop))
            text_presence[text_ids[block], codes[block] - start] = 1
            shared_counts += text_presence @ presence.astype(np.float32)
        return shared_counts


@dataclass(frozen=True)
class KernelExpansion:
    """Weighted sums of the kernel between a text and all `landmarks`.

    The kernel is itself a sum over shared n-grams, so the sum over landmarks can be precomputed
    once per n-gram. `weights` has one row per weighted sum, one column per entry in `grams`,
    and a trailing column of zeros for out-of-vocabulary n-grams, which get index -1.
    """

    longest: int
    landmarks: int
    grams: pd.Index
    weights: np.ndarray

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return one row of weighted sums per text. A null or empty text gets zeros."""
        sums = np.zeros((len(texts), len(self.weights)))
        for chunk in chunks(texts, _CHUNK_BYTES, _CHUNK_TEXTS):
            sums[chunk] = self._rows(texts[chunk])
        return sums

    def _rows(self, texts: pa.Array) -> np.ndarray:
        sums = np.zeros((len(texts), len(self.weights)))
        ngram_counts = np.zeros(len(texts))
        for ngrams, sizes in _hash_distinct_ngrams(texts, self.longest):
            ngram_ids = self.grams.get_indexer(ngrams)
            nonempty = np.flatnonzero(sizes)
            starts = offsets_of(sizes)[nonempty]
            for column, weights in enumerate(self.weights):
                sums[nonempty, column] += np.add.reduceat(weights[ngram_ids], starts)
            ngram_counts += sizes
        return sums / _norms(ngram_counts)[:, None]


def _hash_distinct_ngrams(
    texts: pa.Array, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield each text's distinct n-gram hashes and the count per text.

    The window at each position is packed into an integer: the text index, then one digit per
    character, or 0 past the end of the text. Sorting the windows also sorts their prefixes, so one
    sort finds duplicates of every length, and a text's n-gram order is independent of the batch.
    """
    digits, sizes, char_hashes = _encode_characters(texts)
    bits = len(char_hashes).bit_length()
    last_indices = np.cumsum(sizes)[sizes > 0] - 1
    # Above 64 bits this falls back to Python ints, so no alphabet or n-gram length can overflow.
    dtype = np.promote_types(np.uint32, np.min_scalar_type(len(texts) << bits * max_n))
    text_ids = np.arange(len(texts) + 1).astype(dtype)
    digits = digits.astype(dtype)
    windows = np.repeat(text_ids[:-1], sizes)
    for _ in range(max_n):
        windows <<= bits
        windows |= digits
        digits = np.roll(digits, -1)
        digits[last_indices] = 0
    windows = np.sort(windows)

    digit_mask = 2**bits - 1
    for length in range(max_n, 0, -1):
        windows = windows.compress(run_heads(windows))
        full_windows = windows[windows & digit_mask > 0]
        hashes = np.zeros(len(full_windows), np.uint64)
        for position in range(length):
            hashes *= GOLDEN
            hashes += char_hashes[
                (full_windows >> bits * position & digit_mask).astype(np.intp)
            ]
        yield hashes, np.diff(np.searchsorted(full_windows, text_ids << bits * length))
        windows >>= bits


def _encode_characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each character's 1-based alphabet rank, the padded text lengths, and a hash per rank.

    Texts are lowercased and padded with a space on each side, so that their first and last words
    are treated like any other word.
    """
    padded = [f" {text} " if text else "" for text in pc.utf8_lower(texts).to_pylist()]
    sizes = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    present = np.zeros(code_points.max(initial=0) + 1, bool)
    present[code_points] = True
    alphabet = np.append(0, np.flatnonzero(present)).astype(np.uint64)
    return np.cumsum(present, dtype=np.uint32)[code_points], sizes, mix(alphabet)


def _norms(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(counts, 1))
