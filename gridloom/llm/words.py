"""Vectorised word splitting and hashing for batches of texts, without a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gridloom.llm.ragged import (
    GOLDEN,
    as_binary,
    bytes_of,
    chunks,
    mix,
    offsets_of,
    spans,
)


class Words:
    """The words in a text column, stored as byte ranges into `data` with `counts` per text."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = bytes_of(texts)
        self._in_word = (self.data != 32) & (self.data - np.uint8(9) > 4)
        prev_in_word = np.concatenate([[False], self._in_word])
        next_in_word = np.concatenate([self._in_word, [False]])
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.StringArray:
        """Return all words in order."""
        return as_binary(self.data[self._in_word], self.ends - self.starts).view(
            pa.string()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, reading it in eight-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def read_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            excess_bytes = np.maximum(starts + 8 - ends, 0).view(np.uint64)
            return uint64_view[starts] << (excess_bytes << 3)

        lengths = self.ends - self.starts
        hashes = mix(read_blocks(self.starts, self.ends)) + lengths.view(np.uint64)
        long_idx = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_idx] - 1) >> 3
        block_idx = spans(1, extra_blocks)
        starts = np.repeat(self.starts[long_idx], extra_blocks) + 8 * block_idx
        tail_blocks = (
            read_blocks(starts, np.repeat(self.ends[long_idx], extra_blocks))
            + block_idx.view(np.uint64) * GOLDEN
        )
        hashes[long_idx] += np.add.reduceat(
            mix(tail_blocks), offsets_of(extra_blocks)[:-1]
        )
        return mix(hashes)


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, width: int, base: np.uint64 = GOLDEN
) -> np.ndarray:
    """Return a polynomial hash of the `width` words at each start. `base` must be odd."""
    window_count = max(len(hashes) - width + 1, 0)
    windows = np.zeros(window_count, np.uint64)
    for offset in range(width):
        windows *= base
        windows += hashes[offset : offset + window_count]
    return mix(windows[starts])


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: `codes` index into `distinct`, with word `counts` per text."""

    distinct: pa.StringArray
    codes: np.ndarray
    counts: np.ndarray


def dictionary_encode_words(texts: pa.Array) -> EncodedWords:
    """Dictionary-encode the words of one or more texts, so each distinct word is processed once."""
    strings, counts = [], []
    for rows in chunks(texts, 2**18):
        words = Words(texts[rows])
        strings.append(words.strings())
        counts.append(words.counts)
    encoded = pa.concat_arrays(strings).dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), np.concatenate(counts)
    )
