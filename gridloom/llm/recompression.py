"""Recompression of word sequences, used to select a high-level anchor symbol for each window.

Each round replaces every run of a repeated symbol with a new symbol, then partitions the alphabet
into left and right symbols and replaces every left-right pair (Jez, "Recompression", 2016). A new
symbol's name is a hash of what it replaces, and one bit of that hash determines its side, so all
tasks assign the same names without sharing a dictionary.

Each symbol tracks its context: the span of words inspected to form it. The symbol recurs wherever
those words recur. Identical windows therefore agree on all symbols whose context lies within the
window, regardless of the surrounding text, and select the same symbol as their anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gridloom.llm.ragged import GOLDEN, mix

# A context of this many words rarely recurs by chance, so longer contexts do not rank higher.
_MIN_ANCHOR_WORDS = 7


class Symbols(NamedTuple):
    """Parallel arrays of symbol hashes, start word indices and inclusive context bounds."""

    name: np.ndarray
    start: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        """Return the symbols at the given indices."""
        return Symbols(*(column[indices] for column in self))


def recompress(words: np.ndarray, rounds: int) -> Iterator[Symbols]:
    """Yield the word hashes as the initial symbols, then the symbols created by each step."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions, positions)
    yield symbols
    for round_index in range(rounds if len(words) else 0):
        symbols, new_indices = _replace_runs(symbols, words)
        yield symbols.take(new_indices)
        symbols, new_indices = _replace_pairs(symbols, round_index, len(words))
        yield symbols.take(new_indices)


def window_anchors(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbol occurrence keys and the anchor index of the window starting at each word.

    A key hashes a symbol's name and its context words. Every window has an anchor, even if it is a
    single word. Identical windows at different positions have different anchors with equal keys.
    """
    # A round lengthens symbols by a third on average, and contexts are about twice their length.
    rounds = max(round(np.log(width / 6) / np.log(4 / 3)), 1)
    symbols = Symbols(*map(np.concatenate, zip(*recompress(words, rounds))))
    valid = (
        (symbols.high - symbols.low < width)
        & (symbols.low >= 0)
        & (symbols.high < len(words))
    )
    name, _, low, high = symbols.take(np.flatnonzero(valid))

    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words)])
    keys = mix(name * GOLDEN + prefix_sums[high + 1] - prefix_sums[low])
    capped_lengths = np.minimum(high - low + 1, _MIN_ANCHOR_WORDS).astype(np.uint64)
    ranks = (
        capped_lengths << 61 | keys >> 35 << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    max_ranks = _covering_maxima(
        len(words), np.maximum(high - width + 1, 0), low, ranks
    )
    return keys, (max_ranks & 0xFFFFFFFF).view(np.int64)


def _replace_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Merge runs of equal symbols. Return the new sequence and the indices of its new symbols."""
    start = symbols.start
    stop = np.append(symbols.start[1:], np.int32(len(words)))
    # One adjacent word usually shows that a neighbour differs. Otherwise, include its context.
    low = np.minimum(symbols.low, start - 1)
    high = np.maximum(symbols.high, stop)
    first_words = words[start]
    last_words = words[stop - 1]
    matches_next = np.flatnonzero(first_words[:-1] == first_words[1:])
    matches_prev = np.flatnonzero(last_words[:-1] == last_words[1:]) + 1
    for ambiguous, neighbour in (matches_next, matches_next + 1), (
        matches_prev,
        matches_prev - 1,
    ):
        low[ambiguous] = np.minimum(low[ambiguous], symbols.low[neighbour])
        high[ambiguous] = np.maximum(high[ambiguous], symbols.high[neighbour])

    repeats = np.flatnonzero(symbols.name[1:] == symbols.name[:-1]) + 1
    merged = Symbols(
        *(np.delete(column, repeats) for column in (symbols.name, start, low, high))
    )
    run_indices = repeats - np.arange(1, len(repeats) + 1)
    np.minimum.at(merged.low, run_indices, low[repeats])
    np.maximum.at(merged.high, run_indices, high[repeats])
    new_indices, repeat_counts = np.unique(run_indices, return_counts=True)
    merged.name[new_indices] = mix(
        merged.name[new_indices] ^ mix(repeat_counts.astype(np.uint64))
    )
    return merged, new_indices


def _replace_pairs(
    symbols: Symbols, round_index: int, n_words: int
) -> tuple[Symbols, np.ndarray]:
    """Merge left-right pairs. Return the new sequence and the indices of its new symbols."""
    is_left = symbols.name & np.uint64(1 << round_index % 64) != 0
    # Pairing depends on the successor of a left symbol and on the predecessor of a right symbol.
    neighbour = np.arange(len(is_left)) + 2 * is_left
    low = np.minimum(symbols.low, np.pad(symbols.low, 1, constant_values=-1)[neighbour])
    high = np.maximum(
        symbols.high, np.pad(symbols.high, 1, constant_values=n_words)[neighbour]
    )

    is_pair_end = np.append(False, is_left[:-1] & ~is_left[1:])
    pair_ends = np.flatnonzero(is_pair_end)
    merged = Symbols(symbols.name, symbols.start, low, high).take(
        np.flatnonzero(~is_pair_end)
    )
    new_indices = pair_ends - np.arange(1, len(pair_ends) + 1)
    merged.name[new_indices] = mix(
        merged.name[new_indices] * GOLDEN + symbols.name[pair_ends]
    )
    return merged, new_indices


def _covering_maxima(
    size: int, first: np.ndarray, last: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """For each position, return the maximum value among the `[first, last]` intervals covering it.

    Uses a reverse sparse table: each interval updates two power-of-two blocks, then maxima are
    propagated down one level at a time.
    """
    level = np.frexp((last - first + 1).astype(np.float32))[1].astype(np.int64) - 1
    sparse_table = np.zeros((level.max(initial=0) + 1, size), np.uint64)
    np.maximum.at(sparse_table.ravel(), level * size + first, values)
    np.maximum.at(sparse_table.ravel(), level * size + last + 1 - (1 << level), values)
    for parent_level in range(len(sparse_table) - 1, 0, -1):
        children = sparse_table[parent_level - 1]
        half = 1 << parent_level - 1
        np.maximum(children, sparse_table[parent_level], out=children)
        np.maximum(
            children[half:], sparse_table[parent_level, :-half], out=children[half:]
        )
    return sparse_table[0]
