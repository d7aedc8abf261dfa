"""Locally consistent parsing of byte strings by deterministic coin tossing.

Each level run-length encodes the symbols, colours them using Cole-Vishkin (1986) coin tossing, and
starts a phrase at every local maximum of the colours. Each phrase is hashed, and the hashes become
the next level's input symbols. A boundary depends only on the five preceding symbols and the one
following, so identical substrings parse into the same phrases regardless of position, except for a
few phrases at either end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gridloom.llm.ragged import GOLDEN, mix, offsets_of

# Four rounds reduce 64-bit hashes to 128, 14, 8 and finally 6 colours.
_COIN_TOSS_ROUNDS = 4
_BYTE_HASHES = mix(np.arange(256, dtype=np.uint64))


class Level(NamedTuple):
    """Phrase hashes (`names`) for one level. Those of text `texts[i]` start at `offsets[i]`."""

    names: np.ndarray
    offsets: np.ndarray
    texts: np.ndarray


def parse_levels(data: np.ndarray, offsets: np.ndarray) -> Iterator[Level]:
    """Yield each parse level above the bytes, dropping a text after it becomes a single phrase.

    Each level has at most about half as many symbols as the previous one. Empty texts are skipped.
    """
    sizes = np.diff(offsets)
    level = Level(
        _BYTE_HASHES[data], offsets_of(sizes[sizes > 0]), np.flatnonzero(sizes)
    )
    while len(level.texts):
        level = _merge_runs(level)
        level = _hash_phrases(level, _find_phrase_starts(level))
        yield level
        sizes = np.diff(level.offsets)
        if (sizes == 1).any():
            hashes = np.delete(level.names, level.offsets[:-1][sizes == 1])
            level = Level(hashes, offsets_of(sizes[sizes > 1]), level.texts[sizes > 1])


def _merge_runs(level: Level) -> Level:
    """Hash each run by symbol and length, since coin tossing needs adjacent symbols to differ."""
    is_repeat = np.append(False, level.names[1:] == level.names[:-1])
    is_repeat[level.offsets[:-1]] = False
    dropped = np.flatnonzero(is_repeat)
    hashes = level.names[~is_repeat]
    runs, repeat_counts = np.unique(
        dropped - np.arange(1, len(dropped) + 1), return_counts=True
    )
    hashes[runs] = mix(hashes[runs] ^ mix(~repeat_counts.astype(np.uint64)))
    return Level(
        hashes, level.offsets - np.searchsorted(dropped, level.offsets), level.texts
    )


def _find_phrase_starts(level: Level) -> np.ndarray:
    """Return the start index of each phrase.

    Each round recolours a symbol with the position and value of the lowest bit in which it differs
    from its predecessor.
    """
    text_starts = level.offsets[:-1]
    colours = level.names
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = colours ^ np.roll(colours, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        colours = 2 * np.bitwise_count(lowest_bit - 1) + (colours & lowest_bit != 0)
    is_start = (colours > np.roll(colours, 1)) & (colours > np.roll(colours, -1))
    is_start[level.offsets[1:] - 1] = False
    is_start[text_starts] = True
    return np.flatnonzero(is_start)


def _hash_phrases(level: Level, starts: np.ndarray) -> Level:
    lengths = np.diff(starts, append=len(level.names))
    hashes = level.names[starts]
    active = np.flatnonzero(lengths > 1)
    position = 1
    while len(active):
        hashes[active] = (
            hashes[active] * GOLDEN + level.names[starts[active] + position]
        )
        position += 1
        active = active[lengths[active] > position]
    return Level(mix(hashes), np.searchsorted(starts, level.offsets), level.texts)
