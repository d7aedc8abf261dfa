"""Fixed-size document fingerprints for estimating the text overlap between two documents.

A fingerprint is the root hash of the text's locally consistent parse, followed by a bottom-k sketch
of its phrase hashes. Shared passages produce the same phrases regardless of position.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    size,
    sort_array,
    split,
)

from gridloom.arguments import require_positive
from gridloom.llm.consistent_parsing import parse_levels
from gridloom.llm.ragged import bytes_of, chunks, run_heads

SKETCH_SIZE = 128


def fingerprint(
    text: Column | str, sketch_size: int = SKETCH_SIZE, from_level: int = 2
) -> Column:
    """Return the text's root hash and up to `sketch_size` phrase hashes, separated by dashes.

    The root hash has 16 hex digits and each phrase hash has 8. Phrases span about 3 bytes at level
    1 and triple in length at each level. Levels below `from_level` are excluded because unrelated
    texts share their phrases. Null text is treated as empty, and identical texts have identical
    fingerprints.
    """
    require_positive(sketch_size=sketch_size, from_level=from_level)

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        batches = (
            _fingerprint_chunk(texts[rows], sketch_size, from_level)
            for rows in chunks(texts, 2**17)
        )
        return pa.array([value for batch in batches for value in batch], pa.string())

    return arrow_udf(compute_fingerprints, "string")(text)


def estimate_jaccard(
    left: Column | str, right: Column | str, sketch_size: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two fingerprints' phrase sets, from 0 to 1.

    The estimate is the fraction of the union's bottom-k hashes found in both fingerprints: 1 for
    identical texts, and about a third if half the text was replaced. Returns null if either
    fingerprint is null.
    """
    left_hashes = split(left, "-")
    right_hashes = split(right, "-")
    union_sketch = F.slice(
        sort_array(array_union(left_hashes, right_hashes)), 1, sketch_size
    )
    intersection = array_intersect(
        array_intersect(union_sketch, left_hashes), right_hashes
    )
    return size(intersection) / size(union_sketch)


def _fingerprint_chunk(texts: pa.Array, sketch_size: int, from_level: int) -> list[str]:
    root_hashes = np.zeros(len(texts), np.uint64)
    phrase_keys = [np.zeros(0, np.uint64)]
    for height, level in enumerate(parse_levels(*bytes_of(texts)), 1):
        root_hashes[level.texts] = level.names[level.offsets[:-1]]
        if height >= from_level:
            text_id_bits = np.repeat(
                level.texts.astype(np.uint64) << 32, np.diff(level.offsets)
            )
            phrase_keys.append(text_id_bits | level.names >> 32)
    sorted_keys = np.sort(np.concatenate(phrase_keys))
    distinct_keys = sorted_keys[run_heads(sorted_keys)]
    bounds = np.searchsorted(
        distinct_keys, np.arange(len(texts) + 1, dtype=np.uint64) << 32
    )
    sketches = (
        distinct_keys[start:end][:sketch_size].astype(">u4")
        for start, end in pairwise(bounds)
    )
    return [
        f"{root_hash:016x}-{sketch.tobytes().hex('-', 4)}".rstrip("-")
        for root_hash, sketch in zip(root_hashes.tolist(), sketches)
    ]
