"""Tests for locally consistent parsing and fingerprint similarity."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridloom.llm.consistent_parsing import parse_levels
from gridloom.llm.fingerprints import fingerprint, estimate_jaccard
from gridloom.llm.ragged import bytes_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    with_conflicting_columns,
)


def get_phrase_fingerprints(*texts):
    """Return each text's phrase hashes, grouped by parse level."""
    result = [[] for _ in texts]
    for level in parse_levels(*bytes_of(pa.array(texts, pa.string()))):
        for text_index, hashes in zip(
            level.texts, np.split(level.names, level.offsets[1:-1])
        ):
            result[text_index].append(hashes.tolist())
    return result


@given(st.lists(st.text("abé", max_size=60), min_size=1, max_size=6))
def test_parse_is_batch_independent_and_has_unique_root_hash(texts):
    batched = get_phrase_fingerprints(*texts)
    assert batched == [get_phrase_fingerprints(text)[0] for text in texts]
    assert len({tuple(levels[-1]) if levels else () for levels in batched}) == len(
        set(texts)
    )
    assert all(len(levels[-1]) == 1 for levels in batched if levels)


@pytest.mark.parametrize("offset", [1, 2, 3, 17, 1000])
def test_shifted_passage_loses_few_phrases_per_level(offset):
    rng = random.Random(offset)
    passage = generate_random_text(rng, 2000)
    original, shifted = get_phrase_fingerprints(
        passage,
        generate_random_text(rng, 300)[:offset]
        + passage
        + generate_random_text(rng, 50),
    )
    assert all(
        len(set(before) - set(after)) <= 8 for before, after in zip(original, shifted)
    )
    assert all(
        len(upper) <= (len(lower) + 1) / 2
        for lower, upper in zip(original, original[1:])
    )


def test_estimate_approximates_phrase_jaccard_similarity(table):
    rng = random.Random(8)
    a, b, c = (
        "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(900))
        for _ in range(3)
    )
    pairs = [(a + b, a + b), (a + b, b + a), (a + b, a + c), (a, c)]
    similarity = estimate_jaccard(fingerprint("one"), fingerprint("other"))
    actual = [
        row[0]
        for row in table(pairs, "one string, other string").select(similarity).collect()
    ]
    phrase_sets = [
        [set().union(*levels[1:]) for levels in get_phrase_fingerprints(*pair)]
        for pair in pairs
    ]
    assert actual == pytest.approx(
        [len(x & y) / len(x | y) for x, y in phrase_sets], abs=0.1
    )
    assert (
        actual[0] == 1
        and actual[1] > 0.9
        and 0.2 < actual[2] < 0.45
        and actual[3] < 0.02
    )


def test_edge_case_fingerprints_are_compact_and_match_only_for_equal_texts(table):
    docs = with_conflicting_columns(
        table([(text,) for text in EDGE_CASE_TEXTS * 2], "text string")
    )
    fingerprints = docs.select(fingerprint("text").alias("one"))
    result = fingerprints.select("one", estimate_jaccard("one", "one")).collect()
    assert (
        result[: len(EDGE_CASE_TEXTS)] == result[len(EDGE_CASE_TEXTS) :]
        and result[0] == result[1]
    )
    assert len(set(result)) == len(EDGE_CASE_TEXTS) - 1
    assert all(len(sketch) < 1200 and similarity == 1 for sketch, similarity in result)
    assert fingerprints.limit(0).collect() == []
