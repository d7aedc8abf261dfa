"""Tests for MinHash near-duplicate clusters against all-pairs Jaccard similarity."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gridloom.llm.minhash import MinHash, drop_near_duplicates, near_duplicate_documents
from gridloom.llm.shingles import ShingleSets
from tests.comparison import assert_rows
from tests.llm import corpus
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_random_text,
)


def shingles(text):
    words = corpus.lowercase_words(text)
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_dedup(texts):
    shingle_sets = list(map(shingles, texts))
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 75 * len(left | right)
    ]
    component_ids = corpus.find_connected_components(range(len(texts)), edges)
    return [
        (n, len(shingle_set), component_ids[n], component_ids[n] == n)
        for n, shingle_set in enumerate(shingle_sets)
    ]


def test_signature_agreement_approximates_jaccard_similarity():
    rng = random.Random(5)
    texts = [
        text := generate_random_text(rng, 400),
        None,
        replace_random_words(rng, text, 20),
    ]
    shingle_sets = ShingleSets(pa.array(texts), 5)
    left = shingles(texts[0])
    right = shingles(texts[2])
    assert shingle_sets.overlaps(np.array([0]), np.arange(3)).tolist() == [
        [len(left), 0, len(left & right)]
    ]
    signatures = shingle_sets.minima(4000)
    similarity = len(left & right) / len(left | right)
    assert (signatures[0] == signatures[2]).mean() == pytest.approx(
        similarity, abs=0.03
    )


def test_matches_brute_force_on_large_clusters_chains_and_shared_passages(
    table, shuffled
):
    rng = random.Random(6)
    dense_base = generate_random_text(rng, 200)
    sparse_base = generate_random_text(rng, 90)
    passage = generate_random_text(rng, 60)
    chain = [generate_random_text(rng, 99)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        replace_random_words(rng, dense_base, rng.randrange(3)) for _ in range(120)
    ] + chain
    texts += [
        replace_random_words(rng, sparse_base, rng.randrange(1, 5)) for _ in range(120)
    ]
    texts += [
        f"{generate_random_text(rng, rng.randrange(5, 40))} {passage}"
        for _ in range(120)
    ]
    rng.shuffle(texts)
    result = near_duplicate_documents(
        table(enumerate(texts), DOCS_SCHEMA), MinHash(block_rows=40)
    )
    assert_rows(result, brute_force_dedup(texts))


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(table):
    words = [f"w{n}" for n in range(405)]
    at_threshold = [" ".join(words[:304]), "\n".join(words[:404]).upper()]
    below_threshold = [" x".join(words[:304]), " x".join(words)]
    texts = [
        *at_threshold,
        *below_threshold,
        "a b",
        "A\tB ",
        "a b c",
        "É",
        "é",
        *EDGE_CASE_TEXTS * 2,
    ]
    expected = brute_force_dedup(texts)
    assert [row[2] for row in expected[:9]] == [0, 0, 2, 3, 4, 4, 6, 7, 8]
    assert_rows(
        near_duplicate_documents(table(enumerate(texts), DOCS_SCHEMA)), expected
    )


def test_dedup_preserves_other_columns_and_treats_same_id_as_one_document(table):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (4, "c"),
        (None, "a"),
        (5, None),
    ]
    deduplicated = drop_near_duplicates(
        corpus.with_conflicting_columns(table(rows, DOCS_SCHEMA))
    )
    assert_rows(deduplicated.select("doc_id", "text"), [*rows[:2], *rows[5:]])
    corpus.assert_preserves_other_columns(deduplicated)


def test_empty_input_returns_no_rows(table):
    assert near_duplicate_documents(table([], DOCS_SCHEMA)).collect() == []
