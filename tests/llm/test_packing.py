"""Tests for bin completion against exhaustive search, and for token id round trips in packing."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridloom.llm.bin_completion import best_fit_decreasing, bin_count_lower_bound, pack
from gridloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from gridloom.llm.queries import load_documents
from gridloom.llm.tokenizing import resolve_vocabulary_path, with_token_ids
from tests.llm import corpus
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_random_text

PIECES_SCHEMA = "doc_id long, piece int, length long"


def find_optimal_bin_count(sizes, capacity):
    @cache
    def count_min_bins(remaining, free_space):
        choices = (
            (size > free_space, size, remaining[:n] + remaining[n + 1 :])
            for n, size in enumerate(remaining)
        )
        bin_counts = (
            needs_new_bin
            + count_min_bins(rest, (capacity if needs_new_bin else free_space) - size)
            for needs_new_bin, size, rest in choices
        )
        return min(bin_counts, default=0)

    return count_min_bins(tuple(sorted(sizes)), 0)


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, 30) | st.integers(6, 15), max_size=11))
def test_completed_search_is_optimal(sizes):
    bins = pack(sizes, 30, 10**6)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(sum(items) <= 30 for items in bins)
    assert (
        bin_count_lower_bound(sizes, 30)
        <= len(bins)
        == find_optimal_bin_count(sizes, 30)
    )


def test_search_outperforms_best_fit_and_falls_back_with_zero_budget():
    sizes = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert len(pack(sizes, 100, 0)) == len(best_fit_decreasing(sizes, 100)) == 110
    assert len(pack(sizes, 100, 30_000)) == 90


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_full_text_tokenization(spark, table, data_dir, name):
    edge_case_docs = table(
        [(text,) for text in (*EDGE_CASE_TEXTS, "it 's a<|endoftext|>b")], "text string"
    )
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(name)))
    docs = load_documents(spark, data_dir).select("text").union(edge_case_docs)
    for text, ids in with_token_ids(docs, name, 1).collect():
        assert unpack_token_ids(ids) == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]


def test_sequences_contain_every_token_once_and_are_nearly_full(table):
    rng = random.Random(9)
    texts = [
        generate_random_text(rng, rng.randrange(40)) for _ in range(400)
    ] + EDGE_CASE_TEXTS[:8]
    rows = [
        *enumerate([*texts, "a " * 63, "a " * 64]),
        (None, "no id"),
        *[(-1, "twice")] * 2,
    ]
    docs = corpus.with_conflicting_columns(table(rows, DOCS_SCHEMA))
    tokenized = with_token_ids(docs, "word_bpe_49k.json", 1)
    packed = pack_pieces(split_into_pieces(tokenized, 64), 64, group_pieces=300)
    sequences = {
        row[0]: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed).collect()
    }

    expected = Counter(
        (row.doc_id, start // 64, start, *unpack_token_ids(row.ids)[start : start + 64])
        for row in tokenized.collect()
        for start in range(0, len(row.ids) // 4, 64)
    )
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed.collect()
    )
    lengths = [len(piece) - 3 for piece in expected.elements()]
    assert sum(map(len, sequences.values())) == sum(lengths)
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= len(best_fit_decreasing(lengths, 64)) + 3
    corpus.assert_preserves_other_columns(packed, "ids", "offset", "sequence_id")


def test_packing_handles_empty_input_and_rejects_invalid_lengths(table):
    assert pack_pieces(table([], PIECES_SCHEMA), 8).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(table([(1, 0, 9), (2, 0, None), (3, 0, 8)], PIECES_SCHEMA), 8)
