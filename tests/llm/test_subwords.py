"""Tests for subword sampling against the enumerated lattice and for lossless round trips."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gridloom.llm.queries import PIECE_MODEL, load_documents, sampled_pieces
from gridloom.llm.ragged import mix
from gridloom.llm.subwords import (
    PieceVocabulary,
    decode_pieces,
    load_vocabulary,
    sample_pieces,
)
from gridloom.llm.tokenizing import resolve_vocabulary_path
from tests.comparison import assert_rows
from tests.llm import corpus
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(PIECE_MODEL)


def make_seeds(count):
    return mix(np.arange(count, dtype=np.uint64))


def enumerate_segmentations(text, pieces):
    if not text:
        yield ()
    for piece_id, piece in enumerate(pieces):
        if text.startswith(piece):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(text[len(piece) :], pieces)
            )


@pytest.mark.parametrize("alpha, across_words", [(0, []), (0.5, []), (1, [b"b a"])])
def test_segmentations_are_sampled_in_proportion_to_weight(alpha, across_words):
    pieces = [b" ", b"a", b"b", b"ab", b" a", b"ba", b" aba", *across_words]
    log_probs = np.log(np.random.default_rng(13).uniform(0.05, 0.5, len(pieces) + 256))
    all_pieces = pieces + [bytes([value]) for value in range(256)]
    small_vocab = PieceVocabulary(
        all_pieces, log_probs, range(len(pieces), len(all_pieces))
    )

    sampled = small_vocab.sample(
        pa.array(["abab ab"] * 40_000), make_seeds(40_000), alpha
    )
    counts = Counter(map(tuple, sampled.to_pylist()))
    paths = list(enumerate_segmentations(b" abab ab", pieces))
    weights = np.exp([alpha * log_probs[list(path)].sum() for path in paths])
    assert set(counts) <= set(paths)
    assert [counts[path] / 40_000 for path in paths] == pytest.approx(
        weights / weights.sum(), abs=0.01
    )


@settings(deadline=None)
@given(texts=st.lists(st.none() | st.text() | st.text("the ▁\n"), min_size=1))
def test_encoding_is_lossless_and_batch_independent(vocabulary, texts):
    column = pa.array(texts, pa.string())
    ids = vocabulary.sample(column, make_seeds(len(texts)), 0.2)
    assert vocabulary.decode(ids).to_pylist() == texts
    assert vocabulary.sample(column[-1:], make_seeds(len(texts))[-1:], 0.2) == ids[-1:]


def test_sentencepiece_decodes_sampled_ids(spark, data_dir):
    model = SentencePieceProcessor(model_file=str(resolve_vocabulary_path(PIECE_MODEL)))
    docs = load_documents(spark, data_dir)
    for row in sampled_pieces(spark, data_dir).join(docs, "doc_id").collect():
        assert (
            row.lossless
            and model.decode(row.ids) == row.text
            and row.n_pieces == len(row.ids)
        )


def test_sampling_depends_on_key_and_seed_but_not_partitioning(table, vocabulary):
    docs = table(
        [(n // 2, "internationalization of segmentations " * 3) for n in range(40)],
        DOCS_SCHEMA,
    )
    baseline = sample_pieces(docs, vocabulary).collect()
    assert len({tuple(row.ids) for row in baseline}) == 20
    assert_rows(sample_pieces(docs.repartition(3), vocabulary), baseline)
    assert sample_pieces(docs, vocabulary, seed=1).first().ids != baseline[0].ids


def test_edge_case_rows_round_trip(table, vocabulary):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id")]
    encoded = sample_pieces(
        corpus.with_conflicting_columns(table(rows, DOCS_SCHEMA)), vocabulary
    )
    assert_rows(decode_pieces(encoded, vocabulary).select("doc_id", "decoded"), rows)
    corpus.assert_preserves_other_columns(encoded, "ids")
    assert sample_pieces(table([], DOCS_SCHEMA), vocabulary).collect() == []


def test_decode_skips_control_null_and_out_of_range_ids(vocabulary):
    lone_lead_byte = 3 + 0xC3
    ids = pa.array(
        [[1, 264, None, -5, 10**6, lone_lead_byte, 2], []], pa.list_(pa.int32())
    )
    assert vocabulary.decode(ids).to_pylist() == ["a�", ""]
