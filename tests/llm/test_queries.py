"""Tests for the exact corpus queries against reference SQL and for the end-to-end pipeline."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gridloom.llm import queries, queries_sql
from gridloom.plans.scratch import store
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUERY_SQL_PAIRS = [
    (queries.balanced_shards, queries_sql.BALANCED_SHARDS),
    (queries.embedding_duplicates, queries_sql.EMBEDDING_DUPLICATES),
    (queries.text_duplicates, queries_sql.TEXT_DUPLICATES),
    (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
]


@pytest.fixture(scope="module")
def tables(data_dir, tmp_path_factory):
    """Extend the input tables with edge-case texts and vectors, and near-duplicate vectors."""
    output_dir = tmp_path_factory.mktemp("corpus")
    docs, vectors = (
        pq.read_table(f"{data_dir}/{n}.parquet") for n in ("documents", "embeddings")
    )
    sample = np.array(vectors["embedding"][:20].to_pylist() * 3)
    noisy = sample + 0.3 * sample.std() * np.random.default_rng(14).normal(
        size=sample.shape
    )
    extra_vectors = [*noisy.tolist(), None, [0.0] * 64, [None] * 64, [np.inf] * 64]
    for name, base_table, rows in (
        (
            "documents",
            docs,
            [
                {"doc_id": ~n, "text": text}
                for n, text in enumerate(EDGE_CASE_TEXTS * 2)
            ],
        ),
        (
            "embeddings",
            vectors,
            [
                {"vec_id": ~n, "embedding": vector}
                for n, vector in enumerate(extra_vectors)
            ],
        ),
    ):
        combined = pa.concat_tables(
            [base_table, pa.Table.from_pylist(rows, base_table.schema)]
        )
        pq.write_table(combined, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "query, sql", QUERY_SQL_PAIRS, ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS]
)
def test_query_matches_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), sql, tables)


def test_pipeline_packs_deduplicated_documents(spark, tables):
    packed = corpus_pipeline.run(spark, tables).collect()
    texts = dict(
        queries.load_documents(spark, tables).select("doc_id", "text").collect()
    )
    retained_texts = [texts[row.doc_id] for row in packed if row.piece == 0]
    assert 0.8 * len(texts) < len(retained_texts) == len(set(retained_texts))
    assert max(row.offset + row.length for row in packed) == queries.SEQUENCE_TOKENS


def test_each_stage_processes_previous_stage_output(spark, table):
    base_text = " ".join(f"word{letter}{n}" for letter in "abc" for n in range(30))
    suffix = "and then she left the room without another word."
    text_with_quote = f"She said: {base_text[:197]} {suffix}"
    texts = [
        base_text,
        f"{base_text} End.",
        text_with_quote,
        base_text[:197],
        "Short and clean.",
        "1 2 3",
        None,
    ]
    rows = [(n, text, "en" if n else None, None, 0) for n, text in enumerate(texts)]
    docs, ids_by_stage = (
        corpus.with_conflicting_columns(table(rows, DOCUMENTS_SCHEMA)),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        schema, docs = docs.dtypes, store(stage(spark, docs, "")).frame
        assert docs.dtypes == schema
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_by_stage == [[0, 1, 2, 3, 4], [0, 2, 3, 4], [0, 2, 4]]
    expected = [(0, base_text, 0), (2, f"She said: {suffix}", 58), (4, texts[4], 0)]
    assert_rows(docs.select("doc_id", "text", "n_chars"), expected)
    corpus.assert_preserves_other_columns(docs)
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert len(packed) == 3 and len({row.sequence_id for row in packed}) == 1


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_every_stage_handles_empty_input(spark, table, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, table([], DOCUMENTS_SCHEMA), ""
        ).collect()
        == []
    )
