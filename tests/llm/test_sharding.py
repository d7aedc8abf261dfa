"""Tests for splitting documents into contiguous shards balanced by byte size."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest

from gridloom.llm.sharding import assign_shards, write_shards
from tests.comparison import assert_rows
from tests.llm import corpus
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS


def assert_contiguous_offsets(rows, num_shards):
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    sizes = [len((row.text or "").encode()) + 8 for row in rows]
    assert [row["size"] for row in rows] == sizes
    assert [row.byte_offset for row in rows] == [0, *accumulate(sizes)][:-1]
    row_counts, shard_bytes = Counter(), Counter()
    for row in rows:
        assert row.slot == row_counts[row.shard] and 0 <= row.shard < num_shards
        row_counts[row.shard] += 1
        shard_bytes[row.shard] += row["size"]
    assert all(
        abs(shard_bytes[shard] - sum(sizes) / num_shards) <= max(sizes)
        for shard in range(num_shards)
    )
    return rows


def test_shards_follow_sort_order_with_skewed_key(table):
    rng = random.Random(1)
    rows = [
        (n, "é" * rng.randrange(200), rng.choice(["a", "a", "b", None]))
        for n in range(3000)
    ]
    docs = table(rows, f"{DOCS_SCHEMA}, source string").repartition(5)
    sharded_rows = assert_contiguous_offsets(
        assign_shards(docs, 7, ["source", "doc_id"]).collect(), 7
    )
    sort_keys = [(row.source or "", row.doc_id) for row in sharded_rows]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == 3000


@pytest.mark.parametrize("shards", [1, 50])
def test_assigns_slots_to_edge_case_and_duplicate_rows(table, shards):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, None),
        *[(2**63 - 1, "twice")] * 2,
    ]
    result = assign_shards(
        corpus.with_conflicting_columns(table(rows, DOCS_SCHEMA)), shards
    )
    sharded_rows = assert_contiguous_offsets(result.collect(), shards)
    assert_rows([row[:2] for row in sharded_rows], rows)
    assert sharded_rows[0].doc_id is None
    corpus.assert_preserves_other_columns(
        result, "size", "shard", "slot", "byte_offset"
    )


def test_empty_input_produces_no_shards(table):
    assert assign_shards(table([], DOCS_SCHEMA), 3).collect() == []


def test_shuffles_once_without_python_udfs_and_partitions_output_by_shard(
    spark, table, tmp_path
):
    sharded = assign_shards(table([(n, "text") for n in range(6)], DOCS_SCHEMA), 3)
    plan = corpus.get_physical_plan(sharded)
    assert (
        plan.count("Exchange") == 1 and "Python" not in plan and "from_json" not in plan
    )
    write_shards(sharded, f"{tmp_path}/shards")
    middle_shard = spark.read.parquet(f"{tmp_path}/shards/shard=1")
    assert_rows(middle_shard.select("doc_id", "slot"), [(2, 0), (3, 1)])
