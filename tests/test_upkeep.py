"""Tests for incremental table maintenance with late, replayed and interrupted batches."""

from __future__ import annotations

import math
import random
from datetime import datetime

import pytest

from gridloom.jobs.feeds import EdgeTable, MatrixTable
from gridloom.jobs.refresh import ClusterTotals, LabelTable, ProductTable
from gridloom.operators.graph import repair
from gridloom.plans.limits import TABLE_BUCKETS
from gridloom.plans.scratch import store
from gridloom.sources.keyed_table import KeyedTable
from gridloom.sources.tables import MATRIX_SCHEMA, SCHEMAS
from tests import brute_force
from tests.comparison import assert_rows
from tests.files import write_text_file
from tests.settings import settings

EARLY = datetime(2025, 3, 3)
LATE = datetime(2025, 3, 9)
KEY_VALUE_SCHEMA = "key long, value string"
LABELS_SCHEMA = "id long, label long, depth int"


def test_keyed_table_compaction_preserves_rows(spark, table, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=2
    )
    assert_rows(keyed_table.read(), [])
    expected = {1: "a", 2: "b", 3: "c"}
    keyed_table.create(table(expected.items(), KEY_VALUE_SCHEMA))
    for changes in ({1: "d", 4: "e"}, {1: None, 9: None}, {2: None}, {2: "f", 4: None}):
        keyed_table.upsert(
            table(changes.items(), KEY_VALUE_SCHEMA), remove_where="value IS NULL"
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_rows(keyed_table.read(), expected.items())
    assert (tmp_path / "base-00002").exists()
    assert_rows(
        keyed_table.matching(store(table([(2,), (4,)], "key long")), ["key"]),
        [(2, "f")],
    )


def test_single_key_batch_reads_and_rewrites_only_its_bucket(spark, table, tmp_path):
    rows = [(key, "old") for key in range(100)]
    with settings(spark, {TABLE_BUCKETS: "5"}):
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).create(
            table(rows, KEY_VALUE_SCHEMA)
        )
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=1
    )
    matched_df = keyed_table.matching(store(table([(7,)], "key long")), ["key"])
    (bucket,) = {
        path.split("/")[-2] for path in matched_df.inputFiles() if str(tmp_path) in path
    }
    assert_rows(matched_df, [(7, "old")])

    keyed_table.upsert(table([(7, "new")], KEY_VALUE_SCHEMA))
    written_paths = {
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*-00001/bucket*")
    }
    assert written_paths == {f"changes-00001/{bucket}", f"base-00001/{bucket}"}
    assert not any("changes" in path for path in keyed_table.read().inputFiles())
    assert_rows(keyed_table.read(), (dict(rows) | {7: "new"}).items())


def test_keyed_table_ignores_partially_written_and_replayed_versions(
    spark, table, tmp_path
):
    keyed_table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    keyed_table.upsert(table([(1, "first")], KEY_VALUE_SCHEMA), version=0)
    keyed_table.upsert(table([(1, "replayed")], KEY_VALUE_SCHEMA), version=0)
    # Simulate an interrupted write with a corrupt Parquet file.
    write_text_file(tmp_path / "changes-00001", ["cut short"], "part-00000.parquet")
    assert_rows(keyed_table.read(), [(1, "first")])
    keyed_table.upsert(table([(1, "second")], KEY_VALUE_SCHEMA), version=1)
    assert_rows(keyed_table.read(), [(1, "second")])


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_edge_batches_merge_in_any_order(spark, table, tmp_path, order):
    batches = [
        [
            (1, 1, 2, True, LATE, 0),
            (3, 5, 6, False, EARLY, 0),
            *[(4, 1, 3, None, LATE, 0)] * 2,
        ],
        [
            (9, 1, 2, False, EARLY, 1),
            (2, 5, 6, True, EARLY, 1),
            (5, 8, 8, True, LATE, 1),
        ],
    ]
    edge_table = EdgeTable(spark, str(tmp_path))
    for batch_index in order:
        edge_table.create(table([(1, 2), (1, 3), (1, 3), (7, None)], SCHEMAS["edges"]))
        edge_table.merge(table(batches[batch_index], SCHEMAS["edge_changes"]))
    assert_rows(edge_table.read(), [(1, 3, None), (5, 6, 3)])
    assert_rows(edge_table.rejected.read(), [(4, 1, 3, None, LATE, 0)])


def test_late_arriving_update_does_not_restore_deleted_cell(spark, table, tmp_path):
    matrix_table = MatrixTable(spark, str(tmp_path))
    matrix_table.create(
        table([(0, 0, 1), (0, 1, 1), (0, 2, 1), (0, 2, 1)], MATRIX_SCHEMA)
    )
    newer_updates = [
        (1, 0, 0, None, LATE, 0),
        (2, 0, 1, 0.0, LATE, 0),
        (3, 0, 2, math.inf, LATE, 0),
    ]
    matrix_table.merge(table(newer_updates, SCHEMAS["matrix_updates"]))
    matrix_table.merge(table([(4, 0, 0, 7.0, EARLY, 1)], SCHEMAS["matrix_updates"]))
    assert_rows(matrix_table.read(), [(0, 1, 0.0, 2), (0, 2, 2.0, None)])
    assert_rows(matrix_table.rejected.read().select("update_id"), [(3,)])


def test_interrupted_product_refresh_can_be_retried(
    spark, table, tmp_path, monkeypatch
):
    product_table = ProductTable(spark, str(tmp_path))
    product_table.create(
        table([(0, 0, 1), (1, 0, 1), (2, 1, 1)], MATRIX_SCHEMA),
        table([(0, 5, 2), (1, 5, 2), (1, 6, 3)], MATRIX_SCHEMA),
    )
    updates_df = table(
        [(1, 0, 0, None, LATE, 0), (2, 1, 1, -1.0, LATE, 0)], SCHEMAS["matrix_updates"]
    )

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("gridloom.jobs.refresh.multiply_cells", simulate_crash)
        product_table.refresh(updates_df)
    for _ in range(2):
        product_table.refresh(updates_df)
        assert_rows(
            product_table.read(), [(1, 5, 0.0), (1, 6, -3.0), (2, 5, 2.0), (2, 6, 3.0)]
        )
    changes_df = spark.read.parquet(f"{tmp_path}/product/changes-*")
    assert_rows(changes_df.select("i", "j"), [(0, 5), (1, 5), (1, 6)])


def to_change_feed(removed, added):
    changes = [(*edge, True) for edge in removed] + [(*edge, False) for edge in added]
    return [(change_id, *change, LATE, 0) for change_id, change in enumerate(changes)]


@pytest.mark.parametrize("seed", [1, 2])
def test_incremental_label_refresh_matches_full_recompute(spark, table, tmp_path, seed):
    rng = random.Random(seed)
    all_edges = [(rng.randrange(90), rng.randrange(90)) for _ in range(260)]
    old_edges = all_edges[:230]
    added = all_edges[230:]
    removed = rng.sample(all_edges[:230], 45)
    new_edges = [edge for edge in old_edges if edge not in removed] + added
    before, after = (
        brute_force.find_nearest_seeds(edges, range(5), 3)
        for edges in (old_edges, new_edges)
    )
    label_table = LabelTable(spark, str(tmp_path))
    label_table.create(table(before, LABELS_SCHEMA))
    changes_df = table(to_change_feed(removed, added), SCHEMAS["edge_changes"])
    diff_df = label_table.refresh(
        table(old_edges, SCHEMAS["edges"]), changes_df, max_depth=3
    )

    old_labels, new_labels = (
        {vertex: rest for vertex, *rest in rows} for rows in (before, after)
    )
    label_pairs = [
        (n, old_labels.get(n, [None] * 2), new_labels.get(n, [None] * 2))
        for n in range(90)
    ]
    assert (
        old_labels.keys() - new_labels.keys() and new_labels.keys() - old_labels.keys()
    )
    assert_rows(diff_df, [(n, *old, *new) for n, old, new in label_pairs if old != new])
    assert_rows(label_table.read(), after)


def test_leaf_change_does_not_repropagate_labels_from_seeds(
    spark, table, tmp_path, monkeypatch
):
    chain = [(n, n + 1) for n in range(5)]
    candidate_labels = []
    original_offers_along = repair.offers_along

    def spy_offers_along(*args):
        candidate_labels.extend(original_offers_along(*args).collect())
        return original_offers_along(*args)

    monkeypatch.setattr(repair, "offers_along", spy_offers_along)
    label_table = LabelTable(spark, str(tmp_path))
    label_table.create(table(brute_force.find_nearest_seeds(chain, [0]), LABELS_SCHEMA))
    changes_df = table(to_change_feed([(4, 5)], [(4, 9)]), SCHEMAS["edge_changes"])
    diff_df = label_table.refresh(table(chain, SCHEMAS["edges"]), changes_df)
    assert_rows(diff_df, [(5, 0, 5, None, None), (9, None, None, 0, 5)])
    assert candidate_labels == [(9, 0, 5)]


def test_replayed_batch_is_not_double_counted(spark, table, tmp_path):
    centroids_df = table([(0, 0.0, 0.0)], "cid long, x double, y double")
    points_df = table(
        [(0, 0, 1), (0, 0, 1), (6, 3, 2), (2, 1, 3)], "x double, y double, batch_no int"
    )
    totals = ClusterTotals(spark, str(tmp_path))
    totals.record(points_df.filter("batch_no = 2"), centroids_df)
    totals.merge()
    totals.record(points_df.filter("batch_no <= 2"), centroids_df)

    restarted_totals = ClusterTotals(spark, str(tmp_path))
    restarted_totals.record(points_df, centroids_df)
    restarted_totals.merge()
    restarted_totals.merge()
    assert_rows(restarted_totals.centroids(), [(0, 2.0, 1.0, 4, 3)])
