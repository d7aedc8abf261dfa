"""Tests that streaming jobs are idempotent when a micro-batch is replayed after a post-write crash."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from gridloom.plans.limits import MAX_MODEL_ROWS
from gridloom.sources.keyed_table import KeyedTable
from gridloom.sources.tables import MATRIX_SCHEMA, SCHEMAS
from gridloom.streaming.graphs import EdgeStateTracker, VertexLabelTracker
from gridloom.streaming.inbox import (
    run_available_now,
    read_text_stream,
    read_parquet_stream,
)
from gridloom.streaming.matrices import IncrementalMatrixProduct
from gridloom.streaming.points import (
    DailyClusterAggregator,
    DecayingKMeans,
    PointAssigner,
)
from tests import brute_force
from tests.comparison import assert_rows
from tests.files import write_text_file
from tests.settings import settings

LONG_AGO = datetime(2001, 1, 1, 23, 59)
RECENTLY = datetime(2025, 3, 9)


@pytest.fixture
def run_with_crash(monkeypatch):
    """Return a runner that crashes a job before its checkpoint is committed, then restarts it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("made-up crash")

        return original_foreach_batch(writer, process_then_fail)

    def run(job, stream_df):
        with monkeypatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                run_available_now(job.writer(stream_df))
        run_available_now(job.writer(stream_df))

    return run


@pytest.fixture
def deliver(spark, table, tmp_path):
    """Return a helper that appends rows to the source directory and returns a stream over it."""

    def append_rows(rows, schema):
        table(rows, schema).write.mode("append").parquet(f"{tmp_path}/inbox")
        return read_parquet_stream(spark, f"{tmp_path}/inbox", schema)

    return append_rows


@pytest.fixture
def centroids(table):
    return table([(0, 0.0, 0.0), (1, 10.0, 0.0)], "cid long, x double, y double")


def test_every_line_is_assigned_or_quarantined_exactly_once(
    spark, centroids, tmp_path, run_with_crash
):
    job = PointAssigner(centroids, f"{tmp_path}/job")
    for name in ("first", "second"):
        # The last line is intentionally malformed.
        write_text_file(tmp_path / "inbox", ["5,0", "9,0", name], name)
        run_with_crash(job, read_text_stream(spark, f"{tmp_path}/inbox"))
    assert_rows(job.read(), [(5.0, 0.0, 0), (9.0, 0.0, 1)] * 2)
    assert_rows(job.quarantine.load_all().select("line"), [("first",), ("second",)])


@pytest.mark.parametrize("model_limit", ["1", "100"])
def test_late_arriving_point_is_aggregated_by_event_date(
    spark, centroids, tmp_path, deliver, run_with_crash, model_limit
):
    with settings(spark, {MAX_MODEL_ROWS: model_limit}):
        job = DailyClusterAggregator(centroids, f"{tmp_path}/job")
    schema = "x double, y double, seen_at timestamp_ntz"
    run_with_crash(
        job, deliver([(1, 0, LONG_AGO), (9, 0, RECENTLY), (1, 0, None)], schema)
    )
    run_with_crash(job, deliver([(3, 0, LONG_AGO), (None, 0, RECENTLY)], schema))
    expected = [
        (date(2001, 1, 1), 0, 2, 2.0, 0.0, 2.0),
        (date(2025, 3, 9), 1, 1, 9.0, 0.0, 1.0),
    ]
    assert_rows(job.read(), expected)


def test_model_decay_is_applied_once_per_batch(
    centroids, tmp_path, deliver, run_with_crash
):
    job = DecayingKMeans(centroids, f"{tmp_path}/job")
    schema = "x double, y double, batch_no int"
    run_with_crash(
        job, deliver([(4, 0, 5), (None, 0, 3), (1, 0, -2), (3, 0, -2)], schema)
    )
    assert_rows(job.read(), [(0, 3.0, 0.0, 2.0), (1, 10.0, 0.0, 0.0)])
    run_with_crash(job, deliver([(12, 0, 9)], schema))
    assert_rows(job.read(), [(0, 3.0, 0.0, 1.0), (1, 12.0, 0.0, 1.0)])

    with pytest.raises(
        StreamingQueryException, match="delivery 5 arrived after its turn"
    ):
        run_available_now(job.writer(deliver([(1, 0, 5)], schema)))


def test_redelivered_changes_are_deduplicated(spark, tmp_path, deliver, run_with_crash):
    job = EdgeStateTracker(spark, f"{tmp_path}/job")
    delete_event = (1, 7, 8, True, RECENTLY, 0)
    run_with_crash(job, deliver([delete_event, delete_event], SCHEMAS["edge_changes"]))
    second_batch = [
        delete_event,
        (2, 7, 8, False, LONG_AGO, 1),
        (3, 7, 8, False, None, 1),
    ]
    run_with_crash(job, deliver(second_batch, SCHEMAS["edge_changes"]))
    assert_rows(job.read(), [(7, 8, False, 1, 2)])


def test_logged_but_unapplied_change_is_recovered_on_restart(
    spark, tmp_path, deliver, monkeypatch
):
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise InterruptedError("made-up crash")

    job = EdgeStateTracker(spark, f"{tmp_path}/job")
    stream_df = deliver([(1, 7, 8, False, RECENTLY, 0)], SCHEMAS["edge_changes"])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        run_available_now(job.writer(stream_df))
    run_available_now(job.writer(stream_df))
    assert_rows(job.read(), [(7, 8, True, 1, 1)])


def test_labels_match_brute_force_after_every_batch(
    table, tmp_path, deliver, run_with_crash
):
    job = VertexLabelTracker(
        table([(5,), (1,), (-1,)], "id long"), f"{tmp_path}/job", max_depth=4
    )
    chain = [
        (5, 10),
        (10, 11),
        (11, 12),
        (12, 13),
        (13, 14),
        (14, 15),
        (15, 1),
        (-1, 10),
    ]
    shortcut = [(5, 12)]
    tied_seed_edges = [(1, 12), (1, None)]
    deep_edges = [(14, 20), (20, 21)]
    cumulative_edges = []
    for batch in (chain, shortcut, tied_seed_edges, deep_edges):
        cumulative_edges += batch
        run_with_crash(job, deliver(batch, SCHEMAS["edges"]))
        seeds = {5, 1} & {src for src, _ in cumulative_edges}
        assert_rows(
            job.read(), brute_force.find_nearest_seeds(cumulative_edges, seeds, 4)
        )


def test_entries_for_same_cell_are_summed_across_batches(
    table, tmp_path, deliver, run_with_crash
):
    job = IncrementalMatrixProduct(
        table([(0, 5, 2), (1, 6, 3)], MATRIX_SCHEMA), f"{tmp_path}/job"
    )
    run_with_crash(job, deliver([(9, 0, 1), (9, 1, 1)], MATRIX_SCHEMA))
    run_with_crash(job, deliver([(9, 0, -1), (9, 1, None), (8, 1, 2)], MATRIX_SCHEMA))
    assert_rows(job.read(), [(9, 5, 0.0), (9, 6, 3.0), (8, 6, 6.0)])
