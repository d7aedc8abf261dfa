"""Tests that corpus queries return the same rows after repeated loss of shuffle output."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from gridloom.llm import queries
from tests.comparison import assert_rows

SHUFFLE_QUERIES = [
    queries.balanced_shards,
    queries.embedding_duplicates,
    queries.text_duplicates,
    queries.repeated_passages,
    queries.packed_sequences,
    queries.language_model_scores,
    queries.predicted_languages,
]


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate losing the only worker once per job, invalidating all of its shuffle files."""
    jvm_context = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    host = jvm_context.env().blockManager().blockManagerId().host()

    def inject_worker_failures() -> set[int]:
        affected_jobs: set[int] = set()
        while not stop_event.wait(0.02):
            if new_jobs := set(tracker.getActiveJobsIds()) - affected_jobs:
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "made up for the test"
                )
                affected_jobs |= new_jobs
        return affected_jobs

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result()


@pytest.mark.parametrize(
    "query", SHUFFLE_QUERIES, ids=[query.__name__ for query in SHUFFLE_QUERIES]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_dir, query):
    expected = query(spark, data_dir).collect()
    with losing_shuffle_output(spark):
        assert_rows(query(spark, data_dir), expected)
