"""Shared fixtures: the Spark session, test tables, and settings that force large-scale plans."""

from __future__ import annotations

import io
import os
from collections.abc import Callable, Iterator
from contextlib import redirect_stdout
from functools import partial
from threading import Lock

import pytest
from pyspark.sql import DataFrame, SparkSession

from gridloom.plans import scratch
from gridloom.plans.limits import MAX_MODEL_ROWS, MIN_HOT_KEY_ROWS
from gridloom.plans.models import local_frame
from gridloom.session import build_session
from tests.settings import settings

pytest.register_assert_rewrite("tests.comparison")

# Simulate a multi-terabyte table: disable broadcast joins and treat every repeated key as hot.
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_HOT_KEY_ROWS: "2",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.log.level": "ERROR",
    }
    session = build_session("gridloom tests", "local[*]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 1
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(local_frame, spark)


@pytest.fixture
def shuffled(spark: SparkSession) -> Iterator[None]:
    """Run the test with salted shuffle joins instead of broadcast joins."""
    with settings(spark, SHUFFLE_JOIN_CONF):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    """Run the test once with broadcast joins and once with shuffle joins."""
    with settings(spark, SHUFFLE_JOIN_CONF if request.param == "shuffled" else {}):
        yield


@pytest.fixture
def huge_models(spark: SparkSession) -> Iterator[None]:
    """Run the test as if any model with more than two rows were too large to fit in memory."""
    with settings(spark, {MAX_MODEL_ROWS: "2"}):
        yield


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Run the test with shuffle joins, leaving the hot-key threshold unchanged."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def stored_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every scratch table that the test writes."""
    plans = []
    original_observe = scratch.observe
    stdout_lock = Lock()

    def capture_plan(df: DataFrame, **metrics: str) -> tuple:
        with stdout_lock, redirect_stdout(io.StringIO()) as buffer:
            df.explain()
        plans.append(buffer.getvalue())
        return original_observe(df, **metrics)

    monkeypatch.setattr(scratch, "observe", capture_plan)
    return plans


@pytest.fixture
def rows_read(spark: SparkSession) -> Callable[[], int]:
    """Return a function that counts the rows Spark has read from files since the test began."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    status_store = context.statusStore()

    def get_job_ids() -> set[int]:
        context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    last_job_id = max(get_job_ids(), default=-1)

    def count_input_records() -> int:
        stage_ids = {
            stage
            for job in get_job_ids()
            if job > last_job_id
            for stage in tracker.getJobInfo(job).stageIds
        }
        tracked_stages = filter(tracker.getStageInfo, stage_ids)
        return sum(
            status_store.lastStageAttempt(stage).inputRecords()
            for stage in tracked_stages
        )

    return count_input_records
