"""Lineage truncation using scratch tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, keeps iterative query plans from growing, and gives
the optimizer accurate sizes. Its row count, recorded during the write, later determines whether
it can be broadcast.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from gridloom import folders
from gridloom.plans.concurrency import run_concurrently

# The directories to delete for each open scope, outermost scope first.
_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("scopes", default=())


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named shared directory that is deleted when the application ends."""
    path = (
        f"{get_scratch_root(spark).rstrip('/')}/gridloom-{purpose}-{uuid.uuid4().hex}"
    )
    folders.create_temp_dir(spark, path)
    if scopes := _scopes.get():
        scopes[-1].append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in the block when it exits, not at application exit.

    DataFrames returned by operators inside the block must not be used after it exits.
    """
    created_paths: list[str] = []
    token = _scopes.set((*_scopes.get(), created_paths))
    try:
        yield
    finally:
        _scopes.reset(token)
        for path in filter(folders.is_temporary, created_paths):
            folders.remove_temp_dir(spark, path)


@contextmanager
def outside_scope() -> Iterator[None]:
    """Let scratch directories created in the block outlive the innermost `scratch_scope`."""
    token = _scopes.set(_scopes.get()[:-1])
    try:
        yield
    finally:
        _scopes.reset(token)


@dataclass(frozen=True)
class ScratchTable:
    """An intermediate table in scratch space, with the metrics recorded during its write."""

    frame: DataFrame
    path: str
    rows: int
    metrics: dict[str, Any]

    def select(self, *columns: str) -> ScratchTable:
        """Project the table using SQL expressions, which must preserve the row count."""
        return ScratchTable(
            self.frame.selectExpr(*columns), self.path, self.rows, self.metrics
        )

    def replace(self, next_df: DataFrame, **metrics: str) -> ScratchTable:
        """Store the next iteration's state, then delete this table."""
        next_table = store(next_df, **metrics)
        self.discard()
        return next_table

    def discard(self) -> None:
        """Delete the table's files. DataFrames derived from it must not be evaluated afterwards."""
        folders.remove_temp_dir(self.frame.sparkSession, self.path)


def store(frame: DataFrame, **metrics: str) -> ScratchTable:
    """Write `frame` to scratch space. `metrics` are SQL aggregates computed in the same pass."""
    spark = frame.sparkSession
    path = scratch_folder(spark, "table")
    observed_df, observation = observe(frame, rows="count(*)", **metrics)
    observed_df.write.mode("append").parquet(path)
    stats = dict(observation.get)
    return ScratchTable(
        spark.read.schema(frame.schema).parquet(path), path, stats.pop("rows"), stats
    )


def store_result(
    spark: SparkSession, build: Callable[[], DataFrame], **metrics: str
) -> ScratchTable:
    """Store the DataFrame returned by `build` and delete the intermediate tables it created."""
    with scratch_scope(spark):
        result_df = build()
        with outside_scope():
            return store(result_df, **metrics)


def store_all(*dfs: DataFrame) -> list[ScratchTable]:
    """Write several independent DataFrames to scratch space concurrently."""
    return run_concurrently(dfs[0].sparkSession, *[partial(store, df) for df in dfs])


def discard(*tables: ScratchTable) -> None:
    """Delete the given scratch tables."""
    for table in tables:
        table.discard()


def observe(frame: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach named SQL aggregates that are computed during the next action on the DataFrame."""
    observation = Observation()
    aggregates = [expr(f"{sql} AS `{name}`") for name, sql in metrics.items()]
    return frame.observe(observation, *aggregates), observation


def read_scratch_tables(tables: Sequence[ScratchTable]) -> DataFrame:
    """Read several scratch tables with the same schema in a single scan."""
    first_df = tables[0].frame
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *[table.path for table in tables]
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for the duration of the block, unless the caller has already cached it."""
    storage_level = frame.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield frame
        return
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
