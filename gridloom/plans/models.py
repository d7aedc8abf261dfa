"""Helpers for moving small models between Spark and local memory, subject to size limits."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridloom.plans.limits import MAX_MODEL_ROWS, max_model_rows


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect all rows of `df`, or return None if it exceeds the model row limit."""
    limit = max_model_rows(df.sparkSession)
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def collect_model_rows(df: DataFrame, description: str) -> list[Row]:
    """Collect a model that every task needs in full, raising ValueError above the row limit."""
    rows = collect_if_small(df)
    if rows is None:
        raise ValueError(
            f"too many {description} to hold in memory; see {MAX_MODEL_ROWS}"
        )
    return rows


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so scanning it needs no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_model[Model](spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a model of bounded size, including the code of classes pickled by value."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(model)))


class _PickledPayload:
    """Unpickles as the object in its payload. A plain broadcast pickles classes by reference."""

    def __init__(self, payload: bytes):
        self._payload = payload

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._payload,)
