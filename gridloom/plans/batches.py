"""Dense arithmetic on Arrow batches, for the few statistics that are hard to express in SQL."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridloom.plans.models import register_module_by_value

register_module_by_value(__name__)


def columns_as_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Stack numeric columns into a matrix. The columns must not contain nulls."""
    return np.column_stack([column.to_numpy() for column in batch.columns])


def lists_as_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert a column of arrays, all of length `width`, to a matrix with one row per array."""
    return list_array.flatten().to_numpy().reshape(-1, width)


def sum_over_batches(
    df: DataFrame,
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum a fixed-shape statistic over all rows, aggregating per partition before the shuffle."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(statistic, batches), np.zeros(shape)).ravel()
        yield pa.record_batch(
            {"slot": np.arange(partial_sum.size), "value": partial_sum}
        )

    partial_sums = df.mapInArrow(sum_partition, "slot long, value double")
    total = np.zeros(shape)
    for index, value in partial_sums.groupBy("slot").sum("value").collect():
        total.flat[index] = value
    return total
