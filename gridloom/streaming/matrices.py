"""Streaming jobs over matrix entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gridloom.operators.matrix.cells import to_cells
from gridloom.operators.matrix.product import multiply_cells
from gridloom.plans.scratch import store
from gridloom.sources.keyed_table import KeyedTable
from gridloom.sources.tables import MATRIX_SCHEMA
from gridloom.streaming.inbox import build_foreach_batch_writer


class IncrementalMatrixProduct:
    """Maintains the product of a streaming left matrix and a static `right` matrix.

    The product is linear in the left matrix, so each batch is multiplied independently and the
    result is added to the affected cells. The persisted product is the job's only state.
    """

    def __init__(self, right: DataFrame, path: str):
        self._product = KeyedTable(
            right.sparkSession, f"{path}/product", MATRIX_SCHEMA, ["i", "j"]
        )
        self._right = store(to_cells(right))
        self._path = path

    def writer(self, entries: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of `(i, j, v)` rows."""
        return build_foreach_batch_writer(entries, self._path, self._add)

    def read(self) -> DataFrame:
        """Return the `(i, j, v)` cells of the current product."""
        return self._product.read()

    def _add(self, entries: DataFrame, batch_id: int) -> None:
        if self._product.has_version(batch_id):
            return
        batch_cells = store(to_cells(entries)).frame
        deltas = multiply_cells(batch_cells, self._right.frame, self._right.rows)
        existing = self._product.matching(
            store(batch_cells.select("i").distinct()), ["i"]
        )
        joined = deltas.join(
            existing.withColumnRenamed("v", "held"), ["i", "j"], "left"
        )
        self._product.upsert(
            joined.selectExpr("i", "j", "v + coalesce(held, 0) AS v"), version=batch_id
        )
