"""Matrix completion: predict missing cells from low-rank row and column factors.

The factors are fitted by alternating least squares (ALS). Each row's or column's normal equations
are plain sums, so even a heavily skewed column is aggregated across many tasks, and indices may
use all 64 bits. MLlib's ALS supports neither.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.arguments import require_positive
from gridloom.functions.numeric import double_sql
from gridloom.operators.matrix.blocks import block_schema, random_block
from gridloom.plans.batches import columns_as_matrix
from gridloom.plans.joins import HotKeys, RepeatedLookupJoin, lookup_join
from gridloom.plans.models import register_module_by_value
from gridloom.plans.scratch import store

register_module_by_value(__name__)


@dataclass(frozen=True)
class Factors:
    """A model that predicts `mean` plus the row and column biases plus their factors' dot product.

    `rows` is `(i, offset, w0, w1, ...)` and `columns` is `(j, offset, w0, w1, ...)`, where `offset`
    is the bias term.
    """

    mean: float
    rows: DataFrame
    columns: DataFrame

    def predict(self, cells: DataFrame) -> DataFrame:
        """Add a `predicted` column to `(i, j, ...)` rows. An unseen index contributes zero."""
        factor_cols = self.rows.columns[1:]
        joined = cells
        for index_col, factors in (("i", self.rows), ("j", self.columns)):
            prefixed = factors.toDF(
                index_col, *[f"{index_col}_{name}" for name in factor_cols]
            )
            joined = lookup_join(
                joined,
                prefixed,
                index_col,
                "left",
                rows=factors.count(),
                skewed_like=cells,
            )
        terms = [
            "i_offset",
            "j_offset",
            *[f"i_{name} * j_{name}" for name in factor_cols[1:]],
        ]
        prediction_sql = " + ".join(
            [double_sql(self.mean), *[f"coalesce({term}, 0)" for term in terms]]
        )
        return joined.selectExpr(*cells.columns, f"{prediction_sql} AS predicted")


def factorize(
    cells: DataFrame, rank: int = 3, sweeps: int = 4, shrinkage: float = 2.0
) -> Factors:
    """Fit `rank` latent factors and a bias per row and per column to the observed cells.

    `shrinkage` is the L2 regularization strength, expressed as an equivalent number of cells. It is
    independent of the scale of the values.
    """
    require_positive(rank=rank, sweeps=sweeps, shrinkage=shrinkage)
    observed = store(cells, mean="avg(v)", spread="stddev_pop(v)")
    mean = _round_mantissa(observed.metrics["mean"] or 0)
    stddev = _round_mantissa(observed.metrics["spread"] or 1)
    zscore_sql = f"(v - {double_sql(mean)}) / {double_sql(stddev)} AS v"
    standardized = observed.frame.selectExpr("i", "j", zscore_sql)

    initial_factors = random_block(standardized.select("j").distinct(), rank)
    col_factors = store(initial_factors.selectExpr("j", "0D AS offset", "* EXCEPT (j)"))
    hot_keys = {
        index_col: HotKeys(standardized, [index_col], observed.rows)
        for index_col in "ij"
    }
    with RepeatedLookupJoin(standardized, "i") as row_join, RepeatedLookupJoin(
        standardized, "j"
    ) as col_join:
        for sweep in range(1, sweeps + 1):
            with_col_factors = col_join.join(col_factors.frame, rows=col_factors.rows)
            row_factors = store(
                _solve_least_squares(
                    with_col_factors, "i", hot_keys["i"], rank, shrinkage
                )
            )
            with_row_factors = row_join.join(row_factors.frame, rows=row_factors.rows)
            col_factors = col_factors.replace(
                _solve_least_squares(
                    with_row_factors, "j", hot_keys["j"], rank, shrinkage
                )
            )
            if sweep < sweeps:
                row_factors.discard()
    observed.discard()

    rescale_exprs = [f"offset * {double_sql(stddev)} AS offset"]
    rescale_exprs += [f"w{n} * {double_sql(stddev**0.5)} AS w{n}" for n in range(rank)]
    return Factors(
        float(mean),
        row_factors.frame.selectExpr("i", *rescale_exprs),
        col_factors.frame.selectExpr("j", *rescale_exprs),
    )


def _solve_least_squares(
    cells: DataFrame, index_col: str, hot_keys: HotKeys, rank: int, shrinkage: float
) -> DataFrame:
    """Solve for the bias and factors per `index_col`, given cells joined to the fixed side's.

    Cells are shuffled with their factors, which are far fewer than the factors' pairwise products.
    """
    factor_cols = ["offset", *[f"w{n}" for n in range(rank)]]
    features = ["1D", *factor_cols[1:]]
    upper = np.triu_indices(rank + 1)
    sum_exprs = [f"sum({feature} * v)" for feature in features]
    sum_exprs += [f"sum({features[a]} * {features[b]})" for a, b in zip(*upper)]

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = columns_as_matrix(batch.drop_columns(index_col))
            rhs, products = np.split(totals, [rank + 1], axis=1)
            gram = np.zeros((len(batch), rank + 1, rank + 1))
            gram[:, upper[0], upper[1]] = gram[:, upper[1], upper[0]] = products
            solutions = np.linalg.solve(
                gram + shrinkage * np.eye(rank + 1), rhs[..., None]
            )
            yield pa.record_batch(
                [batch[index_col], *_round_mantissa(solutions[..., 0].T)],
                [index_col, *factor_cols],
            )

    agg_exprs = [expr(f"{sql} AS s{n}") for n, sql in enumerate(sum_exprs)]
    centred = cells.selectExpr(index_col, "v - offset AS v", *factor_cols[1:])
    equations = hot_keys.aggregate(
        centred, lambda df: df.groupBy(index_col).agg(*agg_exprs)
    )
    return equations.mapInArrow(solve_batches, block_schema(index_col, factor_cols))


def _round_mantissa(values: np.ndarray | float) -> np.ndarray:
    """Round the mantissa to 24 bits so that summation order does not affect later iterations."""
    mantissa, exponent = np.frexp(values)
    return np.ldexp(np.round(mantissa * 2**24), exponent - 24)
