"""Input profiling and output size estimation for matrix multiplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.operators.matrix.cells import VALID_ENTRY_SQL, sum_cells, usable_entries
from gridloom.plans.joins import lookup_join
from gridloom.plans.models import local_frame
from gridloom.plans.scratch import store

_NULL_WHEN_EMPTY = {"max_i", "max_j", "widest_row", "tallest_col"}


def profile_matrices(left: DataFrame, right: DataFrame) -> DataFrame:
    """Report shape, data quality, skew and norm in one row per `operand`: M (left) and N (right).

    `unmatched` counts the cells whose join key is missing from the other matrix, and which
    therefore do not contribute to the product.
    """
    entries = left.selectExpr("'M' AS operand", "i", "j", "v").union(
        right.selectExpr("'N'", "i", "j", "v")
    )
    quality_stats = entries.groupBy("operand").agg(
        expr("count(*) AS entries"),
        expr(f"count_if(NOT ({VALID_ENTRY_SQL})) AS ignored"),
    )
    index_stats = (
        sum_cells(usable_entries(entries), ["operand"])
        .selectExpr("operand", "v", "stack(2, true, i, false, j) AS (is_row, at)")
        .groupBy("operand", "is_row", "at")
        .agg(
            expr("count(*) AS n"),
            expr("count_if(v = 0) AS zeros"),
            expr("sum(v * v) AS squares"),
        )
        .selectExpr("*", "is_row = (operand = 'N') AS is_shared")
        .selectExpr("*", "count(*) OVER (PARTITION BY is_shared, at) = 1 AS is_alone")
    )
    matrix_stats = index_stats.groupBy("operand").agg(
        expr("sum(n) FILTER (WHERE is_row) AS cells"),
        expr("sum(zeros) FILTER (WHERE is_row) AS zero_cells"),
        expr("count_if(is_row) AS used_rows"),
        expr("count_if(NOT is_row) AS used_cols"),
        expr("max(at) FILTER (WHERE is_row) AS max_i"),
        expr("max(at) FILTER (WHERE NOT is_row) AS max_j"),
        expr("max(n) FILTER (WHERE is_row) AS widest_row"),
        expr("max(n) FILTER (WHERE NOT is_row) AS tallest_col"),
        expr("sqrt(sum(squares) FILTER (WHERE is_row)) AS norm"),
        expr("sum(n) FILTER (WHERE is_shared AND is_alone) AS unmatched"),
    )
    operands = local_frame(left.sparkSession, [("M",), ("N",)], "operand string")
    report = operands.join(quality_stats, "operand", "left").join(
        matrix_stats, "operand", "left"
    )
    return report.fillna(
        0, [name for name in report.columns if name not in _NULL_WHEN_EMPTY]
    )


def estimate_product_size(
    left: DataFrame, right: DataFrame, precision: int = 11
) -> DataFrame:
    """Return one row with a matrix product's exact `terms` count and estimated `cells` count.

    Both matrices must be in cell form. A product row has the columns of all the right rows it joins
    to, so its size is estimated from a union of HyperLogLog sketches. The cost is linear in the
    input size, regardless of the product's density. Both counts are decimals, since they can
    overflow 64 bits long before the input sizes do.
    """
    sketched = right.groupBy(expr("i AS j")).agg(
        expr("count(*) AS n"), expr(f"hll_sketch_agg(j, {precision}) AS sketch")
    )
    sketches = store(sketched, width="coalesce(avg(length(sketch)), 0)")
    joined = lookup_join(
        left.select("i", "j"),
        sketches.frame,
        "j",
        rows=sketches.rows,
        payload_bytes=sketches.metrics["width"],
    )
    estimate_sql = "hll_sketch_estimate(hll_union_agg(sketch))"
    product_rows = joined.groupBy("i").agg(
        expr("sum(n) AS terms"),
        expr(f"least(sum(n), greatest(max(n), {estimate_sql})) AS cells"),
    )
    return product_rows.selectExpr(
        *[
            f"coalesce(sum(CAST({name} AS decimal(28))), 0) AS {name}"
            for name in ("terms", "cells")
        ]
    )
