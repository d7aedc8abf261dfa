"""Column similarity for a tall sparse matrix with unique `(i, j)` keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.operators.matrix.cells import transpose
from gridloom.operators.matrix.product import matrix_join
from gridloom.plans.fanout import many_to_many
from gridloom.plans.joins import lookup_join
from gridloom.plans.ranking import top_n_per_group
from gridloom.plans.scratch import store


def compute_gram_matrix(cells: DataFrame) -> DataFrame:
    """Return the upper triangle of the Gram matrix A'A as `(a, b, v, shared_rows)`."""
    matrix = store(cells)
    return (
        matrix_join(
            transpose(matrix.frame), matrix.frame, right_rows=matrix.rows, in_cells=True
        )
        .filter("i <= j")
        .groupBy(expr("i AS a"), expr("j AS b"))
        .agg(expr("sum(mv * nv) AS v"), expr("count(*) AS shared_rows"))
    )


def find_similar_columns(cells: DataFrame, count: int = 5) -> DataFrame:
    """Return `(j, place, other, cosine)` for each column's top `count` positive cosine matches.

    Similarities are compared at nine decimal places, so that ties are broken by smallest index
    rather than by floating-point error.
    """
    matrix = store(cells.filter("v <> 0"))
    norms = store(matrix.frame.groupBy("j").agg(expr("sqrt(sum(v * v)) AS length")))
    with_norms = lookup_join(matrix.frame, norms.frame, "j", rows=norms.rows)
    candidates = with_norms.selectExpr(
        "i", "j AS other", "v AS other_v", "length AS other_length"
    )
    similarities = (
        many_to_many(with_norms, candidates, "i", cluster_by="j")
        .filter("j < other")
        .groupBy("j", "other")
        .agg(expr("try_divide(sum(v * other_v), max(length * other_length)) AS cosine"))
        .filter("cosine > 0")
    )
    mirrored = similarities.selectExpr(
        "stack(2, j, other, other, j) AS (j, other)", "cosine"
    )
    top_matches = top_n_per_group(
        mirrored, ["j"], "floor(cosine * 1e9D + 0.5D) DESC, other", count
    )
    return top_matches.select("j", "place", "other", "cosine")
