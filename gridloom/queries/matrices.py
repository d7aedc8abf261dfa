"""Products and summaries of the matrix tables M (left) and N (right)."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions.numeric import double_sql
from gridloom.operators.clustering.sparse_rows import kmeans_sparse_rows
from gridloom.operators.matrix import (
    cells,
    columns,
    completion,
    product,
    profile,
    spectrum,
)
from gridloom.operators.matrix.least_squares import (
    find_densest_column,
    fit_ridge_regression,
)
from gridloom.plans.concurrency import run_concurrently
from gridloom.plans.scratch import scratch_folder, store_all
from gridloom.queries.inputs import load_matrix_cells, load_matrix_entries
from gridloom.sources.matrices import read_written_matrix, write_matrix
from gridloom.sources.tables import load_table, save_table

# Hold out 10% of the cells to test the factorization. The inner pmod calls prevent overflow.
_HELD_OUT = "pmod(pmod(i, 10) + pmod(j, 10), 10) = 0"


def partial_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partial products of raw entries in M * N, to trace a cell to its terms."""
    left, right = load_matrix_entries(spark, data_dir)
    return product.partial_products(
        product.matrix_join(left, right, right_rows=right.count())
    )


def matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both matrices: dimensions, invalid entries, skew, norm and unmatched cells."""
    return profile.profile_matrices(*load_matrix_entries(spark, data_dir))


def product_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the partial product and output cell counts of M * N, M^T * M and M * M^T."""
    m, n = (stored.frame for stored in store_all(*_load_operand_cells(spark, data_dir)))
    operands = {
        "mn": (m, n),
        "mtm": (cells.transpose(m), m),
        "mmt": (m, cells.transpose(m)),
    }

    def estimate_size(name: str) -> DataFrame:
        return profile.estimate_product_size(*operands[name]).selectExpr(
            f"'{name}' AS product",
            "try_cast(terms AS bigint) AS terms",
            "try_cast(cells AS bigint) AS cells",
        )

    estimates = run_concurrently(
        spark, *[partial(estimate_size, name) for name in operands]
    )
    return reduce(DataFrame.union, estimates)


def matrix_symmetrize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetrize N by averaging it with its transpose."""
    return cells.symmetrize(
        cells.usable_entries(load_table(spark, data_dir, "matrix_n"))
    )


def matrix_vector_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply M by the row sums of N, giving a checksum for each row of M * N."""
    left, right = map(cells.usable_entries, load_matrix_entries(spark, data_dir))
    return product.matrix_vector_product(left, cells.row_sums(right))


def matrix_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix (pairwise dot products) of M's columns."""
    return columns.compute_gram_matrix(load_matrix_cells(spark, data_dir))


def column_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of each column of M by cosine similarity."""
    return columns.find_similar_columns(load_matrix_cells(spark, data_dir))


def matrix_chain_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute M * N * N, write it as `i,j,v` lines and read it back without precision loss."""
    m, n = _load_operand_cells(spark, data_dir)
    output_path = f"{scratch_folder(spark, 'chain')}/product"
    write_matrix(product.chain_product(m, n, n), output_path)
    return read_written_matrix(spark, output_path)


def matrix_product_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cells by value in each row of M * N."""
    return product.top_cells_per_row(
        product.multiply_cells(*_load_operand_cells(spark, data_dir))
    )


def matrix_masked_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute M * N only at the coordinates present in M."""
    return product.masked_product(*_load_operand_cells(spark, data_dir))


def matrix_min_plus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min-plus product: the minimum of M[i, k] + N[k, j] over k for each cell."""
    return product.min_plus_product(
        *map(cells.usable_entries, load_matrix_entries(spark, data_dir))
    )


def matrix_power_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate M's largest singular value and right singular vector with ten power iterations."""
    return spectrum.power_iteration(load_matrix_cells(spark, data_dir))


def matrix_truncated_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute M's five largest singular values and their right singular vectors."""
    return spectrum.truncated_svd(load_matrix_cells(spark, data_dir))


def matrix_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge regression weights that predict M's densest column from its other columns."""
    matrix = load_matrix_cells(spark, data_dir)
    return fit_ridge_regression(matrix, find_densest_column(matrix))


def matrix_row_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster M's rows with five k-means iterations, initialized from its first eight rows."""
    return kmeans_sparse_rows(load_matrix_cells(spark, data_dir))


def matrix_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorize M's training cells, save the factors and predict the held-out cells."""
    matrix = load_matrix_cells(spark, data_dir)
    work_dir = scratch_folder(spark, "factors")
    factors = completion.factorize(matrix.filter(f"NOT ({_HELD_OUT})"))
    row_factors = factors.rows.selectExpr("*", f"{double_sql(factors.mean)} AS mean")
    run_concurrently(
        spark,
        lambda: save_table(row_factors, f"{work_dir}/rows"),
        lambda: save_table(factors.columns, f"{work_dir}/columns"),
    )
    return factors.predict(matrix.filter(_HELD_OUT))


def _load_operand_cells(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [cells.to_cells(entries) for entries in load_matrix_entries(spark, data_dir)]
