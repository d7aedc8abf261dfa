"""Multiplication of two sparse matrices stored in text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom import folders
from gridloom.operators.matrix.product import matrix_multiply
from gridloom.plans.scratch import scratch_scope
from gridloom.sources.matrices import read_matrix, read_written_matrix, write_matrix


def run_multiply(spark: SparkSession, left: str, right: str, output: str) -> DataFrame:
    """Multiply two sparse matrices and write the product as i,j,v lines.

    Returns `(i, j, v)` read back from the output. Cells that overflow are Infinity or NaN in both
    the files and the returned DataFrame.
    """
    folders.require_path_absent(spark, output)
    with scratch_scope(spark):
        write_matrix(
            matrix_multiply(read_matrix(spark, left), read_matrix(spark, right)), output
        )
    return read_written_matrix(spark, output)
