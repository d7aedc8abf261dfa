"""Read and write sparse matrix files: one `i,j,v` line per entry, with extra fields ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions.numeric import finite_sql
from gridloom.functions.parsing import (
    split_leading_fields,
    parse_decimal,
    parse_integer,
)
from gridloom.sources.text import delimited_line_sql, write_lines


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse `line` into `i`, `j` and `v` (null if invalid), setting `valid` if none is null."""
    fields = {
        "i": parse_integer("get(fields, 0)"),
        "j": parse_integer("get(fields, 1)"),
        "v": parse_decimal("get(fields, 2)"),
    }
    return (
        lines.withColumn("fields", split_leading_fields("line", 3))
        .withColumns(fields)
        .selectExpr("* EXCEPT (fields, v)", f"if({finite_sql('v')}, v, NULL) AS v")
        .selectExpr("*", "i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL AS valid")
    )


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read one `(i, j, v)` row per line, without dropping invalid lines or merging duplicates."""
    return parse_entries(spark.read.text(path).toDF("line")).select("i", "j", "v")


def write_matrix(matrix: DataFrame, path: str) -> None:
    """Write `i,j,v` lines in no particular order, leaving null fields empty."""
    write_lines(matrix, delimited_line_sql(["i", "j", "v"]), path)


def read_written_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_matrix`, including values that overflowed to Infinity or NaN."""
    lines = spark.read.text(path).selectExpr("split(value, ',') AS fields")
    return lines.selectExpr(
        "try_cast(fields[0] AS bigint) AS i",
        "try_cast(fields[1] AS bigint) AS j",
        "try_cast(fields[2] AS double) AS v",
    )
