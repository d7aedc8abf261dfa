"""Restore text files from archive tables that hold one `(line_no, line)` row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.plans.scratch import scratch_folder
from gridloom.sources.text import preserve_bom_sql, write_lines


def restore_text(archive: DataFrame, keep_order: bool = False) -> str:
    """Write the archived lines unchanged to text files in a scratch directory and return its path.

    `keep_order` requires a sort, so set it only when line order matters.
    """
    path = f"{scratch_folder(archive.sparkSession, 'text')}/lines"
    write_lines(archive, "line", path, ["line_no"] if keep_order else [])
    return path


def restore_partitioned_text(archive: DataFrame, column: str) -> str:
    """Like `restore_text`, but partition the output by a string column that may hold any text.

    A leading byte order mark (BOM) is never lost, but may be duplicated when the line is read back.
    """
    path = f"{scratch_folder(archive.sparkSession, 'text')}/lines"
    encoded = archive.selectExpr(
        preserve_bom_sql("line"), f"'x' || hex({column}) AS {column}"
    )
    encoded.write.partitionBy(column).text(path)
    return path


def read_partitioned_text(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read `restore_partitioned_text` output as the decoded partition `column` and `line`."""
    text_df = spark.read.text(path)
    decode_sql = (
        f"string(unhex(substring({column}, 2)))" if column in text_df.columns else "''"
    )
    return text_df.selectExpr(f"{decode_sql} AS {column}", "value AS line")
