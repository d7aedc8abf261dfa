"""Validate input files before a long run, using the same rules as the readers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gridloom import folders
from gridloom.functions.parsing import blank_sql
from gridloom.plans.ranking import with_position
from gridloom.plans.scratch import store
from gridloom.sources.graphs import parse_adjacency
from gridloom.sources.matrices import parse_entries
from gridloom.sources.points import parse_points
from gridloom.sources.text import LINE_ORDER, InvalidInputError, read_lines

PARSERS = {"point": parse_points, "graph": parse_adjacency, "matrix": parse_entries}


def audit_lines(
    lines_by_kind: Mapping[str, DataFrame], quarantine_path: str
) -> DataFrame:
    """Validate lines and return `(kind, file_name, good, blank, bad, first_bad, longest)` per file.

    `lines_by_kind` maps `PARSERS` keys to `(line_no, file_name, line)` DataFrames. Invalid lines
    are written unchanged to `quarantine_path`, with their kind, file name and line number.
    """
    status_sql = f"CASE WHEN valid THEN 'good' WHEN {blank_sql('line')} THEN 'blank' ELSE 'bad' END"
    classified_dfs = [
        PARSERS[kind](lines_df).selectExpr(
            f"'{kind}' AS kind",
            "file_name",
            "line_no",
            "line",
            f"{status_sql} AS verdict",
        )
        for kind, lines_df in lines_by_kind.items()
    ]
    # Compute both outputs in one pass: count valid and blank lines, but keep each invalid line.
    line_counts = store(
        reduce(DataFrame.union, classified_dfs)
        .groupBy(
            "kind",
            "file_name",
            "verdict",
            expr("if(verdict = 'bad', line_no, NULL) AS line_no"),
            expr("if(verdict = 'bad', line, NULL) AS line"),
        )
        .agg(expr("count(*) AS lines"), expr("max(length(line)) AS longest"))
    ).frame
    invalid_df = line_counts.filter("verdict = 'bad'").select(
        "kind", "file_name", "line_no", "line"
    )
    invalid_df.write.parquet(quarantine_path)
    return line_counts.groupBy("kind", "file_name").agg(
        expr("sum(if(verdict = 'good', lines, 0)) AS good"),
        expr("sum(if(verdict = 'blank', lines, 0)) AS blank"),
        expr("sum(if(verdict = 'bad', lines, 0)) AS bad"),
        expr("min(line_no) AS first_bad"),
        expr("max(longest) AS longest"),
    )


def run_audit(spark: SparkSession, kind: str, files: str, output: str) -> DataFrame:
    """Count the valid, blank and invalid lines in text files and write the invalid ones.

    Lines are numbered from 0 across all files. Returns the report from `audit_lines`.
    """
    if kind not in PARSERS:
        raise InvalidInputError(f"kind must be one of {', '.join(PARSERS)}, not {kind}")
    folders.require_path_absent(spark, output)
    numbered_lines = with_position(read_lines(spark, files), LINE_ORDER, "line_no")
    return audit_lines(
        {kind: numbered_lines.withColumnRenamed("file", "file_name")}, output
    )
