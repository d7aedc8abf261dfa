"""Read and write point and centroid files: one `x,y` line per record, with extra fields ignored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions.numeric import finite_sql
from gridloom.functions.parsing import split_leading_fields, parse_decimal
from gridloom.plans.models import local_frame, collect_if_small
from gridloom.plans.ranking import with_position
from gridloom.sources.text import (
    LENIENT,
    LINE_ORDER,
    InvalidInputError,
    InvalidLinePolicy,
    delimited_line_sql,
    read_lines,
    write_lines,
)


def parse_points(lines: DataFrame) -> DataFrame:
    """Parse `line` into `x` and `y`, setting `valid` if it starts with two finite decimals."""
    return (
        lines.withColumn("fields", split_leading_fields("line", 2))
        .withColumns(
            {"x": parse_decimal("get(fields, 0)"), "y": parse_decimal("get(fields, 1)")}
        )
        .selectExpr("* EXCEPT (fields)", f"{finite_sql('x', 'y')} AS valid")
    )


def read_points(
    spark: SparkSession, path: str, screening: InvalidLinePolicy = LENIENT
) -> DataFrame:
    """Read one `(x, y)` row per valid line, keeping duplicates as separate points."""
    return screening.valid_rows(
        parse_points(read_lines(spark, path)), ["x", "y"], "point"
    )


def read_centroids(
    spark: SparkSession, path: str, screening: InvalidLinePolicy = LENIENT
) -> DataFrame:
    """Read `(cid, x, y)` rows, where `cid` is the 0-based position among the valid lines."""
    parsed = parse_points(read_lines(spark, path))
    valid_df = screening.valid_rows(parsed, [*LINE_ORDER, "x", "y"], "centroid")
    rows = collect_if_small(valid_df)
    if rows is None:
        return with_position(valid_df, LINE_ORDER, "cid").select("cid", "x", "y")
    if not rows:
        raise InvalidInputError(f"no valid centroid in {path}")
    centroid_rows = [(cid, row.x, row.y) for cid, row in enumerate(sorted(rows))]
    return local_frame(spark, centroid_rows, "cid long, x double, y double")


def write_centroids(
    centroids: DataFrame, path: str, order_by: Sequence[str] = ()
) -> None:
    """Write `x,y` lines that round-trip through `read_centroids` without loss of precision."""
    write_lines(centroids, delimited_line_sql(["x", "y"]), path, order_by)
