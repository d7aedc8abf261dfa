"""Read and write headerless text files, tracking line order and quarantining invalid lines."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from gridloom import folders
from gridloom.plans.limits import shuffle_partitions
from gridloom.plans.ranking import ROW_BITS
from gridloom.plans.scratch import store

logger = logging.getLogger(__name__)

# Sort key for `read_lines` output: by file path, then by position within the file.
LINE_ORDER = ("file", "split_start", "serial")

# The quarantine record (source file and line) for an invalid line; null for a valid one.
REJECTED_SQL = "if(valid, NULL, struct(file, line)) AS rejected"
REJECTED_SCHEMA = "file string, line string"

# Readers strip a BOM at the start of a file, so a first line that starts with one needs a second.
BYTE_ORDER_MARK = "\ufeff"

# Part files are numbered with five digits; beyond that, their names no longer sort in order.
_MAX_ORDERED_FILES = 100_000


class InvalidInputError(ValueError):
    """Raised in strict mode for invalid input that lenient mode would skip."""


@dataclass(frozen=True)
class InvalidLinePolicy:
    """How to handle invalid lines: fail if `strict`, otherwise skip them.

    The number of skipped lines is logged. If `quarantine` is set, the lines are written there.
    """

    quarantine: str | None = None
    strict: bool = False

    def beside(self, output: str) -> InvalidLinePolicy:
        """Return a copy of this policy with `quarantine` defaulting to `<output>-quarantine`."""
        return replace(
            self, quarantine=self.quarantine or f"{output.rstrip('/')}-quarantine"
        )

    def valid_rows(
        self, parsed: DataFrame, columns: Sequence[str], kind: str
    ) -> DataFrame:
        """Apply the policy to `parsed` and return `columns` of its valid rows.

        `parsed` must also have `file`, `line` and `valid` columns. It is materialized in a scratch
        table so that the quarantine write and later scans do not parse the text again. Invalid
        lines are written to `<quarantine>/<kind>` as Parquet rows of `file` and `line`; later runs
        write to `<kind>.1` and so on.
        """
        spark = parsed.sparkSession
        table = store(
            parsed.selectExpr(*columns, REJECTED_SQL),
            invalid="count(rejected)",
            example="min(rejected.file || ': ' || rejected.line)",
        )
        if invalid_count := table.metrics["invalid"]:
            summary = f"{invalid_count} invalid {kind} lines, such as {table.metrics['example']:.300}"
            if self.strict:
                raise InvalidInputError(summary)
            logger.warning("set aside %s", summary)
            if self.quarantine is not None:
                rejected = table.frame.filter("rejected IS NOT NULL").select(
                    "rejected.*"
                )
                rejected.write.parquet(
                    folders.next_available_path(spark, f"{self.quarantine}/{kind}")
                )
        return table.frame.filter("rejected IS NULL").drop("rejected")


LENIENT = InvalidLinePolicy()


def with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Select `line` and the `LINE_ORDER` columns from a text scan. Streams have no `serial`."""
    metadata_exprs = [
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
    ]
    if not text_df.isStreaming:
        metadata_exprs.append("monotonically_increasing_id() AS serial")
    return text_df.selectExpr("value AS line", *metadata_exprs)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as `line` and the `LINE_ORDER` columns."""
    return with_source_metadata(spark.read.text(path))


def write_lines(
    df: DataFrame, line_sql: str, path: str, order_by: Sequence[str] = ()
) -> None:
    """Write one line per row using the SQL expression `line_sql`. Fails if `path` already exists.

    With `order_by`, the lines are globally sorted when the part files are read in name order.
    """
    if order_by and shuffle_partitions(df.sparkSession) > _MAX_ORDERED_FILES:
        df = df.repartitionByRange(_MAX_ORDERED_FILES, *order_by)
    ordered = df.orderBy(*order_by) if order_by else df
    lines = ordered.selectExpr(
        f"{line_sql} AS line", "monotonically_increasing_id() AS serial"
    )
    bom_safe_sql = f"if(serial % {2**ROW_BITS} = 0, {preserve_bom_sql('line')}, line)"
    lines.selectExpr(bom_safe_sql).write.options(**folders.SUCCESS_MARKER_OPTIONS).text(
        path
    )


def preserve_bom_sql(line: str) -> str:
    """Return SQL that doubles a leading BOM so that `line` round-trips as a file's first line."""
    return f"if(startswith({line}, '{BYTE_ORDER_MARK}'), '{BYTE_ORDER_MARK}' || {line}, {line})"


def delimited_line_sql(columns: Sequence[str], separator: str = ",") -> str:
    """Return SQL that formats `columns` as delimited text. Nulls are empty; doubles round-trip."""
    fields = ", ".join(f"coalesce(string({column}), '')" for column in columns)
    return f"concat_ws('{separator}', {fields})"


def write_tuples(df: DataFrame, path: str) -> None:
    """Write each row as `(a,b,...)`, in no particular order."""
    write_lines(df, f"'(' || {delimited_line_sql(df.columns)} || ')'", path)


def read_tuples(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read `(a,b,...)` lines as rows of `schema`, failing on any malformed line."""
    row_sql = (
        f"from_csv(btrim(value, '()'), '{schema}', map('mode', 'FAILFAST')) AS row"
    )
    return spark.read.text(path).selectExpr(row_sql).select("row.*")
