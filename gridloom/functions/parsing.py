"""Strict parsing of comma-separated numbers.

Spark's casts accept more than the file formats do ("NaN", "1d", hexadecimal, control characters),
so every field is validated against a regex before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Numeric formats in the text files: ASCII only, with an optional sign and space or tab padding.
_INTEGER_FIELD = r"\A[ \t]*+[+-]?+[0-9]++[ \t]*+\z"
_DECIMAL_FIELD = (
    r"\A[ \t]*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+[ \t]*+\z"
)
_INTEGER_LIST = r"\A[+-]?+[0-9]++(?:,[+-]?+[0-9]++)*+,*+\z"
_BLANK_LINE = r"\A[ \t]*+\z"


def split_leading_fields(line: str, num_fields: int) -> Column:
    """Split a line into its first `num_fields` fields, followed by any unsplit remainder."""
    return expr(f"split({line}, ',', {num_fields + 1})")


def parse_integer(field: str) -> Column:
    """Parse a field as a 64-bit integer, or null if invalid."""
    return expr(
        f"if({field} RLIKE r'{_INTEGER_FIELD}', try_cast({field} AS bigint), NULL)"
    )


def parse_decimal(field: str) -> Column:
    """Parse a field as the nearest double, or null if invalid. Overflow yields infinity."""
    return expr(
        f"if({field} RLIKE r'{_DECIMAL_FIELD}', try_cast({field} AS double), NULL)"
    )


def parse_integer_list(line: str) -> Column:
    """Parse a line as an integer array, or null if any field is not an integer.

    Trailing commas are ignored. A field that overflows 64 bits becomes a null element.
    """
    fields = f"split(trim(TRAILING ',' FROM {line}), ',')"
    return expr(
        f"if({line} RLIKE r'{_INTEGER_LIST}', try_cast({fields} AS array<bigint>), NULL)"
    )


def blank_sql(line: str) -> str:
    """Return a SQL predicate matching lines that are empty or contain only spaces and tabs."""
    return f"{line} RLIKE r'{_BLANK_LINE}'"
