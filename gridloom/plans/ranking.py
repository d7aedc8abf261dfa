"""Row ranking and numbering without shuffling a whole group or table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gridloom.plans.models import local_frame
from gridloom.plans.scratch import store

# monotonically_increasing_id() has the row index in its low 33 bits and the partition ID above.
ROW_BITS = 33


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the top `n` rows per group by the SQL `order_by` clause, ranked from 1 in `place`.

    Spark pushes the row number filter down as a per-group limit before the shuffle, so even a
    very large group shuffles at most `n` rows per input partition.
    """
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by}) AS place"
    return df.selectExpr("*", rank_sql).filter(f"place <= {n}")


def with_position(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a 0-based global row index, ordered by the `order_by` columns.

    Rows are range-partitioned, sorted and numbered within each partition. Only one count per
    partition is collected, to compute the offsets that turn those numbers into global indices.
    """
    numbered_df = df.orderBy(*order_by).selectExpr(
        "*", "monotonically_increasing_id() AS _serial"
    )
    partitioned_df = store(numbered_df).frame.selectExpr(
        "*", f"shiftright(_serial, {ROW_BITS}) AS _range"
    )
    sizes = sorted(partitioned_df.groupBy("_range").count().collect())
    starts = accumulate((size for _, size in sizes), initial=0)
    offsets = [
        (part, start - (part << ROW_BITS)) for (part, _), start in zip(sizes, starts)
    ]
    offsets_df = local_frame(df.sparkSession, offsets, "_range long, _shift long")
    return partitioned_df.join(broadcast(offsets_df), "_range").selectExpr(
        *df.columns, f"_serial + _shift AS {output_col}"
    )
