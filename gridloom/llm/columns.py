"""Helpers for adding computed columns to DataFrames with arbitrary schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.types import StructType

from gridloom.llm.ragged import chunks


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for n in count()
        if (name := f"_{base_name}{n or ''}") not in existing_names
    )


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., pa.StructArray],
    input_cols: list[Column | str],
    schema: str,
    chunk_size: int,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to Arrow arrays of `input_cols`.

    Batches are split on row boundaries into chunks of about `chunk_size` bytes or elements,
    measured on the first input column. All other columns of `df` stay in the JVM.
    """

    def compute_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in chunks(arrays[0], chunk_size):
                yield compute(*(array[row_slice] for array in arrays))
        # Workers are reused across tasks and would otherwise retain freed buffers while idle.
        pa.default_memory_pool().release_unused()

    return_type = StructType.fromDDL(schema)
    result_col = unique_column_name(df, "result")
    result_df = df.withColumn(
        result_col, arrow_udf(compute_in_chunks, return_type)(struct(*input_cols))
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in return_type.names}
    ).drop(result_col)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a string."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))
