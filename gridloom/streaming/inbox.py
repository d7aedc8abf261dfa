"""File stream sources and helpers for running and backfilling streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gridloom import folders
from gridloom.plans.scratch import scratch_folder, scratch_scope
from gridloom.sources.text import with_source_metadata, write_lines


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream rows from Parquet files as they arrive anywhere under `input_dir`."""
    return spark.readStream.schema(schema).parquet(input_dir, recursiveFileLookup=True)


def read_text_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream `line` and `file` from text files as they arrive anywhere under `input_dir`."""
    return with_source_metadata(
        spark.readStream.text(input_dir, recursiveFileLookup=True)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def backfill(
    history: DataFrame,
    chunk_sql: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    as_text: bool = False,
) -> None:
    """Replay a table through a streaming job in chunks, running the job once per chunk.

    `chunk_sql` is a SQL expression for each row's chunk number (the `wave` partition column). The
    table is staged once; then each chunk's directory is moved as a whole into the job's input
    directory, and the job is restarted to process it.
    """
    spark = history.sparkSession
    schema = history.schema
    work_dir = scratch_folder(spark, "backfill")
    staging_dir = f"{work_dir}/waiting"
    input_dir = f"{work_dir}/inbox"
    history.withColumn("wave", expr(chunk_sql)).write.partitionBy("wave").parquet(
        staging_dir
    )

    partitions = [
        name
        for name in folders.list_dir(spark, staging_dir)
        if name.startswith("wave=")
    ]
    for chunk_id in sorted(int(name.removeprefix("wave=")) for name in partitions):
        chunk_dir = f"{staging_dir}/wave={chunk_id}"
        if as_text:
            write_lines(
                spark.read.schema(schema).parquet(chunk_dir), "line", f"{chunk_dir}.txt"
            )
        folders.publish_dir(
            spark,
            f"{chunk_dir}.txt" if as_text else chunk_dir,
            f"{input_dir}/wave-{chunk_id}",
        )
        stream = (
            read_text_stream(spark, input_dir)
            if as_text
            else read_parquet_stream(spark, input_dir, schema)
        )
        run_available_now(build_writer(stream))


def build_foreach_batch_writer(
    stream: DataFrame, path: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` with each micro-batch and its ID.

    The checkpoint is stored under `path`. Scratch tables are released after each batch, so the job
    can run indefinitely.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(process_with_cleanup)
    return writer.option("checkpointLocation", f"{path}/progress")
