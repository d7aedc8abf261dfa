"""Schemas and I/O for the Parquet tables stored at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MATRIX_SCHEMA = "i long, j long, v double"

SCHEMAS = {
    "point_lines": "line_no long, file_name string, line string",
    "centroid_lines": "line_no long, line string",
    "graph_lines": "line_no long, file_name string, line string",
    "matrix_lines": "line_no long, operand string, file_name string, line string",
    "points": (
        "point_id long, x double, y double, source_id long, seen_at timestamp_ntz,"
        " batch_no int, tag string"
    ),
    "centroids": "cid long, set_name string, x double, y double",
    "embeddings": "vec_id long, embedding array<float>",
    "edges": "src long, dst long",
    "roots": "vertex_id long",
    "edge_changes": (
        "change_id long, src long, dst long, deleted boolean, changed_at timestamp_ntz,"
        " batch_no int"
    ),
    "matrix_m": MATRIX_SCHEMA,
    "matrix_n": MATRIX_SCHEMA,
    "matrix_updates": (
        "update_id long, i long, j long, v double, updated_at timestamp_ntz, batch_no int"
    ),
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def save_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if `path` already exists."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
