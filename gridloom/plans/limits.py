"""Size limits for every broadcast and collect, configured through Spark session settings."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession

MAX_MODEL_ROWS = "spark.gridloom.maxModelRows"
MAX_MODEL_BYTES = "spark.gridloom.maxModelBytes"
MIN_HOT_KEY_ROWS = "spark.gridloom.minHotKeyRows"
TABLE_BUCKETS = "spark.gridloom.tableBuckets"

_HASH_TABLE_BYTES = 32 * 2**20
_ROWS_PER_TASK = 1_000_000
_MAX_TASKS = 100_000
_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def max_model_rows(spark: SparkSession) -> int:
    """Return the row limit for a model, such as a centroid set, held in one process's memory."""
    return int(spark.conf.get(MAX_MODEL_ROWS, "50000"))


def max_model_bytes(spark: SparkSession) -> int:
    """Return the size limit in bytes for broadcasting a model's search index."""
    return int(spark.conf.get(MAX_MODEL_BYTES, str(48 * 2**20)))


def table_buckets(spark: SparkSession) -> int:
    """Return the number of buckets for a new keyed table."""
    return int(spark.conf.get(TABLE_BUCKETS, "16"))


def min_hot_key_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a key is not worth salting across tasks."""
    return int(spark.conf.get(MIN_HOT_KEY_ROWS, "100000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def num_partitions_for_rows(spark: SparkSession, num_rows: float) -> int:
    """Return a partition count large enough to group or sort `num_rows` narrow rows in memory."""
    min_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(min_partitions, min(math.ceil(num_rows / _ROWS_PER_TASK), _MAX_TASKS))


def fits_broadcast(df: DataFrame, num_rows: int, payload_bytes: float = 0) -> bool:
    """Whether `rows` rows of `frame` stay within `spark.sql.autoBroadcastJoinThreshold`.

    The check rests on a counted number of rows rather than on an optimizer estimate.
    `payload_bytes` is what a row's arrays or binary values add to its fixed-width fields.
    """
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return num_rows * _row_bytes(df, payload_bytes) <= int(amount) * _BYTE_UNITS[unit]


def fits_hash_join(df: DataFrame, num_rows: int, payload_bytes: float = 0) -> bool:
    """Return whether each shuffle partition's hash table fits in memory, assuming no skew."""
    rows_per_partition = num_rows / shuffle_partitions(df.sparkSession)
    return rows_per_partition * _row_bytes(df, payload_bytes) <= _HASH_TABLE_BYTES


def _row_bytes(df: DataFrame, payload_bytes: float) -> float:
    return 8 * (len(df.columns) + 1) + payload_bytes
