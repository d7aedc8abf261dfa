"""Directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from itertools import count
from typing import Any

from pyspark.sql import SparkSession

# Write options that enable the _SUCCESS marker checked by `is_write_complete`.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_temp_dirs: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path from the JVM, as PySpark has no wrapper for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the _SUCCESS marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if a job's output directory already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output folder {path} already exists")


def next_available_path(spark: SparkSession, path: str) -> str:
    """Return the first of `path`, `path.1`, `path.2`, ... that does not exist."""
    candidates = (f"{path}.{attempt}" if attempt else path for attempt in count())
    return next(candidate for candidate in candidates if not exists(spark, candidate))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def publish_dir(spark: SparkSession, staging_dir: str, target_dir: str) -> None:
    """Rename a fully written directory to `target_dir` so readers see all its files at once."""
    fs, staging_path = _get_fs_and_path(spark, staging_dir)
    _, target_path = _get_fs_and_path(spark, target_dir)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(staging_path, target_path):
        raise OSError(f"could not move {staging_dir} to {target_dir}")


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted by `remove_temp_dir` or on application exit."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"could not make a new folder {path}")
    fs.deleteOnExit(hadoop_path)
    _temp_dirs.add(path)


def is_temporary(path: str) -> bool:
    """Return whether `path` was created by `create_temp_dir` in this run and not yet removed."""
    return path in _temp_dirs


def remove_temp_dir(spark: SparkSession, path: str) -> None:
    """Delete a directory created by `create_temp_dir` in this run. Other paths raise ValueError."""
    if not is_temporary(path):
        raise ValueError(f"{path} is not a temporary folder of this run")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
    _temp_dirs.discard(path)
