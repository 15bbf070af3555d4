"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_UNSAFE_NAME_PATTERN = re.compile(r"[^A-Za-z0-9_.-]|^[_.]|^$")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_path_name(text: str) -> str:
    """Return a collision-free directory name for ``text`` by hex-encoding unsafe characters."""
    return _UNSAFE_NAME_PATTERN.sub(lambda match: f"~{match[0].encode().hex()}~", text)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or directory tree at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a directory to ``target``, which must not already exist."""
    (fs, source), (_, destination) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(destination.getParent())
    if not fs.rename(source, destination):
        raise OSError(f"Could not move {path} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a directory recursively. Use only on directories the caller created in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    output_stream = fs.create(hadoop_path, False)
    try:
        output_stream.write(text.encode())
    finally:
        output_stream.close()
