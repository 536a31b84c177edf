"""Hadoop FileSystem helpers for small metadata files and directory listings."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def join_path(folder: str, *names: str) -> str:
    """Append path components to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return True if a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return True if the path exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file atomically. Never overwrites an existing file."""
    write_bytes(spark, path, json.dumps(content, indent=1).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically. Never overwrites an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")


class FolderManager:
    """Allocates unique directory paths and deletes only the directories it tracks."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def new(self, parent: str, prefix: str) -> str:
        """Return a unique, tracked path under ``parent`` without creating the directory."""
        folder = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._made.add(folder)
        return folder

    def add_checkpoint(self, checkpointed_df: DataFrame) -> str:
        """Track and return the directory that ``DataFrame.checkpoint`` has just written."""
        folder = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        self._made.add(folder)
        return folder

    def remove_all_but(self, retained_paths: set[str]) -> None:
        """Delete all tracked directories except ``retained_paths``."""
        for folder in self._made - retained_paths:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, folder)
            fs.delete(hadoop_path, True)
        self._made &= retained_paths

    def remove_at_exit(self) -> None:
        """Mark the currently tracked directories for deletion when the application exits."""
        for folder in self._made:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, folder)
            fs.deleteOnExit(hadoop_path)
