"""Versioned outputs: each write publishes a new version and leaves earlier versions intact.

A run writes to a new numbered directory and adds a marker file on completion. Readers use the
latest published version, so they never see partial output from a failed run. Each output assumes
a single writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from farewright.sources.files import (
    exists,
    join_path,
    list_names,
    read_json,
    write_json,
)

PUBLISHED_MARKER = "_PUBLISHED"

_VERSION_NAME = re.compile(r"v([0-9]+)(?:\.json)?")


def _list_versions_descending(spark: SparkSession, root: str) -> list[int]:
    matches = map(_VERSION_NAME.fullmatch, list_names(spark, root))
    return sorted((int(match[1]) for match in matches if match), reverse=True)


def _version_path(root: str, version: int, suffix: str = "") -> str:
    return join_path(root, f"v{version:06d}{suffix}")


@contextmanager
def publishing(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a new version directory and publish it if the block exits without an error."""
    version_dir = _version_path(
        root, max(_list_versions_descending(spark, root), default=0) + 1
    )
    yield version_dir
    marker_path = join_path(version_dir, PUBLISHED_MARKER)
    write_json(spark, marker_path, {"application": spark.sparkContext.applicationId})


def find_published(spark: SparkSession, root: str) -> str | None:
    """Return the latest published version directory, or None if there is none."""
    for version in _list_versions_descending(spark, root):
        version_dir = _version_path(root, version)
        if exists(spark, join_path(version_dir, PUBLISHED_MARKER)):
            return version_dir
    return None


def require_published_folder(spark: SparkSession, root: str) -> str:
    """Return the latest published version directory, or raise ``FileNotFoundError``."""
    version_dir = find_published(spark, root)
    if version_dir is None:
        raise FileNotFoundError(f"nothing has been published under {root}")
    return version_dir


def publish_table(df: DataFrame, root: str) -> DataFrame:
    """Publish ``df`` as a new Parquet version and return a DataFrame that reads it back."""
    spark = df.sparkSession
    with publishing(spark, root) as version_dir:
        df.write.parquet(version_dir)
    return spark.read.schema(df.schema).parquet(version_dir)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest version written by :func:`publish_table`."""
    return spark.read.parquet(require_published_folder(spark, root))


class Journal:
    """An append-only log of small JSON entries, where the latest entry is the current state."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._number = max(_list_versions_descending(spark, root), default=0)
        self.latest: dict | None = None
        if self._number:
            self.latest = read_json(spark, _version_path(root, self._number, ".json"))

    def record(self, entry: dict) -> None:
        """Append an entry atomically. Fails if a concurrent writer has appended one first."""
        write_json(
            self._spark, _version_path(self._root, self._number + 1, ".json"), entry
        )
        self._number += 1
        self.latest = entry
