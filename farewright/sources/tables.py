"""Helpers for input tables stored at ``<data_dir>/<name>.parquet`` (a file or a directory)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farewright.sources.files import join_path

ROW_KEY = "row_key"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def with_row_key(df: DataFrame, *columns: str) -> DataFrame:
    """Add a surrogate ``row_key`` by hashing each row's Parquet file name and row index.

    Exact duplicates get different keys without a shuffle. Keys are stable when the table is moved
    or scanned by different tasks, so random splits can be derived from them. ``columns`` are also
    hashed to distinguish rows from files with the same name in different directories.
    """
    metadata = df.metadataColumn("_metadata")
    row_position = (metadata["file_name"], metadata["row_index"])
    return df.withColumn(ROW_KEY, F.xxhash64(*row_position, *columns))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from local rows, using Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
