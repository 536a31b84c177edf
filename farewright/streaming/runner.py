"""Helpers for reading tables as streams and processing their micro-batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farewright.operators.joins import lookup_join
from farewright.sources.files import is_file
from farewright.sources.stored_table import BatchId, StoredTable
from farewright.sources.tables import table_path

ID_RUN_BITS = 20
ID_PARTITIONS = 128


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger settings for a stream.

    Without an ``interval`` such as ``"1 minute"``, the stream processes the available files and stops.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Read a Parquet table as a streaming file source."""
    path = table_path(data_dir, name)
    if is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a plain path to a single file.
        path = table_path(
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir)), f"{{{name}}}"
        )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", trigger_config.files_per_batch
    )
    return reader.parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, BatchId], None],
    checkpoint_dir: str,
    trigger_config: TriggerConfig,
) -> None:
    """Call ``process_batch`` on each micro-batch until the stream terminates.

    Each batch is cached so it is read only once. On restart, an unfinished batch is replayed with
    the same rows and batch ID.
    """

    def on_batch(rows: DataFrame, batch_number: int) -> None:
        with cached(rows):
            process_batch(rows, BatchId("stream", batch_number))

    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    query = writer.trigger(**trigger_options).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def day_partitioned_table(
    table_dir: str, rows: DataFrame, partition_day: Column
) -> StoredTable:
    """Return an append-only table with the schema of ``rows``, partitioned by day.

    Duplicate rows must have the same ``partition_day``.
    """
    return StoredTable(
        rows.sparkSession, table_dir, rows.schema, partition_day, rebalance=True
    )


def id_partitioned_table(
    table_dir: str, rows: DataFrame, id_column: str
) -> StoredTable:
    """Return an append-only table with the schema of ``rows``, for ID lookups across all history.

    Ranges of consecutive IDs are assigned to partitions round-robin. With increasing IDs a batch
    touches few partitions, and with arbitrary IDs the partition count is still bounded.
    """
    partition_expr = F.pmod(F.shiftright(id_column, ID_RUN_BITS), F.lit(ID_PARTITIONS))
    spark = rows.sparkSession
    return StoredTable(
        spark, table_dir, rows.schema, partition_expr, rebalance=True, sort_by=id_column
    )


def lookup_by_ids(table: StoredTable, rows: DataFrame, id_column: str) -> DataFrame:
    """Return stored rows whose ID appears in a micro-batch, reading only the matching partitions.

    The stored rows are not shuffled unless the batch is too large to broadcast.
    """
    candidates_df = table.read_alongside(rows, within=id_column)
    ids_df = rows.select(id_column)
    return lookup_join(candidates_df, ids_df, [id_column], has_copies=True).select(
        *candidates_df.columns
    )


def deduplicate_against_table(
    rows: DataFrame, table: StoredTable, id_column: str
) -> DataFrame:
    """Return the distinct rows whose ID is not already in the table.

    Duplicates are identical in every column, so only a row's own partition needs to be checked.
    """
    distinct_df = rows.distinct()
    if table.is_empty:
        return distinct_df
    existing_ids_df = lookup_by_ids(table, rows, id_column).select(id_column)
    return distinct_df.join(existing_ids_df, id_column, "left_anti").select(
        *rows.columns
    )
