"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from farewright.sources.files import FolderManager, qualify_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which is shared by all executors.

    If unset, fall back to a temporary warehouse directory that is deleted on application exit.
    The fallback raises ``RuntimeError`` on a cluster whose warehouse is on unshared local disk.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        folder_manager = FolderManager(spark)
        folder = configured_dir or folder_manager.new(
            _get_shared_warehouse(spark), "_farewright"
        )
        sc.setCheckpointDir(folder)
        folder_manager.remove_at_exit()
    return configured_dir or sc.getCheckpointDir()


def _get_shared_warehouse(spark: SparkSession) -> str:
    warehouse = qualify_path(spark, spark.conf.get("spark.sql.warehouse.dir"))
    is_local_mode = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
    if warehouse.startswith("file:") and not is_local_mode:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return warehouse


def resolve_output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None
) -> str:
    """Return ``output_dir`` if given, otherwise a new path under the shared directory."""
    folder = (
        str(output_dir)
        if output_dir
        else FolderManager(spark).new(get_shared_folder(spark), job_name)
    )
    log.info("%s writes to %s", job_name, folder)
    return folder


class ScratchSpace:
    """Temporary storage for intermediate results, deleted on request or on application exit.

    When used as a context manager, it deletes all of its results on leaving the block.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders = FolderManager(spark)
        self._tables: dict[DataFrame, str] = {}

    def store(
        self,
        rows: DataFrame,
        prefix: str,
        partition_by: str | None = None,
        file_rows: int = 0,
    ) -> DataFrame:
        """Materialize ``rows`` as a new Parquet table; ``file_rows`` caps the records per file."""
        folder = self._folders.new(get_shared_folder(self._spark), prefix)
        rows.write.option("maxRecordsPerFile", file_rows).parquet(
            folder, partitionBy=partition_by
        )
        return self._hold(self._spark.read.schema(rows.schema).parquet(folder), folder)

    def checkpoint(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` eagerly, truncating lineage and preserving partitioning."""
        get_shared_folder(self._spark)
        checkpointed_df = rows.checkpoint()
        return self._hold(
            checkpointed_df, self._folders.add_checkpoint(checkpointed_df)
        )

    def _hold(self, df: DataFrame, folder: str) -> DataFrame:
        self._folders.remove_at_exit()
        self._tables[df] = folder
        return df

    def keep_only(self, *retained_dfs: DataFrame) -> None:
        """Delete all stored results except ``retained_dfs``."""
        self._tables = {df: self._tables[df] for df in retained_dfs}
        self._folders.remove_all_but(set(self._tables.values()))

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self.keep_only()


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, preserving partitioning. The files are deleted on application exit."""
    return ScratchSpace(rows.sparkSession).checkpoint(rows)


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor-local disk for the duration of a ``with`` block.

    This preserves partitioning and row order, and leaves memory free for other caches.
    """
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def materialize(
    rows: DataFrame, prefix: str, partition_by: str | None = None, file_rows: int = 0
) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table that is deleted on application exit.

    Prefer this to :func:`checkpoint_dataframe` for data that is read repeatedly or only in part.
    """
    return ScratchSpace(rows.sparkSession).store(rows, prefix, partition_by, file_rows)
