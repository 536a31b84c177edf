"""A Parquet table with atomic batch appends or upserts.

Plain Parquet has no transactions, so each batch is written to a new directory and then committed
by a journal entry listing the table's directories. A batch that fails before its commit is
invisible to readers; a batch replayed after its commit is skipped.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farewright.sources.files import FolderManager, join_path, list_names, size_in_bytes
from farewright.sources.tables import create_small_dataframe
from farewright.sources.versions import Journal

# Directories up to this size are compacted with the next batch to avoid small files.
SMALL_FOLDER_BYTES = 32 * 2**20

# Retain superseded directories for this many more batches, as readers may still be using them.
RETAINED_BATCHES = 10

_PARTITION_COLUMN = "part"
_JOURNAL_DIR = "_journal"


class BatchId(NamedTuple):
    """Identifies a batch by its source and its offset in that source."""

    source: str
    position: int | str


class _Folder(NamedTuple):
    path: str
    size: int


_Layout = dict[str, list[_Folder]]


class StoredTable:
    """An append-only table or, if ``merge`` is given, an upsert table with one row per key.

    ``partition`` must evaluate to a date, number or simple string; a batch rewrites only the
    partitions it touches. ``merge`` reduces rows to one per key. Its result must not depend on how
    the rows are batched, and a key must always map to the same partition.
    ``rebalance`` shuffles each batch into evenly sized files instead of writing one file per task
    and partition. ``sort_by`` sorts files by that column to enable data skipping on range filters.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition: Column | None = None,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        rebalance: bool = False,
        sort_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._root = join_path(root)
        self._schema = schema
        self._partition = (F.lit("all") if partition is None else partition).cast(
            "string"
        )
        self._merge = merge
        self._rebalance = rebalance
        self._sort_by = sort_by
        self._journal = Journal(spark, join_path(root, _JOURNAL_DIR))
        self._own_folders = FolderManager(spark)
        self._in_use: deque[set[str]] = deque(maxlen=RETAINED_BATCHES + 1)
        entry = self._journal.latest or {"finished": {}, "layout": {}}
        self._finished: dict[str, int | str] = entry["finished"]
        self._layout: _Layout = {
            name: [_Folder(*folder) for folder in folders]
            for name, folders in entry["layout"].items()
        }

    @property
    def is_empty(self) -> bool:
        """True if no rows have been committed."""
        return not self._layout

    def holds(self, batch_id: BatchId) -> bool:
        """Return True if ``batch_id`` is the latest committed batch for its source."""
        return self._finished.get(batch_id.source) == batch_id.position

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        names = (
            self._layout.keys()
            if partitions is None
            else self._layout.keys() & set(partitions)
        )
        selected = [self._layout[name] for name in sorted(names)]
        compacted_df = self._scan(
            folders[0] for folders in selected if len(folders) == 1
        )
        unmerged = [
            folder for folders in selected if len(folders) > 1 for folder in folders
        ]
        return (
            compacted_df.unionByName(self._merged(self._scan(unmerged)))
            if unmerged
            else compacted_df
        )

    def read_alongside(self, df: DataFrame, within: str | None = None) -> DataFrame:
        """Read only the partitions that the rows of ``df`` map to.

        If ``within`` is given, also filter that column to its min/max ranges in ``df``. Ranges are
        computed per partition so that an outlier in one does not widen the others.
        """
        if within is None:
            return self.read(
                [row[0] for row in df.select(self._partition).distinct().collect()]
            )
        bounds = df.groupBy(self._partition).agg(F.min(within), F.max(within)).collect()
        range_filters = [
            F.col(within).between(lower, upper) for _, lower, upper in bounds
        ]
        return self.read([name for name, _, _ in bounds]).filter(_any_of(range_filters))

    def commit(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Commit ``df`` atomically, unless ``batch_id`` is its source's latest committed batch."""
        if batch_id is not None and self.holds(batch_id):
            return
        layout = {name: list(folders) for name, folders in self._layout.items()}
        new_folders = self._write(df)
        for name, folder in new_folders.items():
            layout.setdefault(name, []).append(folder)
        self._compact(layout, new_folders)
        offsets = (
            {**self._finished, batch_id.source: batch_id.position}
            if batch_id
            else self._finished
        )
        metadata = {"schema": self._schema.json(), "merged": self._merge is not None}
        self._journal.record({"finished": offsets, "layout": layout, **metadata})
        self._finished, self._layout = offsets, layout
        self._remove_replaced()

    def _compact(self, layout: _Layout, partitions: Iterable[str]) -> None:
        candidates = {
            name: _select_folders_to_compact(layout[name]) for name in partitions
        }
        candidates = {
            name: folders for name, folders in candidates.items() if len(folders) > 1
        }
        if candidates:
            compacted = self._write(
                self._scan(f for folders in candidates.values() for f in folders)
            )
            for name, folders in candidates.items():
                layout[name][-len(folders) :] = [compacted[name]]

    def _remove_replaced(self) -> None:
        """Delete directories written by this instance that no retained snapshot references."""
        paths = (folder.path for folders in self._layout.values() for folder in folders)
        self._in_use.append(
            {join_path(self._root, path.split("/")[0]) for path in paths}
        )
        self._own_folders.remove_all_but(set().union(*self._in_use))

    def _merged(self, df: DataFrame) -> DataFrame:
        return (self._merge(df) if self._merge else df).select(*self._schema.names)

    def _scan(self, folders: Iterable[_Folder]) -> DataFrame:
        paths = [join_path(self._root, folder.path) for folder in folders]
        if not paths:
            return create_small_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame) -> dict[str, _Folder]:
        batch_dir = self._own_folders.new(self._root, "batch")
        partitioned = self._merged(df).withColumn(_PARTITION_COLUMN, self._partition)
        if self._rebalance:
            partitioned = partitioned.hint("rebalance", _PARTITION_COLUMN)
        if self._sort_by:
            partitioned = partitioned.sortWithinPartitions(
                _PARTITION_COLUMN, self._sort_by
            )
        partitioned.write.parquet(batch_dir, partitionBy=_PARTITION_COLUMN)
        new_folders = {}
        for entry in list_names(self._spark, batch_dir):
            if entry.startswith(f"{_PARTITION_COLUMN}="):
                path = join_path(batch_dir, entry)
                new_folders[entry.partition("=")[2]] = _Folder(
                    path.removeprefix(f"{self._root}/"),
                    size_in_bytes(self._spark, path),
                )
        return new_folders


def read_appended(spark: SparkSession, root: str) -> DataFrame:
    """Read the committed batches of an append-only table that another job may still be writing."""
    entry = Journal(spark, join_path(root, _JOURNAL_DIR)).latest
    if entry is None:
        raise FileNotFoundError(f"no batch has been stored under {root}")
    if entry["merged"]:
        raise ValueError(f"{root} takes upserts; open it with the job's own merge rule")
    return StoredTable(
        spark, root, StructType.fromJson(json.loads(entry["schema"]))
    ).read()


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to limit expression depth."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])


def _select_folders_to_compact(folders: list[_Folder]) -> list[_Folder]:
    """Select a partition's most recent directories for size-tiered compaction.

    A large directory is skipped until the newer directories total half its size, so each row is
    rewritten only a logarithmic number of times, however many small batches follow it.
    """
    start = len(folders) - 1
    newer_bytes = folders[-1].size
    while start and folders[start - 1].size <= max(2 * newer_bytes, SMALL_FOLDER_BYTES):
        start -= 1
        newer_bytes += folders[start].size
    return folders[start:]
