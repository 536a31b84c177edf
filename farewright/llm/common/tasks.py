"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches of text."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.llm.common.columns import sanitize_text
from farewright.sources.files import FolderManager, join_path, write_bytes
from farewright.sources.workspace import get_shared_folder

SLICE_BYTES = 4 * 2**20
SLICE_ROWS = 2048

_PACKAGE = __name__.partition(".")[0]
_shipped_contexts: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the session's current and future Python workers."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
                archive.writestr(name, source)
        folders = FolderManager(spark)
        path = join_path(
            folders.new(get_shared_folder(spark), "library"), f"{_PACKAGE}-workers.zip"
        )
        write_bytes(spark, path, buffer.getvalue())
        folders.remove_at_exit()
        sc.addPyFile(path)
        _shipped_contexts.add(sc)


def _iter_source_files(folder: Any, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, bounded by ``SLICE_BYTES`` and ``SLICE_ROWS``.

    Texts are never split, so an oversized text gets its own slice.
    """
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = np.searchsorted(
            end_offsets, (end_offsets[start - 1] if start else 0) + SLICE_BYTES, "right"
        )
        stop = min(max(int(max_stop), start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterator[pa.RecordBatch], text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split each record batch by applying :func:`iter_text_slices` to ``text_col``."""
    for batch in batches:
        for chunk in iter_text_slices(batch[text_col]):
            yield batch[chunk]
    # Python workers are reused across tasks and would otherwise retain Arrow's freed buffers.
    pa.default_memory_pool().release_unused()


def apply_text_udf(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF that returns one value per document.

    Only the text is serialized to Python; the other columns stay in the JVM.
    """
    ship_package(docs.sparkSession)

    def apply_in_slices(texts):
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_slices(texts)]
        )

    return F.arrow_udf(apply_in_slices, result_type)(sanitize_text())
