"""Blockwise comparison of two DataFrames of vectors."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewright.llm.common.tasks import ship_package


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    is_finite = F.forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return F.coalesce(is_finite, F.lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int, dtype: type) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``dim`` columns."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), dim), dtype)
    matrix[np.arange(dim) < lengths[:, None]] = np.asarray(pc.list_flatten(vectors))
    return matrix


def compare_blocks(
    left: DataFrame,
    right: DataFrame,
    block_counts: tuple[Column, Column],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Call ``compare`` once for every pair of left and right blocks.

    Within each ``within`` group, rows are hash-partitioned by ``id`` into ``block_counts``
    (left, right) blocks, which bounds the rows per call regardless of group size. Either table
    passed to ``compare`` may be empty.
    """
    ship_package(left.sparkSession)

    def assign_block(count: Column) -> Column:
        return F.pmod(F.xxhash64("id"), count.cast("long"))

    def replicate(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count.cast("long") - 1))

    n_left, n_right = block_counts
    lhs = left.withColumn("_left", assign_block(n_left)).withColumn(
        "_right", replicate(n_right)
    )
    rhs = right.withColumn("_left", replicate(n_left)).withColumn(
        "_right", assign_block(n_right)
    )
    # Re-alias the columns to avoid ambiguous references when both sides come from one DataFrame.
    lhs, rhs = (
        df.toDF(*df.columns).groupBy(*within, "_left", "_right") for df in (lhs, rhs)
    )
    return lhs.cogroup(rhs).applyInArrow(compare, schema)
