"""Running totals, row numbers and top-N queries that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewright.sources.workspace import checkpoint_dataframe


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add per-group ``running_<col>`` and ``total_<col>`` sums for each of ``value_cols``.

    Rows are range-partitioned about evenly, so a large group spans many tasks. Each partition is
    summed independently, then offset by the group's subtotals from the other partitions.
    ``order_by`` should be unique within a group, and ``value_cols`` must not contain nulls.
    """
    # Range boundaries are sampled; checkpoint so both consumers below see the same partitioning.
    partitioned_df = checkpoint_dataframe(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    ).withColumn("_group", F.struct(*(group_by or [F.lit(0)])))

    partition_window = Window.partitionBy("_group", "_range")
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {}
    for name in value_cols:
        running_offset, total_offset = (
            F.coalesce(f"_{prefix}_{name}", F.lit(0))
            for prefix in ("before", "outside")
        )
        totals[f"running_{name}"] = running_offset + F.sum(name).over(running_window)
        totals[f"total_{name}"] = total_offset + F.sum(name).over(partition_window)
    offsets_df = F.broadcast(_compute_partition_offsets(partitioned_df, value_cols))
    joined_df = partitioned_df.join(offsets_df, ["_group", "_range"], "left")
    return joined_df.withColumns(totals).select(*df.columns, *totals)


def _compute_partition_offsets(
    partitioned_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """For each partition of a multi-partition group, sum the preceding and all other partitions.

    Only a partition's first and last groups can cross its boundaries, so each has at most two rows.
    """
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals_df = partitioned_df.groupBy("_group", "_range").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets_df = subtotals_df.select(
        "_group",
        "_range",
        F.count("*").over(group_window).alias("_ranges"),
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in value_cols
        ),
        *(
            (F.sum(name).over(group_window) - F.col(name)).alias(f"_outside_{name}")
            for name in value_cols
        ),
    )
    return offsets_df.filter(F.col("_ranges") > 1).drop("_ranges")


def with_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number`` but for groups of any size."""
    numbered_df = with_running_totals(
        df.withColumn("_one", F.lit(1)), group_by, order_by, ["_one"]
    )
    return numbered_df.select(*df.columns, F.col("running__one").alias(output_col))


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Spark also applies the rank limit map-side (``WindowGroupLimit``), so each task shuffles
    at most ``n`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1, without sorting the whole DataFrame."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(rank_col), "*")
