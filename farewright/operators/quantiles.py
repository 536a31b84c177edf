"""Exact order statistics and distribution distances for groups of any size.

Spark's ``percentile`` and ``median`` buffer a group's values in one task's memory. This module
aggregates rows to counts before any shuffle and computes cumulative counts across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewright.operators.concurrency import get_shuffle_partitions
from farewright.operators.joins import lookup_join
from farewright.operators.ordering import with_running_totals
from farewright.sources.workspace import checkpoint_dataframe

# Buckets are 1/16 wide on a logarithmic scale, so all finite doubles fit in under 25,000 of them.
_BUCKETS_PER_UNIT = 16

_BUCKET_STAT_COLUMNS = ("_below", "size", "mean")


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Coalesce the input of ``percentile_approx`` to just enough partitions to use the cluster.

    Each task builds one sketch per group and a single task merges a group's sketches, so the
    partition count should scale with cluster size rather than table size.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism)
    )


def _band(value_col: str) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in the value."""
    return F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BUCKETS_PER_UNIT
    ).alias("_band")


def order_statistics(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    **rank_fns: Callable[[Column], Column],
) -> DataFrame:
    """Return each group's ``size``, ``mean`` and exact value at each named rank.

    Ranks are 1-based, in ascending order, and specified as functions of the group size::

        order_statistics(quotes, ["route"], "fare", second_highest=lambda size: size - 1)

    The first pass builds a coarse histogram to find each rank's bucket. The second pass ranks
    only the values in those buckets. Values must be finite and group keys non-null.
    """
    bucket_keys = [*group_by, "_band"]
    bucketed_df = df.select(*group_by, _band(value_col), value_col)
    rank_buckets_df = checkpoint_dataframe(
        _find_rank_buckets(bucketed_df, group_by, value_col, list(rank_fns.values()))
    )
    counts_df = (
        lookup_join(bucketed_df, rank_buckets_df, bucket_keys)
        .groupBy(*bucket_keys, value_col)
        .agg(
            F.count("*").alias("copies"),
            *(F.max(name).alias(name) for name in _BUCKET_STAT_COLUMNS),
        )
    )
    group_size = F.col("size")
    last_rank = F.col("_below") + F.col("running_copies")
    first_rank = last_rank - F.col("copies") + 1
    statistic_cols = (
        F.min(
            F.when(rank_fn(group_size).between(first_rank, last_rank), F.col(value_col))
        ).alias(name)
        for name, rank_fn in rank_fns.items()
    )
    return (
        with_running_totals(counts_df, bucket_keys, [value_col], ["copies"])
        .groupBy(*group_by)
        .agg(
            F.max(group_size).alias("size"),
            F.max("mean").alias("mean"),
            *statistic_cols,
        )
    )


def _find_rank_buckets(
    bucketed_df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    rank_fns: Sequence[Callable],
) -> DataFrame:
    """Return the buckets containing the requested ranks, with the count of values below each."""
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("_band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram_df = (
        bucketed_df.groupBy(*group_by, "_band")
        .agg(F.count("*").alias("_count"), F.sum(value_col).alias("_sum"))
        .withColumns(
            {
                "_below": F.coalesce(F.sum("_count").over(preceding_window), F.lit(0)),
                "size": F.sum("_count").over(group_window),
                "mean": F.sum("_sum").over(group_window)
                / F.sum("_count").over(group_window),
            }
        )
    )
    first_rank = F.col("_below") + 1
    last_rank = F.col("_below") + F.col("_count")
    contains_rank = F.array(
        *(rank_fn(F.col("size")).between(first_rank, last_rank) for rank_fn in rank_fns)
    )
    return histogram_df.filter(F.array_contains(contains_rank, True)).select(
        *group_by, "_band", *_BUCKET_STAT_COLUMNS
    )


def compare_distributions(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare each column across two DataFrames by mean and exact Kolmogorov-Smirnov distance.

    Returns ``column_name``, ``left_mean``, ``right_mean`` and ``max_gap``, the largest difference
    between the two empirical CDFs. Statistics that depend on an empty input are null.
    """
    sides = ("left", "right")
    numeric_values = F.array(*(F.col(name).cast("double") for name in columns))

    def explode_values(df: DataFrame, values: Column, *side_weights: int) -> DataFrame:
        weight_cols = (
            F.lit(weight).alias(side)
            for side, weight in zip(sides, side_weights, strict=True)
        )
        return df.select(F.posexplode(values).alias("at", "value"), *weight_cols)

    # A zero-weight placeholder keeps every column in the result, even if both inputs are empty.
    placeholder_df = explode_values(
        left_df.sparkSession.range(0, 1, 1, 1), F.lit([0.0] * len(columns)), 0, 0
    )
    counts_df = (
        explode_values(left_df, numeric_values, 1, 0)
        .union(explode_values(right_df, numeric_values, 0, 1))
        .union(placeholder_df)
        .groupBy("at", "value")
        .agg(*(F.sum(side).alias(side) for side in sides))
    )
    cdfs = [F.try_divide(f"running_{side}", f"total_{side}") for side in sides]

    def weighted_mean(side: str) -> Column:
        total = F.sum(F.when(F.col(side) > 0, F.col("value") * F.col(side)))
        return F.try_divide(total, F.sum(side)).alias(f"{side}_mean")

    return (
        with_running_totals(counts_df, ["at"], ["value"], sides)
        .groupBy(F.lit(list(columns))[F.col("at")].alias("column_name"))
        .agg(
            *map(weighted_mean, sides), F.max(F.abs(cdfs[0] - cdfs[1])).alias("max_gap")
        )
    )
