"""Bootstrap confidence intervals computed in a single pass over the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewright.functions import draws


def bootstrap_rmse(
    df: DataFrame,
    group_by: Sequence[str],
    error: Column,
    key_col: str,
    num_resamples: int = 200,
    confidence: float = 0.95,
) -> DataFrame:
    """Return ``rows``, the exact ``rmse`` and its interval ``rmse_low`` to ``rmse_high`` per group.

    Uses the Poisson bootstrap (Chamandy et al., "Estimating Uncertainty for Massive Data
    Streams", 2012): a hash of ``key_col``, which must be unique, determines a row's weight in each
    resample. Rows are aggregated map-side, so only per-resample sums are shuffled.
    """
    seeded_df = df.select(
        *group_by,
        F.abs(error).alias("error"),
        draws.random_bits("row", key_col).alias("seed"),
    )

    # Resample 0 includes every row once, which gives the exact metrics in the same pass.
    is_exact = F.col("resample") == 0
    weight = F.col("times")
    resampled_df = (
        seeded_df.withColumn(
            "resample", F.explode(F.sequence(F.lit(0), F.lit(num_resamples)))
        )
        .withColumn("draw", draws.uniform("resample", "seed", "resample"))
        .withColumn(
            "times", F.when(is_exact, 1).otherwise(draws.poisson_count(F.col("draw")))
        )
    )
    size = F.sum(weight)
    raw_rmse = F.sqrt(
        F.try_divide(F.sum(weight * F.col("error") * F.col("error")), size)
    )
    # Clamp so that rounding cannot push the RMSE outside the range of the absolute errors.
    rmse = F.least(F.greatest(raw_rmse, F.min("error")), F.max("error"))
    rmse_df = resampled_df.groupBy(*group_by, "resample").agg(
        size.alias("rows"), rmse.alias("rmse")
    )

    tail_prob = (1 - confidence) / 2
    resampled_rmse = F.when(~is_exact & (F.col("rows") > 0), F.col("rmse"))
    return rmse_df.groupBy(*group_by).agg(
        F.max(F.when(is_exact, F.col("rows"))).alias("rows"),
        F.max(F.when(is_exact, F.col("rmse"))).alias("rmse"),
        F.percentile(resampled_rmse, tail_prob).alias("rmse_low"),
        F.percentile(resampled_rmse, 1 - tail_prob).alias("rmse_high"),
    )
