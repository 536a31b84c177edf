"""Pairwise model comparison, restricted to quotes that both models estimated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.plans.evaluation.pairs import (
    filter_valid_estimates,
    select_quoted_fares,
)
from farewright.sources.tables import read_table

# Absolute errors that differ by less than this count as a tie.
TIE_TOLERANCE = 0.001


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wins, ties and RMSE for each pair of models on the quotes both estimated.

    Retries are deduplicated first, so each quote's array holds only the latest estimate per model.
    Arrays are exploded into model pairs within the task, so only partial aggregates are shuffled.
    """
    estimates_df = filter_valid_estimates(
        read_table(spark, data_dir, "served_estimates")
    )
    fares_df = select_quoted_fares(
        read_table(spark, data_dir, "quote_feed")
    ).dropDuplicates(["quote_id"])
    latest_estimate = F.max(F.struct("served_at", "estimate_id", "estimate"))[
        "estimate"
    ]
    quote_estimates_df = (
        estimates_df.groupBy("quote_id", "model")
        .agg(latest_estimate.alias("estimate"))
        .groupBy("quote_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("model", "estimate"))).alias("rivals")
        )
        .join(fares_df, "quote_id")
    )
    model_pairs_df = quote_estimates_df.select(
        "*", F.posexplode("rivals").alias("at", "a")
    ).withColumn("b", F.explode(F.slice("rivals", F.col("at") + 2, F.size("rivals"))))

    error_a, error_b = (
        F.abs(F.col(f"{side}.estimate") - F.col("total_fare")) for side in "ab"
    )
    wins_a = F.count_if(error_b - error_a >= TIE_TOLERANCE)
    wins_b = F.count_if(error_a - error_b >= TIE_TOLERANCE)
    model_cols = (F.col(f"{side}.model").alias(f"model_{side}") for side in "ab")
    return model_pairs_df.groupBy(*model_cols).agg(
        F.count("*").alias("shared_quotes"),
        wins_a.alias("wins_a"),
        wins_b.alias("wins_b"),
        (F.count("*") - wins_a - wins_b).alias("draws"),
        F.sqrt(F.avg(error_a * error_a)).alias("rmse_a"),
        F.sqrt(F.avg(error_b * error_b)).alias("rmse_b"),
    )
