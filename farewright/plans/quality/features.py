"""Feature profiling: quantile bin edges, correlations and distribution drift."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.operators.correlation import compute_correlations
from farewright.operators.quantiles import (
    compare_distributions,
    limit_sketch_partitions,
)
from farewright.plans.preparation.rules import (
    LABEL,
    NUMERIC_FEATURES,
    WIDE_RANGE_FEATURES,
    deduplicate_quotes,
    model_columns,
    filter_usable_quotes,
)
from farewright.sources.tables import read_table, create_small_dataframe

# Accuracy for percentile_approx: the rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 5_000


def _feature_values(quotes: DataFrame, feature_names: Collection[str]) -> DataFrame:
    return filter_usable_quotes(quotes).select(*model_columns(feature_names))


def feature_bin_edges(spark: SparkSession, data_dir: str, bins: int = 25) -> DataFrame:
    """Compute approximate equal-frequency bin edges for each wide-range feature."""
    probabilities = [i / bins for i in range(1, bins)]
    features_df = _feature_values(
        read_table(spark, data_dir, "fare_quotes"), WIDE_RANGE_FEATURES
    )
    quantiles_df = limit_sketch_partitions(features_df).agg(
        F.count("*").alias("usable_rows"),
        *(
            F.percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(name)
            for name in WIDE_RANGE_FEATURES
        ),
    )
    return (
        quantiles_df.unpivot(
            "usable_rows", list(WIDE_RANGE_FEATURES), "feature", "edges"
        )
        .select("feature", F.posexplode("edges").alias("at", "edge"), "usable_rows")
        .select("feature", (F.col("at") + 1).alias("edge_no"), "edge", "usable_rows")
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the fare label."""
    columns = sorted((*NUMERIC_FEATURES, LABEL))
    features_df = _feature_values(read_table(spark, data_dir, "fare_quotes"), columns)
    usable_rows, correlations = compute_correlations(features_df, columns)
    return create_small_dataframe(
        spark,
        (
            (*pair, correlation, usable_rows)
            for pair, correlation in correlations.items()
        ),
        "feature_a string, feature_b string, correlation double, usable_rows bigint",
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric feature's distribution drift between the quote history and the feed."""
    history = read_table(spark, data_dir, "fare_quotes")
    feed = deduplicate_quotes(read_table(spark, data_dir, "quote_feed"))
    feature_dfs = (
        _feature_values(quotes, NUMERIC_FEATURES) for quotes in (history, feed)
    )
    return compare_distributions(*feature_dfs, NUMERIC_FEATURES).toDF(
        "feature", "history_mean", "feed_mean", "max_gap"
    )
