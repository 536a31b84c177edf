"""Simple baseline fare predictors for benchmarking the tree ensembles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.functions.metrics import is_constant, r2, rmse
from farewright.functions.values import is_finite
from farewright.operators.joins import lookup_join
from farewright.plans.preparation.rules import (
    LABEL,
    model_columns,
    filter_usable_quotes,
)
from farewright.sources.tables import read_table
from farewright.sources.workspace import checkpoint_dataframe


def _select_fares(quotes_df: DataFrame, *extra_cols: str) -> DataFrame:
    fare_cols = model_columns(["base_fare", LABEL])
    return filter_usable_quotes(quotes_df).select(
        *extra_cols, "destination_airport", *fare_cols
    )


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit overall mean, destination mean and base-fare regression baselines; test on the feed."""
    train_df = _select_fares(read_table(spark, data_dir, "fare_quotes"))
    labeled_df = read_table(spark, data_dir, "quote_feed").filter(is_finite(LABEL))
    test_df = _select_fares(labeled_df, "quote_id").distinct()

    # Fit all three baselines in one pass; the rollup's grand total row has a null destination.
    slope = F.try_divide(F.covar_pop("base_fare", LABEL), F.var_pop("base_fare"))
    train_stats_df = checkpoint_dataframe(
        train_df.rollup("destination_airport").agg(
            F.count("*").alias("train_rows"),
            F.avg(LABEL).alias("mean_fare"),
            F.avg("base_fare").alias("mean_base_fare"),
            F.when(is_constant("base_fare"), 0.0).otherwise(slope).alias("slope"),
        )
    )
    grand_total = (
        train_stats_df.filter(F.col("destination_airport").isNull())
        .drop("destination_airport")
        .first()
    )
    train_rows, *coefficients = grand_total or (0, None, None, None)
    mean_fare, mean_base_fare, slope = (
        F.lit(value).cast("double") for value in coefficients
    )

    predictions = {
        "overall_mean": mean_fare,
        "destination_mean": F.coalesce("mean_fare", mean_fare),
        "base_fare_line": mean_fare + slope * (F.col("base_fare") - mean_base_fare),
    }
    metric_structs = (
        F.struct(
            F.lit(name).alias("baseline"),
            F.lit(train_rows).cast("long").alias("train_rows"),
            F.count("*").alias("test_rows"),
            r2(LABEL, name).alias("r2"),
            rmse(LABEL, name).alias("rmse"),
        )
        for name in predictions
    )
    destination_means_df = train_stats_df.select("destination_airport", "mean_fare")
    return (
        lookup_join(test_df, destination_means_df, ["destination_airport"], "left")
        .withColumns(predictions)
        .agg(F.array(*metric_structs).alias("scores"))
        .select(F.inline("scores"))
    )
