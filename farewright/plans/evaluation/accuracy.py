"""Accuracy reports for logged model estimates: overall, by segment and for tail errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.functions.dates import year_month
from farewright.functions.metrics import absolute_error, mae, r2, rmse
from farewright.operators.bootstrap import bootstrap_rmse
from farewright.operators.ordering import top_n_per_group
from farewright.plans.evaluation.pairs import FARE_AND_ESTIMATE, read_estimate_pairs

FARE_BAND_WIDTH = 50
TOP_FARE_BAND = 20

# A quantile's rank error is at most the model's pair count divided by this value.
ERROR_PERCENTILE_ACCURACY = 5_000


def _pair_count() -> Column:
    return F.count("*").alias("pairs")


def _rmse() -> Column:
    return rmse(*FARE_AND_ESTIMATE).alias("rmse")


def _mean_estimate_and_fare() -> list[Column]:
    return [
        F.avg("estimate").alias("mean_estimate"),
        F.avg("total_fare").alias("mean_fare"),
    ]


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's R2 and RMSE against actual quoted fares."""
    by_model = read_estimate_pairs(spark, data_dir).groupBy("model")
    return by_model.agg(_pair_count(), r2(*FARE_AND_ESTIMATE).alias("r2"), _rmse())


def metric_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's R2 per origin airport, since each fare study covers one origin."""
    by_origin = read_estimate_pairs(spark, data_dir, "starting_airport").groupBy(
        "model", "starting_airport"
    )
    return by_origin.agg(_pair_count(), r2(*FARE_AND_ESTIMATE).alias("r2"))


def metric_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's RMSE by lead time, in whole weeks from search to flight."""
    weeks_ahead = F.floor(F.datediff("flight_date", "search_date") / 7).cast("int")
    pairs_df = read_estimate_pairs(spark, data_dir, "search_date", "flight_date")
    return pairs_df.groupBy("model", weeks_ahead.alias("weeks_ahead")).agg(
        _pair_count(), _rmse()
    )


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's errors by destination, flight month, basic economy and non-stop."""
    dimensions = {
        "destination_airport": F.col("destination_airport"),
        "flight_month": year_month("flight_date"),
        "is_basic_economy": F.col("is_basic_economy").cast("string"),
        "is_non_stop": F.col("is_non_stop").cast("string"),
    }
    quote_columns = (
        "destination_airport",
        "flight_date",
        "is_basic_economy",
        "is_non_stop",
    )
    return (
        read_estimate_pairs(spark, data_dir, *quote_columns)
        .withColumns(dimensions)
        .unpivot(
            ["model", *FARE_AND_ESTIMATE], list(dimensions), "dimension", "segment"
        )
        .groupBy("model", "dimension", "segment")
        .agg(
            _pair_count(),
            _rmse(),
            mae(*FARE_AND_ESTIMATE).alias("mae"),
            *_mean_estimate_and_fare(),
        )
    )


def calibration_by_fare_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's over- or underestimation per band of estimated fare."""
    scaled_estimate = F.col("estimate") / FARE_BAND_WIDTH
    band = F.floor(
        F.least(F.greatest(scaled_estimate, F.lit(0)), F.lit(TOP_FARE_BAND))
    ).cast("int")
    is_overestimate = (F.col("estimate") > F.col("total_fare")).cast("double")
    return (
        read_estimate_pairs(spark, data_dir)
        .groupBy("model", band.alias("band"))
        .agg(
            _pair_count(),
            *_mean_estimate_and_fare(),
            _rmse(),
            F.avg(is_overestimate).alias("over_share"),
        )
    )


def largest_errors(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the top ``count`` estimates by absolute error for each model and destination."""
    group_by = ("model", "destination_airport")
    pairs_df = read_estimate_pairs(spark, data_dir, "destination_airport")
    errors_df = pairs_df.withColumn("abs_error", absolute_error(*FARE_AND_ESTIMATE))
    top_errors_df = top_n_per_group(
        errors_df, group_by, [F.desc("abs_error"), "estimate_id"], count, "error_rank"
    )
    return top_errors_df.select(
        "estimate_id",
        *group_by,
        "error_rank",
        "quote_id",
        "estimate",
        "total_fare",
        "abs_error",
    )


def error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's median and tail absolute errors, which RMSE does not show."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantile_values = F.percentile_approx(
        absolute_error(*FARE_AND_ESTIMATE),
        list(percentiles.values()),
        ERROR_PERCENTILE_ACCURACY,
    )
    quantile_cols = (
        quantile_values[i].alias(name) for i, name in enumerate(percentiles)
    )
    return (
        read_estimate_pairs(spark, data_dir)
        .groupBy("model")
        .agg(_pair_count(), *quantile_cols)
    )


def rmse_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's RMSE."""
    abs_error = absolute_error(*FARE_AND_ESTIMATE)
    intervals_df = bootstrap_rmse(
        read_estimate_pairs(spark, data_dir), ["model"], abs_error, "estimate_id"
    )
    return intervals_df.withColumnRenamed("rows", "pairs")
