"""Join logged estimates to their corresponding quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.functions.values import is_finite
from farewright.operators.joins import lookup_join
from farewright.sources.tables import read_table

# Label and prediction columns, in the order the metric functions expect.
FARE_AND_ESTIMATE = ("total_fare", "estimate")


def filter_valid_estimates(estimates_df: DataFrame) -> DataFrame:
    """Keep log entries with a non-null quote ID and a finite estimate."""
    return estimates_df.filter(F.col("quote_id").isNotNull() & is_finite("estimate"))


def select_quoted_fares(feed_df: DataFrame, *quote_columns: str) -> DataFrame:
    """Select ID, fare and ``quote_columns`` from rows with a finite fare, keeping duplicates."""
    return feed_df.filter(is_finite("total_fare")).select(
        "quote_id", "total_fare", *quote_columns
    )


def join_estimates_to_fares(
    estimates_df: DataFrame, feed_df: DataFrame, *quote_columns: str
) -> DataFrame:
    """Join valid estimates to their quoted fares, dropping exact duplicates but keeping retries."""
    valid_df = filter_valid_estimates(estimates_df).select(
        "estimate_id", "quote_id", "model", "estimate"
    )
    fares_df = select_quoted_fares(feed_df, *quote_columns)
    return lookup_join(valid_df, fares_df, ["quote_id"], has_copies=True).distinct()


def read_estimate_pairs(
    spark: SparkSession, data_dir: str, *quote_columns: str
) -> DataFrame:
    """Read estimates and quotes from ``data_dir`` and apply :func:`join_estimates_to_fares`."""
    estimates_df = read_table(spark, data_dir, "served_estimates")
    return join_estimates_to_fares(
        estimates_df, read_table(spark, data_dir, "quote_feed"), *quote_columns
    )
