"""Run each preparation step in isolation over all quotes, so its effect can be inspected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.functions.values import is_finite
from farewright.operators.cleaning import zero_fill
from farewright.plans.preparation.rules import (
    LABEL,
    NUMERIC_FEATURES,
    UNUSED_COLUMNS,
    derived_columns,
)
from farewright.schemas import QUOTE
from farewright.sources.tables import read_table


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the calendar features and the duration in minutes; null for missing or invalid input."""
    quotes = read_table(spark, data_dir, "fare_quotes").select(*QUOTE.names)
    return quotes.withColumns(derived_columns())


def cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric features and flags to double, preserving nulls."""
    double_cols = (F.col(name).cast("double") for name in NUMERIC_FEATURES)
    return derive_columns(spark, data_dir).select("leg_id", "search_date", *double_cols)


def fill_numeric_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric values with zero, leaving string, date and boolean columns unchanged."""
    return zero_fill(read_table(spark, data_dir, "fare_quotes").select(*QUOTE.names))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the columns not used by any model."""
    return read_table(spark, data_dir, "fare_quotes").drop(*UNUSED_COLUMNS)


def _aggregate_fares_by(
    spark: SparkSession, data_dir: str, group_col: str
) -> DataFrame:
    return (
        derive_columns(spark, data_dir)
        .groupBy(group_col)
        .agg(
            F.count("*").alias("quotes"),
            F.avg(F.when(is_finite(LABEL), F.col(LABEL))).alias("mean_fare"),
        )
    )


def flight_day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes and average their fares by the flight's day of the year."""
    return _aggregate_fares_by(spark, data_dir, "flight_day_of_year")


def flight_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes and average their fares by the flight's month."""
    return _aggregate_fares_by(spark, data_dir, "flight_month")


def flight_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes and average their fares by the flight's year."""
    return _aggregate_fares_by(spark, data_dir, "flight_year")


def search_day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes and average their fares by the search's day of the year."""
    return _aggregate_fares_by(spark, data_dir, "search_day_of_year")
