"""Data quality checks on the raw quotes, upstream of modelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.functions.durations import (
    is_duration,
    is_full_duration_match,
    parse_duration_minutes,
)
from farewright.functions.segments import (
    first_item,
    has_one_item,
    parse_numeric_item,
    last_item,
    sum_segments,
)
from farewright.functions.values import has_text, is_finite, is_infinite
from farewright.operators.joins import broadcast_if_small, lookup_join
from farewright.operators.ordering import top_n
from farewright.operators.quantiles import order_statistics
from farewright.sources.tables import read_table
from farewright.sources.workspace import checkpoint_dataframe

PREVIEW_ORDER = (
    "leg_id",
    "search_date",
    "flight_date",
    "starting_airport",
    "destination_airport",
    "travel_duration",
    "total_fare",
)

NUMERIC_COLUMNS = (
    "elapsed_days",
    "base_fare",
    "total_fare",
    "seats_remaining",
    "total_travel_distance",
)

# Tukey's fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5

# A fare must be more than this far outside a fence, so rounding error cannot flag an outlier.
FENCE_TOLERANCE = 0.001


def preview_rows(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the first ``count`` quotes in a deterministic order, regardless of storage order."""
    quotes = read_table(spark, data_dir, "fare_quotes").select(*PREVIEW_ORDER)
    return top_n(quotes, PREVIEW_ORDER, count, "row_no")


def duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct duration into minutes, with a status of complete, partial or invalid."""
    duration_col = "travel_duration"
    status = (
        F.when(is_full_duration_match(duration_col), "complete")
        .when(is_duration(duration_col), "partial")
        .otherwise("invalid")
    )
    return (
        read_table(spark, data_dir, "fare_quotes")
        .groupBy(duration_col)
        .agg(F.count("*").alias("quotes"))
        .select(
            duration_col,
            parse_duration_minutes(duration_col).alias("total_minutes"),
            status.alias("status"),
            "quotes",
        )
    )


def _fill_profile(name: str) -> Column:
    value = F.col(name).cast("double")
    finite = F.when(is_finite(name), value)
    filled = F.when(~is_infinite(name), F.coalesce(finite, F.lit(0.0)))
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count_if(value.isNull()).alias("null_count"),
        F.count_if(F.isnan(value)).alias("nan_count"),
        F.count_if(is_infinite(name)).alias("infinite_count"),
        F.count_if(value == 0).alias("zero_count"),
        F.min(finite).alias("min_value"),
        F.max(finite).alias("max_value"),
        F.avg(finite).alias("mean_value"),
        F.stddev_pop(finite).alias("stddev_value"),
        F.avg(filled).alias("mean_after_fill"),
        F.stddev_pop(filled).alias("stddev_after_fill"),
    )


def zero_fill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns before and after filling nulls and NaNs with zero."""
    profiles = F.array(*map(_fill_profile, NUMERIC_COLUMNS)).alias("profiles")
    return (
        read_table(spark, data_dir, "fare_quotes")
        .agg(profiles)
        .select(F.inline("profiles"))
    )


def unknown_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes missing from the airports table and suggest any trimmed, uppercased match."""
    airports = broadcast_if_small(
        read_table(spark, data_dir, "airports").select("airport_code")
    )
    code_counts = (
        read_table(spark, data_dir, "fare_quotes")
        .unpivot(
            "search_date",
            ["starting_airport", "destination_airport"],
            "column_name",
            "code",
        )
        .filter(has_text("code"))
        .groupBy("column_name", "code")
        .agg(
            F.count("*").alias("quotes"),
            F.min("search_date").alias("first_search_date"),
        )
    )
    return (
        code_counts.join(airports, F.col("code") == F.col("airport_code"), "left_anti")
        .join(airports, F.upper(F.trim("code")) == F.col("airport_code"), "left")
        .withColumnRenamed("airport_code", "suggested_code")
    )


def _segment_checks() -> dict[str, Column]:
    """Build checks comparing itinerary fields with the segment lists; null means unknown."""
    arrivals_col = "segments_arrival_airport_code"
    departure_time = parse_numeric_item(
        first_item("segments_departure_time_epoch_seconds")
    )
    arrival_time = parse_numeric_item(last_item("segments_arrival_time_epoch_seconds"))
    return {
        "non_stop": F.col("is_non_stop") == has_one_item(arrivals_col),
        "destination": F.col("destination_airport") == last_item(arrivals_col),
        "distance": F.col("total_travel_distance") == sum_segments("segments_distance"),
        "duration": 60 * parse_duration_minutes("travel_duration")
        == arrival_time - departure_time,
    }


def segment_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the itinerary fields used by the models against the segment lists."""
    checks = _segment_checks()
    check_counts = (
        F.struct(
            F.lit(name).alias("check_name"),
            F.count_if(F.col(name)).alias("passed_rows"),
            F.count_if(~F.col(name)).alias("failed_rows"),
            F.count_if(F.col(name).isNull()).alias("unknown_rows"),
        )
        for name in checks
    )
    return (
        read_table(spark, data_dir, "fare_quotes")
        .withColumns(checks)
        .agg(F.array(*check_counts).alias("tallies"))
        .select(F.inline("tallies"))
    )


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes whose fare is an outlier for their destination under the IQR rule."""
    quotes = (
        read_table(spark, data_dir, "fare_quotes")
        .filter(is_finite("total_fare") & has_text("destination_airport"))
        .select("leg_id", "search_date", "destination_airport", "total_fare")
    )
    quartiles = order_statistics(
        quotes,
        ["destination_airport"],
        "total_fare",
        q1=lambda n: F.ceil(n / 4),
        q3=lambda n: F.ceil(3 * n / 4),
    )
    fare = F.col("total_fare")
    fence_offset = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_low = F.col("q1") - fence_offset - fare > FENCE_TOLERANCE
    is_high = fare - (F.col("q3") + fence_offset) > FENCE_TOLERANCE
    return (
        lookup_join(quotes, checkpoint_dataframe(quartiles), ["destination_airport"])
        .filter(is_low | is_high)
        .select(
            *quotes.columns,
            "q1",
            "q3",
            F.when(is_low, "low").otherwise("high").alias("side"),
        )
    )
