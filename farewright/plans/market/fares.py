"""Fare aggregations by season, booking lead time, fare class, route and itinerary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farewright.functions.dates import year_month
from farewright.functions.values import has_text, is_positive
from farewright.operators.joins import broadcast_if_small
from farewright.operators.quantiles import limit_sketch_partitions, order_statistics
from farewright.plans.preparation.rules import FLAGS
from farewright.sources.tables import read_table

# A route quantile's rank error is at most the route's quote count divided by this value.
ROUTE_PERCENTILE_ACCURACY = 1_000

# 2**14 HyperLogLog registers give distinct itinerary counts a standard error of 0.8%.
ITINERARY_SKETCH_BITS = 14


def _read_priced_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fare_quotes").filter(is_positive("total_fare"))


def seasonal_fare_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fares by destination region, flight year and flight month, with subtotals."""
    regions = read_table(spark, data_dir, "airports").select(
        F.col("airport_code").alias("destination_airport"), "region_name"
    )
    # Pre-aggregate so that the join and rollup process a few groups instead of every quote.
    monthly_stats = (
        _read_priced_quotes(spark, data_dir)
        .filter(F.col("flight_date").isNotNull())
        .groupBy(
            "destination_airport",
            F.year("flight_date").alias("flight_year"),
            F.month("flight_date").alias("flight_month"),
        )
        .agg(
            F.count("*").alias("quotes"),
            F.sum("total_fare").alias("fare_sum"),
            F.min("total_fare").alias("min_fare"),
            F.max("total_fare").alias("max_fare"),
        )
    )
    rollup_cols = ("region_name", "flight_year", "flight_month")
    grain = F.lit(["month", "year", "region", "all"])[F.bit_count(F.grouping_id())]
    return (
        monthly_stats.join(broadcast_if_small(regions), "destination_airport", "left")
        .fillna("unknown", ["region_name"])
        .rollup(*rollup_cols)
        .agg(
            grain.alias("grain"),
            F.sum("quotes").alias("quotes"),
            (F.sum("fare_sum") / F.sum("quotes")).alias("mean_fare"),
            F.min("min_fare").alias("min_fare"),
            F.max("max_fare").alias("max_fare"),
        )
        .select("grain", *rollup_cols, "quotes", "mean_fare", "min_fare", "max_fare")
    )


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fares by destination and lead time (days between search and flight)."""
    quotes = (
        _read_priced_quotes(spark, data_dir)
        .withColumn("days_ahead", F.datediff("flight_date", "search_date"))
        .filter(has_text("destination_airport") & (F.col("days_ahead") >= 0))
    )
    group_cols = ("destination_airport", "days_ahead")
    curve = order_statistics(
        quotes,
        group_cols,
        "total_fare",
        lower_middle=lambda size: F.ceil(size / 2),
        upper_middle=lambda size: F.floor(size / 2) + 1,
    ).select(
        *group_cols,
        F.col("size").alias("quotes"),
        F.col("mean").alias("mean_fare"),
        (F.col("lower_middle") / 2 + F.col("upper_middle") / 2).alias("median_fare"),
    )
    # Window partitions stay small: one row per lead time, regardless of quote volume.
    destination_window = Window.partitionBy("destination_airport")
    fare_sum = F.sum(F.col("mean_fare") * F.col("quotes")).over(destination_window)
    destination_mean_fare = fare_sum / F.sum("quotes").over(destination_window)
    return curve.withColumn("fare_index", F.col("mean_fare") / destination_mean_fare)


def fare_class_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean fares and the base fare share for every combination of fare class flags."""
    dimensions = {
        flag.removeprefix("is_"): F.coalesce(
            F.col(flag).cast("string"), F.lit("unknown")
        )
        for flag in FLAGS
    }
    class_totals = (
        _read_priced_quotes(spark, data_dir)
        .filter(is_positive("base_fare"))
        .groupBy(*FLAGS)
        .agg(
            F.count("*").alias("quotes"),
            F.sum("base_fare").alias("base_sum"),
            F.sum("total_fare").alias("total_sum"),
        )
    )
    return (
        class_totals.withColumns(dimensions)
        .cube(*dimensions)
        .agg(
            F.sum("quotes").alias("quotes"),
            (F.sum("base_sum") / F.sum("quotes")).alias("mean_base_fare"),
            (F.sum("total_sum") / F.sum("quotes")).alias("mean_total_fare"),
            (F.sum("base_sum") / F.sum("total_sum")).alias("base_share"),
        )
        .fillna("all", list(dimensions))
    )


def itinerary_fare_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each itinerary's daily fare changes and find the first date of its lowest fare."""
    daily_fares = (
        _read_priced_quotes(spark, data_dir)
        .filter(F.col("search_date").isNotNull())
        .groupBy("leg_id", "search_date")
        .agg(F.min("total_fare").alias("fare"))
    )
    # Window partitions stay small: one row per search date, regardless of quote volume.
    window = Window.partitionBy("leg_id").orderBy("search_date")
    prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
    fare = F.col("fare")
    is_new_low = F.col("earlier_low").isNull() | (fare < F.col("earlier_low"))
    return (
        daily_fares.withColumns(
            {
                "previous": F.lag(fare).over(window),
                "earlier_low": F.min(fare).over(prior_window),
            }
        )
        .groupBy("leg_id")
        .agg(
            F.count("*").alias("days_quoted"),
            F.min_by(fare, "search_date").alias("first_fare"),
            F.max_by(fare, "search_date").alias("last_fare"),
            F.min(fare).alias("lowest_fare"),
            F.max(F.when(is_new_low, F.col("search_date"))).alias("cheapest_day"),
            F.count_if(fare > F.col("previous")).alias("rises"),
            F.count_if(fare < F.col("previous")).alias("drops"),
        )
    )


def route_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th fare percentiles for each route."""
    route_cols = ("starting_airport", "destination_airport")
    percentiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    fares = F.percentile_approx(
        "total_fare", list(percentiles.values()), ROUTE_PERCENTILE_ACCURACY
    )
    quantiles = (fares[i].alias(name) for i, name in enumerate(percentiles))
    quotes = _read_priced_quotes(spark, data_dir).filter(
        has_text(route_cols[0]) & has_text(route_cols[1])
    )
    return (
        limit_sketch_partitions(quotes)
        .groupBy(*route_cols)
        .agg(F.count("*").alias("quotes"), *quantiles)
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count from the HLL registers alone, independent of row order.

    The self-union is needed because an unmerged sketch's estimate depends on insertion order.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def distinct_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct itinerary count for each destination, by search month and overall."""
    # HLL sketches ignore empty strings, so hash the IDs first.
    sketch = F.hll_sketch_agg(F.xxhash64("leg_id"), ITINERARY_SKETCH_BITS)
    monthly_sketches = (
        read_table(spark, data_dir, "fare_quotes")
        .filter(F.col("search_date").isNotNull() & has_text("destination_airport"))
        .groupBy("destination_airport", F.trunc("search_date", "month").alias("month"))
        .agg(F.count("*").alias("quotes"), sketch.alias("sketch"))
    )
    return (
        monthly_sketches.withColumn(
            "search_month", F.explode(F.array(year_month("month"), F.lit("all")))
        )
        .groupBy("destination_airport", "search_month")
        .agg(
            F.sum("quotes").alias("quotes"),
            _estimate_distinct_count(F.hll_union_agg("sketch")).alias("itineraries"),
        )
    )
