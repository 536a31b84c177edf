"""Point-in-time features from earlier fares. Unlike the base fare, they cannot leak the label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farewright.functions.values import has_text, is_positive
from farewright.operators.concurrency import run_concurrently
from farewright.operators.joins import lookup_join
from farewright.sources.tables import read_table
from farewright.sources.versions import publish_table
from farewright.sources.workspace import ScratchSpace, resolve_output_folder

ROUTE = ("starting_airport", "destination_airport")


def fare_history_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    route_days: int = 28,
) -> DataFrame:
    """Enrich each quote with the itinerary and route fares known before its search date.

    Only finite, positive fares with a search date are used. ``previous_fare`` is the itinerary's
    minimum fare on the latest earlier day that has one; the ``route_`` columns cover the preceding
    ``route_days`` days. Quotes are pre-aggregated by day, so each window holds one row per day
    regardless of a route's quote volume.
    """
    passthrough_cols = ("leg_id", "search_date", *ROUTE, "total_fare")
    quotes = read_table(spark, data_dir, "fare_quotes").select(*passthrough_cols)
    dated_quotes = quotes.filter(F.col("search_date").isNotNull()).withColumn(
        "fare", F.when(is_positive("total_fare"), F.col("total_fare"))
    )
    with ScratchSpace(spark) as leg_scratch, ScratchSpace(spark) as route_scratch:
        leg_features, route_features = run_concurrently(
            spark,
            lambda: leg_scratch.store(_previous_fares(dated_quotes), "previous-fares"),
            lambda: route_scratch.store(
                _recent_route_fares(dated_quotes, route_days), "route-fares"
            ),
        )
        with_leg_features = lookup_join(
            quotes, leg_features, ["leg_id", "search_date"], "left"
        )
        features = lookup_join(
            with_leg_features, route_features, [*ROUTE, "search_date"], "left"
        ).select(
            *passthrough_cols,
            "previous_search_date",
            "previous_fare",
            F.coalesce("route_quotes", F.lit(0)).alias("route_quotes"),
            "route_mean_fare",
            "route_min_fare",
        )
        return publish_table(
            features, resolve_output_folder(spark, "fare_history_features", output_dir)
        )


def _previous_fares(dated_quotes: DataFrame) -> DataFrame:
    leg_window = Window.partitionBy("leg_id").orderBy("search_date")
    preceding_window = leg_window.rowsBetween(Window.unboundedPreceding, -1)
    date_with_fare = F.when(F.col("fare").isNotNull(), F.col("search_date"))
    daily_fares = dated_quotes.groupBy("leg_id", "search_date").agg(
        F.min("fare").alias("fare")
    )
    return daily_fares.select(
        "leg_id",
        "search_date",
        F.max(date_with_fare).over(preceding_window).alias("previous_search_date"),
        F.last("fare", ignorenulls=True).over(preceding_window).alias("previous_fare"),
    ).dropna()


def _recent_route_fares(dated_quotes: DataFrame, route_days: int) -> DataFrame:
    route_window = Window.partitionBy(*ROUTE).orderBy(F.unix_date("search_date"))
    lookback_window = route_window.rangeBetween(-route_days, -1)
    has_origin, has_destination = map(has_text, ROUTE)
    daily_stats = (
        dated_quotes.filter(has_origin & has_destination)
        .groupBy(*ROUTE, "search_date")
        .agg(
            F.count("fare").alias("n"),
            F.sum("fare").alias("sum"),
            F.min("fare").alias("min"),
        )
    )
    quote_count = F.sum("n").over(lookback_window)
    return daily_stats.select(
        *ROUTE,
        "search_date",
        quote_count.alias("route_quotes"),
        F.try_divide(F.sum("sum").over(lookback_window), quote_count).alias(
            "route_mean_fare"
        ),
        F.min("min").over(lookback_window).alias("route_min_fare"),
    )
