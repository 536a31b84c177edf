"""Forecast the probability that an itinerary's fare drops within a week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from farewright.functions.values import is_positive
from farewright.operators.ensembles import PREDICTION_COL, ModelSpec, fit_model
from farewright.sources.tables import ROW_KEY, read_table
from farewright.sources.workspace import materialize

HORIZON_DAYS = 7
TEST_DAYS = 60


def fare_drop_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a fare drop within seven days, per itinerary and search date.

    Each day uses its cheapest quote, and ``will_drop`` is null if no quote follows within the week.
    The last 60 days form the ``test`` split; the ``gap`` before it prevents test data from leaking
    into training labels. A random forest is fitted on all labelled ``train`` rows, and its leaf
    drop rates give the probability. The probability is null if there are no such rows.
    """
    daily_quotes = _select_cheapest_daily_quotes(
        read_table(spark, data_dir, "fare_quotes")
    )
    features = _fare_history_features()
    horizon_window = _itinerary_date_window().rangeBetween(1, HORIZON_DAYS)
    label_and_key = {
        "will_drop": F.min("total_fare").over(horizon_window) < F.col("total_fare"),
        ROW_KEY: F.xxhash64("leg_id", "search_date"),
    }
    table = materialize(
        daily_quotes.withColumns({**features, **label_and_key}), "itinerary-days"
    )

    (latest_day,) = table.agg(F.max(F.unix_date("search_date"))).first()
    age_days = F.lit(latest_day) - F.unix_date("search_date")
    split = F.when(age_days < TEST_DAYS, "test").when(
        age_days < TEST_DAYS + HORIZON_DAYS, "gap"
    )
    split_df = table.withColumn("split", split.otherwise("train"))
    labelled_df = split_df.filter(
        (F.col("split") == "train") & F.col("will_drop").isNotNull()
    )
    if labelled_df.isEmpty():
        scored_df = split_df.withColumn(PREDICTION_COL, F.lit(None).cast("double"))
    else:
        feature_cols = ("days_ahead", "seats_remaining", "total_fare", *features)
        spec = ModelSpec("forest", feature_cols, "dropped", num_trees=30, max_depth=8)
        train_df = labelled_df.withColumn(spec.label, F.col("will_drop").cast("double"))
        scored_df = fit_model(spec, train_df).predict(split_df)
    return scored_df.select(
        "leg_id",
        "search_date",
        "days_ahead",
        "seats_remaining",
        "total_fare",
        "will_drop",
        "split",
        F.col(PREDICTION_COL).alias("drop_probability"),
    )


def _select_cheapest_daily_quotes(quotes: DataFrame) -> DataFrame:
    """Return the cheapest quote for each itinerary and search date.

    Ties are broken by earliest flight, then by fewest seats remaining.
    """
    days_ahead = F.datediff("flight_date", "search_date")
    offer = F.struct(
        "total_fare",
        days_ahead.alias("days_ahead"),
        F.coalesce("seats_remaining", F.lit(0)).alias("seats_remaining"),
    )
    return (
        quotes.filter(is_positive("total_fare") & days_ahead.isNotNull())
        .groupBy("leg_id", "search_date")
        .agg(F.min(offer).alias("offer"))
        .select("leg_id", "search_date", "offer.*")
    )


def _itinerary_date_window() -> WindowSpec:
    return Window.partitionBy("leg_id").orderBy(F.unix_date("search_date"))


def _fare_history_features() -> dict[str, Column]:
    """Build fare log-ratio and search frequency features from each itinerary's history."""
    fare = F.col("total_fare")
    day = F.col("search_date")
    running_window = _itinerary_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prior_window = _itinerary_date_window().rowsBetween(Window.unboundedPreceding, -1)

    def log_ratio(reference_fare: Column) -> Column:
        return F.coalesce(F.log(fare) - F.log(reference_fare), F.lit(0.0))

    return {
        "above_previous": log_ratio(F.lag(fare).over(_itinerary_date_window())),
        "above_lowest": log_ratio(F.min(fare).over(prior_window)),
        "above_highest": log_ratio(F.max(fare).over(prior_window)),
        "above_usual": F.log(fare) - F.avg(F.log(fare)).over(running_window),
        "days_quoted": F.count("*").over(running_window),
        "days_quoted_last_week": F.count("*").over(
            _itinerary_date_window().rangeBetween(-HORIZON_DAYS, 0)
        ),
        "days_since_previous": F.coalesce(
            F.datediff(day, F.lag(day).over(_itinerary_date_window())), F.lit(0)
        ),
        "search_weekday": F.dayofweek(day),
    }
