"""Per-quote scoring: prediction intervals and underpriced quote detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.functions import draws
from farewright.functions.metrics import absolute_error
from farewright.operators.cleaning import union_all
from farewright.operators.ensembles import (
    PREDICTION_COL,
    TrainingSet,
    fit_model,
    training_set,
)
from farewright.operators.quantiles import order_statistics
from farewright.plans.modelling.presets import BOOSTED, HOLDOUT_TRAIN_RATIO
from farewright.plans.modelling.training_table import TrainingTable
from farewright.plans.preparation.rules import LABEL, QUOTE_KEY_COLUMNS
from farewright.plans.preparation.splits import FOLDS, is_held_out, is_train
from farewright.sources.workspace import checkpoint_dataframe


def fare_prediction_intervals(
    spark: SparkSession, data_dir: str, coverage_percent: int = 90
) -> DataFrame:
    """Compute a prediction interval for each fare, targeting ``coverage_percent`` coverage.

    Uses split conformal prediction: the margin is an exact quantile of the absolute errors on
    calibration rows, which the model was not fitted on.
    """
    table = TrainingTable.read(spark, data_dir, keep=QUOTE_KEY_COLUMNS)
    held_out = is_held_out(HOLDOUT_TRAIN_RATIO["boosted"])
    split = F.when(~is_train(), "test").when(held_out, "calibration").otherwise("fit")
    scored = fit_model(BOOSTED, table.train.filter(~held_out)).predict(table.rows)

    calibration = scored.filter(is_train() & held_out)
    errors = checkpoint_dataframe(
        calibration.select(absolute_error(LABEL, PREDICTION_COL).alias("error"))
    )

    def margin_rank(row_count: Column) -> Column:
        return F.least(row_count, F.ceil(coverage_percent * (row_count + 1) / 100))

    margin = order_statistics(errors, [], "error", margin=margin_rank).first()["margin"]
    return scored.select(
        *QUOTE_KEY_COLUMNS,
        LABEL,
        split.alias("split"),
        PREDICTION_COL,
        (F.col(PREDICTION_COL) - margin).alias("lower_fare"),
        (F.col(PREDICTION_COL) + margin).alias("upper_fare"),
    )


def underpriced_quotes(
    spark: SparkSession, data_dir: str, bargain_ratio: float = 0.7
) -> DataFrame:
    """Flag quotes priced below ``bargain_ratio`` times their predicted fare.

    Predictions are out-of-fold, with folds grouped by itinerary, and exclude the base fare.
    Training on either the same itinerary or the base fare would leak the label.
    """
    table = TrainingTable.read(spark, data_dir, keep=QUOTE_KEY_COLUMNS)
    priced_quotes = table.rows.filter(F.col(LABEL) > 0)
    with_fold = priced_quotes.withColumn(
        "fold", draws.random_int(FOLDS, "itinerary", "leg_id")
    )
    spec = BOOSTED.without("base_fare")

    def predict_fold(fold: int, train_set: TrainingSet) -> DataFrame:
        return train_set.fit(spec).predict(with_fold.filter(F.col("fold") == fold))

    with training_set(
        with_fold.drop(*QUOTE_KEY_COLUMNS), spec.features
    ) as dataset, table.pool() as pool:
        train_sets = dataset.subsets(*(F.col("fold") != fold for fold in range(FOLDS)))
        scored = union_all(pool.map(predict_fold, range(FOLDS), train_sets))
    return scored.select(
        *QUOTE_KEY_COLUMNS,
        LABEL,
        "fold",
        F.col(PREDICTION_COL).alias("expected_fare"),
        (F.col(LABEL) < bargain_ratio * F.col(PREDICTION_COL)).alias("is_bargain"),
    )
