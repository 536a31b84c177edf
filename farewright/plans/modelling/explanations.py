"""Global and per-prediction explanations for fitted fare models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farewright.operators.attribution import with_contributions
from farewright.operators.ensembles import PREDICTION_COL, ModelSpec, fit_model
from farewright.operators.inspection import (
    compute_partial_dependence,
    compute_permutation_rmse,
)
from farewright.operators.vectors import compute_bounds
from farewright.plans.modelling.presets import BOOSTED, FOREST
from farewright.plans.modelling.training_table import TrainingTable
from farewright.plans.preparation.rules import (
    LABEL,
    QUOTE_KEY_COLUMNS,
    WIDE_RANGE_FEATURES,
)
from farewright.plans.preparation.splits import split_name
from farewright.sources.tables import ROW_KEY, create_small_dataframe


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the increase in the boosted model's test RMSE when each is permuted."""
    table = TrainingTable.read(spark, data_dir)
    baseline, errors = compute_permutation_rmse(
        fit_model(BOOSTED, table.train), table.test, ROW_KEY
    )
    if baseline is None:
        raise ValueError("there are no test rows to shuffle")
    ranked_features = sorted(
        errors, key=lambda feature: (baseline - errors[feature], feature)
    )
    rows = (
        (
            feature,
            table.size,
            baseline,
            errors[feature],
            errors[feature] - baseline,
            rank,
        )
        for rank, feature in enumerate(ranked_features, start=1)
    )
    return create_small_dataframe(
        spark,
        rows,
        "feature string, usable_rows bigint, baseline_rmse double, shuffled_rmse double,"
        " rmse_increase double, importance_rank int",
    )


def partial_dependence(
    spark: SparkSession, data_dir: str, num_steps: int = 10
) -> DataFrame:
    """Compute the random forest's partial dependence on flight day, distance, duration and fare."""
    table = TrainingTable.read(spark, data_dir)
    grid = [
        (feature, step, low + (high - low) * step / num_steps)
        for feature, (low, high) in compute_bounds(
            table.rows, WIDE_RANGE_FEATURES
        ).items()
        for step in range(num_steps + 1)
    ]
    feature_values = [(feature, value) for feature, _, value in grid]
    means = compute_partial_dependence(
        fit_model(FOREST, table.rows), table.rows, feature_values
    )
    return create_small_dataframe(
        spark,
        (
            (name, step, value, means[name, value], table.size)
            for name, step, value in grid
        ),
        "feature string, point_no int, feature_value double, mean_prediction double,"
        " usable_rows bigint",
    )


def explain_predictions(
    spark: SparkSession, data_dir: str, spec: ModelSpec = FOREST
) -> DataFrame:
    """Decompose each quote's predicted fare into a baseline and per-feature contributions.

    The model is fitted on the training rows. In every row, ``baseline`` and the
    ``<feature>_contribution`` columns sum to ``prediction``.
    """
    table = TrainingTable.read(spark, data_dir, keep=QUOTE_KEY_COLUMNS)
    return with_contributions(fit_model(spec, table.train), table.rows).select(
        *QUOTE_KEY_COLUMNS,
        LABEL,
        split_name().alias("split"),
        PREDICTION_COL,
        "baseline",
        *(f"{feature}_contribution" for feature in spec.features),
    )
