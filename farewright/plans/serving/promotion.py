"""Model retraining with recent quotes and champion/challenger promotion."""

from __future__ import annotations

import posixpath
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.functions.dates import utc_day
from farewright.functions.values import is_finite
from farewright.operators.cleaning import union_all
from farewright.operators.ensembles import RegressionMetrics, fit_model
from farewright.operators.vectors import get_num_categories, mark_categorical
from farewright.plans.modelling.presets import FOREST
from farewright.plans.modelling.training_table import TrainingTable
from farewright.plans.preparation.rules import (
    DESTINATION,
    FEATURES,
    LABEL,
    deduplicate_quotes,
    model_input,
)
from farewright.plans.serving.fare_model import FareModel
from farewright.sources.files import join_path
from farewright.sources.tables import read_table, create_small_dataframe
from farewright.sources.versions import Journal
from farewright.sources.workspace import materialize, resolve_output_folder

_RESULT_SCHEMA = (
    "candidate string, train_rows bigint, trial_rows bigint, r2 double, rmse double,"
    " in_service boolean"
)


class ModelRegistry:
    """Tracks model versions, their evaluation metrics and the current production version."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._models_dir = join_path(root, "models")
        self._service = Journal(spark, join_path(root, "in_service"))

    @property
    def in_service(self) -> str | None:
        """The production model version, or None if no model has been promoted."""
        return self._service.latest["version"] if self._service.latest else None

    def add(self, model: FareModel) -> str:
        """Register a model without promoting it and return its version."""
        return posixpath.basename(model.publish(self._models_dir))

    def load(self, version: str) -> FareModel:
        """Load a saved model."""
        return FareModel.load(self._spark, join_path(self._models_dir, version))

    def trials(self, version: str) -> Journal:
        """Return the journal of evaluation metrics for a model version."""
        return Journal(self._spark, join_path(self._models_dir, version, "trials"))

    def put_in_service(self, version: str) -> None:
        """Atomically promote a saved model version to production."""
        self._service.record({"version": version})


def _split_recent_quotes(
    feed: DataFrame, dictionary: DataFrame, holdout_days: int
) -> tuple[DataFrame, DataFrame]:
    """Split the feed into training and holdout model input, holding out the most recent days."""
    labelled_df = feed.filter(F.col("quoted_at").isNotNull() & is_finite(LABEL))
    input_df = model_input(
        deduplicate_quotes(labelled_df, "quoted_at"),
        dictionary,
        "quote_id",
        "quoted_at",
    )
    recent_df = materialize(input_df.sortWithinPartitions("quote_id"), "recent-quotes")
    (last_day,) = recent_df.agg(F.max(utc_day("quoted_at"))).first()
    if last_day is None:
        return recent_df, recent_df
    is_holdout = utc_day("quoted_at") > last_day - timedelta(days=holdout_days)
    return recent_df.filter(~is_holdout), recent_df.filter(is_holdout)


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_days: int = 7,
) -> DataFrame:
    """Retrain the random forest with recent quotes and promote it if it improves holdout RMSE.

    The holdout set is the last ``holdout_days`` days of the feed. ``output_dir`` is the root of a
    :class:`ModelRegistry`. The champion is its production model or, on the first run, a random
    forest fitted on the history alone. Promotion is the last step, so a run that fails earlier
    leaves the champion in production.
    """
    registry = ModelRegistry(
        spark, resolve_output_folder(spark, "retrain_and_promote", output_dir)
    )
    champion = registry.load(registry.in_service) if registry.in_service else None
    table = TrainingTable.read(
        spark, data_dir, extending=champion.dictionary if champion else None
    )
    feed = read_table(spark, data_dir, "quote_feed")
    recent_train_df, holdout_df = _split_recent_quotes(
        feed, table.dictionary, holdout_days
    )
    combined_train_df = mark_categorical(
        union_all(df.select(*FEATURES, LABEL) for df in (table.rows, recent_train_df)),
        DESTINATION.number,
        get_num_categories(table.rows, DESTINATION.number),
    )

    def evaluate_and_record(version: str, candidate: FareModel) -> RegressionMetrics:
        metrics = candidate.model.evaluate(holdout_df)
        registry.trials(version).record(metrics._asdict())
        return metrics

    with table.pool() as pool:
        challenger_future = pool.submit(fit_model, FOREST, combined_train_df)
        if champion is None:
            baseline_model = pool.submit(fit_model, FOREST, table.rows).result()
            champion = FareModel(baseline_model, table.dictionary)
            registry.put_in_service(registry.add(champion))
        champion_metrics = evaluate_and_record(registry.in_service, champion)
    challenger = FareModel(challenger_future.result(), table.dictionary)
    challenger_version = registry.add(challenger)
    challenger_metrics = evaluate_and_record(challenger_version, challenger)

    promoted = (
        challenger_metrics.rows > 0 and challenger_metrics.rmse < champion_metrics.rmse
    )
    if promoted:
        registry.put_in_service(challenger_version)
    rows = [
        ("champion", champion.model.fit_rows, *champion_metrics, not promoted),
        ("challenger", challenger.model.fit_rows, *challenger_metrics, promoted),
    ]
    return create_small_dataframe(spark, rows, _RESULT_SCHEMA)
