"""Training and batch scoring as separate steps that share only a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farewright.operators.ensembles import PREDICTION_COL, ModelSpec, fit_model
from farewright.plans.modelling.presets import BOOSTED
from farewright.plans.modelling.training_table import TrainingTable
from farewright.plans.preparation.rules import DESTINATION, LABEL, deduplicate_quotes
from farewright.plans.serving.fare_model import FareModel
from farewright.sources.files import join_path
from farewright.sources.tables import read_table
from farewright.sources.versions import publish_table
from farewright.sources.workspace import resolve_output_folder


def train_model(
    spark: SparkSession, data_dir: str, model_dir: str, spec: ModelSpec
) -> str:
    """Fit a model on the full quote history, publish it and return the version directory."""
    table = TrainingTable.read(spark, data_dir)
    return FareModel(fit_model(spec, table.rows), table.dictionary).publish(model_dir)


def score_feed(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Score the deduplicated quote feed with the latest saved model and publish the result."""
    quotes = deduplicate_quotes(read_table(spark, data_dir, "quote_feed"))
    scored = FareModel.load_latest(spark, model_dir).score(quotes)
    result = scored.select(
        "quote_id", "status", DESTINATION.number, PREDICTION_COL, LABEL
    )
    return publish_table(result, output_dir)


def batch_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a boosted model, then load it and score the quote feed."""
    job_dir = resolve_output_folder(spark, "batch_score", output_dir)
    model_dir = join_path(job_dir, "model")
    train_model(spark, data_dir, model_dir, BOOSTED)
    return score_feed(spark, data_dir, model_dir, join_path(job_dir, "scored"))
