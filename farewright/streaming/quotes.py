"""Streaming jobs that prepare and score incoming quotes with exactly-once semantics."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.functions.dates import utc_day
from farewright.operators.concurrency import run_concurrently
from farewright.operators.ensembles import PREDICTION_COL
from farewright.plans.modelling.presets import FOREST
from farewright.plans.preparation.destinations import category_dictionary
from farewright.plans.preparation.rules import (
    DESTINATION,
    LABEL,
    prepare,
    unusable_quotes,
)
from farewright.plans.serving.batch import train_model
from farewright.plans.serving.fare_model import SCORED, FareModel
from farewright.schemas import QUOTE_FEED
from farewright.sources.files import join_path
from farewright.sources.stored_table import BatchId, StoredTable
from farewright.sources.versions import Journal, find_published, read_published
from farewright.sources.workspace import resolve_output_folder
from farewright.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    day_partitioned_table,
    deduplicate_against_table,
    read_stream,
    run_stream,
)

Selector = Callable[[DataFrame], DataFrame]


def _append_deduplicated(
    stream_df: DataFrame, job_dir: str, pace: TriggerConfig, **selectors: Selector
) -> dict[str, StoredTable]:
    """Append each selector's deduplicated output to a table of the same name, partitioned by arrival day."""
    tables = {
        name: day_partitioned_table(
            join_path(job_dir, name), selector(stream_df), utc_day("received_at")
        )
        for name, selector in selectors.items()
    }

    def append_to_table(name: str, batch_df: DataFrame, batch_id: BatchId) -> None:
        table = tables[name]
        table.commit(
            deduplicate_against_table(selectors[name](batch_df), table, "quote_id"),
            batch_id,
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        run_concurrently(
            stream_df.sparkSession,
            *(partial(append_to_table, name, batch_df, batch_id) for name in tables),
        )

    run_stream(stream_df, process_batch, join_path(job_dir, "checkpoint"), pace)
    return tables


def stream_prepare_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append each incoming quote exactly once to ``prepared``, or to ``rejected`` if it is unusable.

    The category dictionary is built from historical quotes on the first run and reused across restarts.
    """
    job_dir = resolve_output_folder(spark, "stream_prepare_quotes", output_dir)
    dictionary_dir = join_path(job_dir, "dictionary")
    if not find_published(spark, dictionary_dir):
        category_dictionary(spark, data_dir, dictionary_dir)
    dictionary_df = read_published(spark, dictionary_dir)

    feed_df = read_stream(spark, data_dir, "quote_feed", QUOTE_FEED, pace)
    prepare_quotes = partial(prepare, dictionary=dictionary_df)
    tables = _append_deduplicated(
        feed_df, job_dir, pace, prepared=prepare_quotes, rejected=unusable_quotes
    )
    return tables["prepared"].read().drop("quoted_at", "received_at")


def _load_pinned_model(spark: SparkSession, data_dir: str, job_dir: str) -> FareModel:
    """Load the model version pinned on the stream's first run, ignoring any newer versions."""
    model_dir = join_path(job_dir, "model")
    version_journal = Journal(spark, join_path(job_dir, "model_in_use"))
    if version_journal.latest is None:
        model_path = find_published(spark, model_dir) or train_model(
            spark, data_dir, model_dir, FOREST
        )
        version_journal.record({"version": posixpath.basename(model_path)})
    return FareModel.load(
        spark, join_path(model_dir, version_journal.latest["version"])
    )


def stream_score_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append predicted fares to ``predictions`` and unscored quotes to ``set_aside``.

    The model published under ``model`` on the first run is pinned for the life of the stream. If
    there is none, a random forest is trained on historical quotes and saved there.
    """
    job_dir = resolve_output_folder(spark, "stream_score_quotes", output_dir)
    feed_df = read_stream(spark, data_dir, "quote_feed", QUOTE_FEED, pace)
    is_scored = F.col("status") == SCORED
    output_columns = ("quote_id", "leg_id", PREDICTION_COL, LABEL)
    tables = _append_deduplicated(
        _load_pinned_model(spark, data_dir, job_dir).score(feed_df),
        job_dir,
        pace,
        predictions=lambda df: df.filter(is_scored).select(
            *output_columns, "received_at"
        ),
        set_aside=lambda df: df.filter(~is_scored).drop(
            DESTINATION.number, PREDICTION_COL
        ),
    )
    return tables["predictions"].read().select(*output_columns)
