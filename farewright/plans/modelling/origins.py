"""Train one random forest per origin airport.

Each fit is itself distributed, so skew across origins is not a problem. The quotes are prepared
once and partitioned by origin, so each fit reads only its own partition, and small origins
are fitted concurrently while a large one runs.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farewright.functions.paths import folder_name
from farewright.functions.values import has_text
from farewright.operators.concurrency import run_fits
from farewright.operators.ensembles import fit_model
from farewright.operators.vectors import mark_categorical
from farewright.plans.modelling.presets import FOREST
from farewright.plans.preparation.rules import (
    DESTINATION,
    model_input,
    filter_usable_quotes,
)
from farewright.plans.preparation.splits import is_train, with_quote_row_key
from farewright.plans.serving.fare_model import FareModel
from farewright.sources.files import join_path
from farewright.sources.tables import ROW_KEY, read_table, create_small_dataframe
from farewright.sources.workspace import materialize, resolve_output_folder

ORIGIN = "starting_airport"

_DESTINATION_BY_ORIGIN = replace(DESTINATION, group_by=(ORIGIN,))


def per_origin_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_rows: int = 100,
) -> DataFrame:
    """Fit and evaluate a random forest for each origin with at least ``min_rows`` usable quotes.

    Each model is published with its own destination dictionary in a per-origin subfolder.
    """
    models_dir = resolve_output_folder(spark, "per_origin_models", output_dir)
    quotes = with_quote_row_key(read_table(spark, data_dir, "fare_quotes")).filter(
        has_text(ORIGIN)
    )
    dictionaries = _DESTINATION_BY_ORIGIN.build_dictionary(filter_usable_quotes(quotes))
    origin_counts = dictionaries.groupBy(ORIGIN).agg(
        F.sum(DESTINATION.frequency).alias("usable_rows"),
        F.count("*").alias("destinations"),
    )
    has_min_rows = F.col("usable_rows") >= min_rows
    eligible_origins = origin_counts.filter(has_min_rows).withColumn(
        "folder", folder_name(ORIGIN)
    )

    eligible_dictionaries = dictionaries.join(eligible_origins, ORIGIN, "left_semi")
    encoded = model_input(
        quotes, eligible_dictionaries, ROW_KEY, ORIGIN, category=_DESTINATION_BY_ORIGIN
    )
    with_partition_key = encoded.withColumn("folder", folder_name(ORIGIN)).drop(ORIGIN)
    materialized = materialize(
        with_partition_key, "origin-tables", partition_by="folder"
    )

    def train_origin_model(origin: Row) -> tuple:
        origin_rows = materialized.filter(F.col("folder") == origin.folder)
        rows = mark_categorical(origin_rows, DESTINATION.number, origin.destinations)
        model = fit_model(FOREST, rows.filter(is_train()))
        dictionary = dictionaries.filter(F.col(ORIGIN) == origin[ORIGIN]).drop(ORIGIN)
        FareModel(model, dictionary).publish(join_path(models_dir, origin.folder))
        return (origin[ORIGIN], *model.evaluate(rows.filter(~is_train())))

    largest_first = eligible_origins.orderBy(F.desc("usable_rows")).toLocalIterator()
    results = run_fits(
        spark,
        ((row.usable_rows, partial(train_origin_model, row)) for row in largest_first),
    )
    metrics = create_small_dataframe(
        spark, results, f"{ORIGIN} string, test_rows long, r2 double, rmse double"
    )
    status = F.when(has_min_rows, "fitted").otherwise("too_small")
    return origin_counts.withColumn("status", status).join(metrics, ORIGIN, "left")
