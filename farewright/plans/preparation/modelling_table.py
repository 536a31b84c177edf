"""Build the modelling table and its feature vectors, and quarantine rejected quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.operators.cleaning import union_all
from farewright.operators.concurrency import run_concurrently
from farewright.operators.vectors import (
    FEATURES_COL,
    build_assembler,
    mark_categorical,
    compute_bounds,
    min_max_scale,
    vector_to_columns,
)
from farewright.plans.preparation.rules import (
    DESTINATION,
    FEATURES,
    LABEL,
    build_destination_dictionary,
    deduplicate_quotes,
    model_input,
    prepare,
    unusable_quotes,
)
from farewright.sources.files import join_path
from farewright.sources.tables import read_table
from farewright.sources.versions import publish_table, publishing
from farewright.sources.workspace import resolve_output_folder


def prepare_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform raw quotes into the 18-column modelling table.

    Publishes ``prepared``, the unusable quotes as ``rejected``, and the ``dictionary`` together.
    """
    quotes = read_table(spark, data_dir, "fare_quotes")
    dictionary = build_destination_dictionary(quotes)
    prepared = prepare(quotes, dictionary)
    with publishing(
        spark, resolve_output_folder(spark, "prepare_flights", output_dir)
    ) as folder:
        run_concurrently(
            spark,
            lambda: prepared.write.parquet(join_path(folder, "prepared")),
            lambda: unusable_quotes(quotes).write.parquet(
                join_path(folder, "rejected")
            ),
            lambda: dictionary.write.parquet(join_path(folder, "dictionary")),
        )
    return spark.read.schema(prepared.schema).parquet(join_path(folder, "prepared"))


def rejected_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine quotes that fail validation, with all their columns and a rejection reason."""
    rejected = unusable_quotes(read_table(spark, data_dir, "fare_quotes"))
    published = publish_table(
        rejected, resolve_output_folder(spark, "rejected_quotes", output_dir)
    )
    return published.select(
        "leg_id", "search_date", "destination_airport", "travel_duration", "reason"
    )


def assemble_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the model input for each usable quote: ten features in a fixed order and the label.

    The published table holds one vector per row, with the destination marked as categorical.
    The returned DataFrame expands the vector into one column per feature.
    """
    quotes = read_table(spark, data_dir, "fare_quotes")
    dictionary = build_destination_dictionary(quotes)
    rows = model_input(quotes, dictionary, "leg_id", "search_date")
    with_metadata = mark_categorical(rows, DESTINATION.number, dictionary.count())
    vectors = (
        build_assembler(FEATURES)
        .transform(with_metadata)
        .select("leg_id", "search_date", FEATURES_COL, LABEL)
    )
    published = publish_table(
        vectors, resolve_output_folder(spark, "assemble_features", output_dir)
    )
    return published.select(
        "leg_id", "search_date", *vector_to_columns(FEATURES), LABEL
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the features of history and feed quotes, using bounds from the history only."""
    quotes = read_table(spark, data_dir, "fare_quotes")
    feed = deduplicate_quotes(read_table(spark, data_dir, "quote_feed"), "leg_id")
    dictionary = build_destination_dictionary(quotes)
    bounds = compute_bounds(model_input(quotes, dictionary), FEATURES)
    common_cols = [name for name in feed.columns if name != "quote_id"]
    all_quotes = union_all(
        df.select(F.lit(source).alias("source"), *common_cols)
        for source, df in {"history": quotes, "feed": feed}.items()
    )
    features = model_input(
        all_quotes, dictionary, "source", "leg_id", "search_date"
    ).drop(LABEL)
    return min_max_scale(features, bounds)
