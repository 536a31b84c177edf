"""The destination dictionary shared by training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.plans.preparation.rules import (
    DESTINATION,
    build_destination_dictionary,
    filter_usable_quotes,
)
from farewright.sources.tables import read_table
from farewright.sources.versions import find_published, publish_table, read_published
from farewright.sources.workspace import checkpoint_dataframe, resolve_output_folder


def extend_destination_dictionary(
    existing: DataFrame, counts: DataFrame, dictionary_dir: str
) -> DataFrame:
    """Append new destinations from ``counts`` to the dictionary, publishing only if it changed."""
    extended = DESTINATION.extend_dictionary(existing, counts)
    return existing if extended is existing else publish_table(extended, dictionary_dir)


def category_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign destination IDs by descending frequency and publish the dictionary for scoring."""
    dictionary = build_destination_dictionary(
        read_table(spark, data_dir, "fare_quotes")
    )
    return publish_table(
        dictionary, resolve_output_folder(spark, "category_dictionary", output_dir)
    )


def extend_category_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the feed's new destinations to the published dictionary, preserving existing IDs.

    If ``output_dir`` has no dictionary yet, one built from the quote history is published first.
    """
    folder = resolve_output_folder(spark, "extend_category_dictionary", output_dir)
    join_key = DESTINATION.column
    frequency_col = DESTINATION.frequency
    history_dictionary = build_destination_dictionary(
        read_table(spark, data_dir, "fare_quotes")
    )
    messages = filter_usable_quotes(read_table(spark, data_dir, "quote_feed")).select(
        "quote_id", join_key
    )
    feed_counts = checkpoint_dataframe(DESTINATION.count(messages.distinct()))

    if find_published(spark, folder):
        published = extend_destination_dictionary(
            read_published(spark, folder), history_dictionary, folder
        )
    else:
        published = publish_table(history_dictionary, folder)
    return (
        extend_destination_dictionary(published, feed_counts, folder)
        .drop(frequency_col)
        .join(
            history_dictionary.select(
                join_key, F.col(frequency_col).alias("history_quotes")
            ),
            join_key,
            "left",
        )
        .join(
            feed_counts.select(join_key, F.col(frequency_col).alias("feed_quotes")),
            join_key,
            "left",
        )
        .fillna(0, ["history_quotes", "feed_quotes"])
        .withColumn("is_new", F.col("history_quotes") == 0)
    )


def category_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each usable quote's destination as its dictionary ID."""
    quotes = read_table(spark, data_dir, "fare_quotes")
    usable_quotes = filter_usable_quotes(quotes).select(
        "leg_id", "search_date", DESTINATION.column
    )
    return DESTINATION.encode(usable_quotes, build_destination_dictionary(quotes))
