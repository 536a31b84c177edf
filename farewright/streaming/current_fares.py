"""Streaming job that maintains the current and lowest fare for each itinerary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.functions.values import is_positive
from farewright.schemas import QUOTE_FEED
from farewright.sources.files import join_path
from farewright.sources.stored_table import StoredTable
from farewright.sources.workspace import resolve_output_folder
from farewright.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_stream,
)

_LATEST_QUOTE_COLUMNS = ("quote_id", "quoted_at", "total_fare", "seats_remaining")


def _aggregate_latest_and_lowest_fares(rows: DataFrame) -> DataFrame:
    """Return the latest quote and lowest fare per itinerary, regardless of row order or duplicates."""
    latest = F.max_by(
        F.struct(*_LATEST_QUOTE_COLUMNS), F.struct("quoted_at", "quote_id")
    )
    return (
        rows.groupBy("leg_id")
        .agg(latest.alias("latest"), F.min("lowest_fare").alias("lowest_fare"))
        .select("leg_id", "latest.*", "lowest_fare")
    )


def stream_current_fares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the itineraries quoted in each micro-batch into the ``fares`` table."""
    job_dir = resolve_output_folder(spark, "stream_current_fares", output_dir)
    quotes_df = (
        read_stream(spark, data_dir, "quote_feed", QUOTE_FEED, pace)
        .filter(F.col("quoted_at").isNotNull() & is_positive("total_fare"))
        .select(
            "leg_id", *_LATEST_QUOTE_COLUMNS, F.col("total_fare").alias("lowest_fare")
        )
    )
    fares_table = StoredTable(
        spark,
        join_path(job_dir, "fares"),
        quotes_df.schema,
        merge=_aggregate_latest_and_lowest_fares,
    )
    run_stream(quotes_df, fares_table.commit, join_path(job_dir, "checkpoint"), pace)
    return fares_table.read()
