"""Hourly data quality metrics for the quote feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.functions.dates import MICROS_PER_HOUR, utc_day, utc_hour
from farewright.functions.values import is_finite
from farewright.plans.preparation.rules import is_usable
from farewright.schemas import QUOTE_FEED
from farewright.sources.files import join_path
from farewright.sources.stored_table import BatchId, StoredTable
from farewright.sources.workspace import resolve_output_folder
from farewright.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    cached,
    day_partitioned_table,
    deduplicate_against_table,
    read_stream,
    run_stream,
)

# A quote that takes longer than this to arrive is late.
LATE_AFTER_MICROS = MICROS_PER_HOUR

_COUNT_COLUMNS = (
    "stored_rows",
    "quotes",
    "late_quotes",
    "unpriced_quotes",
    "unusable_quotes",
)


def _message_health_counts(feed_df: DataFrame) -> DataFrame:
    """Return each message's contribution to the hourly counts, assuming it is not a duplicate."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("quoted_at")
    return feed_df.select(
        "quote_id",
        utc_hour("received_at").alias("hour_start"),
        F.lit(1).alias("quotes"),
        (delay_micros > LATE_AFTER_MICROS).cast("int").alias("late_quotes"),
        (~is_finite("total_fare")).cast("int").alias("unpriced_quotes"),
        (~is_usable()).cast("int").alias("unusable_quotes"),
    )


def _count_increments(batch_df: DataFrame, new_quotes_df: DataFrame) -> DataFrame:
    row_counts_df = batch_df.select("hour_start", F.lit(1).alias("stored_rows"))
    return row_counts_df.unionByName(new_quotes_df, allowMissingColumns=True)


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    totals = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS)
    return counts.groupBy("hour_start").agg(*totals)


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track duplicate, late, unpriced and unusable quote counts in the ``hourly`` table."""
    job_dir = resolve_output_folder(spark, "stream_feed_health", output_dir)
    health_df = _message_health_counts(
        read_stream(spark, data_dir, "quote_feed", QUOTE_FEED, pace)
    )
    ids_df = health_df.select("quote_id", "hour_start")
    seen_table = day_partitioned_table(
        join_path(job_dir, "seen"), ids_df, utc_day("hour_start")
    )
    hourly_table = StoredTable(
        spark,
        join_path(job_dir, "hourly"),
        _sum_hourly_counts(_count_increments(health_df, health_df)).schema,
        merge=_sum_hourly_counts,
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(
            deduplicate_against_table(batch_df, seen_table, "quote_id")
        ) as new_quotes_df:
            # Commit counts first: after a failure between commits, a replay must still see these quotes as new.
            hourly_table.commit(_count_increments(batch_df, new_quotes_df), batch_id)
            seen_table.commit(new_quotes_df, batch_id)

    run_stream(health_df, process_batch, join_path(job_dir, "checkpoint"), pace)
    return hourly_table.read()
