"""Daily R2 and RMSE per model, computed by joining the estimate and quote streams."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farewright.functions.dates import utc_day
from farewright.functions.metrics import compute_r2, squared_error
from farewright.operators.cleaning import union_all
from farewright.operators.concurrency import run_concurrently
from farewright.operators.joins import lookup_join
from farewright.plans.evaluation.pairs import (
    FARE_AND_ESTIMATE,
    filter_valid_estimates,
    select_quoted_fares,
)
from farewright.schemas import QUOTE_FEED, SERVED_ESTIMATES
from farewright.sources.files import join_path
from farewright.sources.stored_table import BatchId, StoredTable
from farewright.sources.workspace import resolve_output_folder
from farewright.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    cached,
    deduplicate_against_table,
    read_stream,
    run_stream,
    id_partitioned_table,
    lookup_by_ids,
)

_DAILY_KEY_COLUMNS = ("model", "served_day")
_DAILY_METRICS_SCHEMA = (
    "model string, served_day date, pairs bigint, r2 double, rmse double, squared_errors double,"
    " mean_fare double, squared_deviations double, min_fare double, max_fare double"
)


def _compute_moments(pairs_df: DataFrame) -> DataFrame:
    """Compute mergeable statistics per model and day so metrics can be updated incrementally."""
    return pairs_df.groupBy(*_DAILY_KEY_COLUMNS).agg(
        F.count("*").alias("pairs"),
        F.sum(squared_error(*FARE_AND_ESTIMATE)).alias("squared_errors"),
        F.avg("total_fare").alias("mean_fare"),
        (F.var_pop("total_fare") * F.count("*")).alias("squared_deviations"),
        F.min("total_fare").alias("min_fare"),
        F.max("total_fare").alias("max_fare"),
    )


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Merge partial daily aggregates, re-centring deviations to avoid catastrophic cancellation."""
    day_window = Window.partitionBy(*_DAILY_KEY_COLUMNS)
    day_mean = F.sum(F.col("pairs") * F.col("mean_fare")).over(day_window) / F.sum(
        "pairs"
    ).over(day_window)
    deviation_correction = F.col("pairs") * squared_error("day_mean", "mean_fare")
    squared_errors = F.col("squared_errors")
    is_constant_fare = F.col("min_fare") == F.col("max_fare")
    return (
        moments.withColumn("day_mean", day_mean)
        .groupBy(*_DAILY_KEY_COLUMNS)
        .agg(
            F.sum("pairs").alias("pairs"),
            F.sum("squared_errors").alias("squared_errors"),
            F.max("day_mean").alias("mean_fare"),
            F.sum(F.col("squared_deviations") + deviation_correction).alias(
                "squared_deviations"
            ),
            F.min("min_fare").alias("min_fare"),
            F.max("max_fare").alias("max_fare"),
        )
        .withColumn(
            "r2",
            compute_r2(squared_errors, F.col("squared_deviations"), is_constant_fare),
        )
        .withColumn("rmse", F.sqrt(squared_errors / F.col("pairs")))
    )


def _join_new_pairs(
    new_estimates_df: DataFrame,
    new_fares_df: DataFrame,
    estimates_table: StoredTable,
    fares_table: StoredTable,
) -> DataFrame:
    """Return the estimate-fare pairs completed by this batch, so each is emitted exactly once."""
    join_inputs = [(new_estimates_df, new_fares_df)]
    if not fares_table.is_empty:
        join_inputs.append(
            (new_estimates_df, lookup_by_ids(fares_table, new_estimates_df, "quote_id"))
        )
    if not estimates_table.is_empty:
        join_inputs.append(
            (lookup_by_ids(estimates_table, new_fares_df, "quote_id"), new_fares_df)
        )
    return union_all(
        lookup_join(estimates_df, fares_df, ["quote_id"])
        for estimates_df, fares_df in join_inputs
    )


def stream_model_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join estimates to quotes in either arrival order and update the ``daily`` metrics table."""
    job_dir = resolve_output_folder(spark, "stream_model_metrics", output_dir)
    serving_log_df = read_stream(
        spark, data_dir, "served_estimates", SERVED_ESTIMATES, pace
    )
    feed_df = read_stream(spark, data_dir, "quote_feed", QUOTE_FEED, pace)
    estimates_df = filter_valid_estimates(serving_log_df).select(
        "estimate_id",
        "quote_id",
        "model",
        utc_day("served_at").alias("served_day"),
        "estimate",
    )
    fares_df = select_quoted_fares(feed_df)
    output_path = partial(join_path, job_dir)
    estimates_table = id_partitioned_table(
        output_path("estimates"), estimates_df, "quote_id"
    )
    fares_table = id_partitioned_table(output_path("fares"), fares_df, "quote_id")
    daily_table = StoredTable(
        spark,
        output_path("daily"),
        StructType.fromDDL(_DAILY_METRICS_SCHEMA),
        merge=_merge_moments,
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        is_estimate = F.col("estimate_id").isNotNull()
        batch_estimates_df = batch_df.filter(is_estimate).select(*estimates_df.columns)
        batch_fares_df = batch_df.filter(~is_estimate).select(*fares_df.columns)
        with (
            cached(
                deduplicate_against_table(
                    batch_estimates_df, estimates_table, "estimate_id"
                )
            ) as new_estimates_df,
            cached(
                deduplicate_against_table(batch_fares_df, fares_table, "quote_id")
            ) as new_fares_df,
        ):
            # Commit metrics first: after a failure between commits, a replay must still see these rows as new.
            daily_table.commit(
                _compute_moments(
                    _join_new_pairs(
                        new_estimates_df, new_fares_df, estimates_table, fares_table
                    )
                ),
                batch_id,
            )
            run_concurrently(
                spark,
                lambda: estimates_table.commit(new_estimates_df, batch_id),
                lambda: fares_table.commit(new_fares_df, batch_id),
            )

    combined_df = estimates_df.unionByName(fares_df, allowMissingColumns=True)
    run_stream(combined_df, process_batch, output_path("checkpoint"), pace)
    return daily_table.read().select(*_DAILY_KEY_COLUMNS, "pairs", "r2", "rmse")
