"""Compare every SQL-expressible job with its reference query on typical, edge-case and empty tables."""

import pytest

from farewright.plans.evaluation import accuracy, baselines, head_to_head
from farewright.plans.evaluation import sql as evaluation_sql
from farewright.plans.ingestion import deliveries, history
from farewright.plans.ingestion import sql as ingestion_sql
from farewright.plans.market import fares
from farewright.plans.market import sql as market_sql
from farewright.plans.preparation import (
    destinations,
    flights,
    history_features,
    modelling_table,
    steps,
)
from farewright.plans.preparation import sql as preparation_sql
from farewright.plans.quality import features, raw_quotes
from farewright.plans.quality import sql as quality_sql
from farewright.streaming import current_fares, feed_health, model_metrics, quotes
from farewright.streaming import sql as streaming_sql
from tests.compare import assert_matches_sql, physical_plan

REFERENCE_SQL_BY_JOB = {
    deliveries.load_quote_files: ingestion_sql.LOAD_QUOTE_FILES,
    deliveries.quote_file_report: ingestion_sql.QUOTE_FILE_REPORT,
    deliveries.infer_quote_schema: ingestion_sql.INFER_QUOTE_SCHEMA,
    deliveries.cast_date: ingestion_sql.DATE_SPELLINGS,
    history.merge_feed_into_history: ingestion_sql.MERGE_FEED_INTO_HISTORY,
    modelling_table.prepare_flights: preparation_sql.PREPARE_FLIGHTS,
    modelling_table.rejected_quotes: preparation_sql.REJECTED_QUOTES,
    modelling_table.assemble_features: preparation_sql.ASSEMBLE_FEATURES,
    modelling_table.minmax_scale: preparation_sql.MINMAX_SCALE,
    destinations.category_dictionary: preparation_sql.CATEGORY_DICTIONARY,
    destinations.extend_category_dictionary: preparation_sql.EXTEND_CATEGORY_DICTIONARY,
    destinations.category_encode: preparation_sql.CATEGORY_ENCODE,
    flights.flight_segments: preparation_sql.FLIGHT_SEGMENTS,
    history_features.fare_history_features: preparation_sql.FARE_HISTORY_FEATURES,
    steps.derive_columns: preparation_sql.DERIVE_COLUMNS,
    steps.cast_double: preparation_sql.CAST_DOUBLE,
    steps.fill_numeric_nulls: preparation_sql.FILL_NUMERIC_NULLS,
    steps.drop_columns: preparation_sql.DROP_COLUMNS,
    steps.flight_day_of_year: preparation_sql.FARES_BY_FLIGHT_DAY,
    steps.flight_month: preparation_sql.FARES_BY_FLIGHT_MONTH,
    steps.flight_year: preparation_sql.FARES_BY_FLIGHT_YEAR,
    steps.search_day_of_year: preparation_sql.FARES_BY_SEARCH_DAY,
    raw_quotes.preview_rows: quality_sql.PREVIEW_ROWS,
    raw_quotes.duration_minutes: quality_sql.DURATION_MINUTES,
    raw_quotes.zero_fill_impact: quality_sql.ZERO_FILL_IMPACT,
    raw_quotes.unknown_airport_codes: quality_sql.UNKNOWN_AIRPORT_CODES,
    raw_quotes.segment_consistency: quality_sql.SEGMENT_CONSISTENCY,
    raw_quotes.fare_outliers: quality_sql.FARE_OUTLIERS,
    features.feature_correlations: quality_sql.FEATURE_CORRELATIONS,
    features.feature_drift: quality_sql.FEATURE_DRIFT,
    accuracy.regression_metrics: evaluation_sql.REGRESSION_METRICS,
    accuracy.metric_r2: evaluation_sql.R2_BY_ORIGIN,
    accuracy.metric_rmse: evaluation_sql.RMSE_BY_WEEKS_AHEAD,
    accuracy.errors_by_segment: evaluation_sql.ERRORS_BY_SEGMENT,
    accuracy.calibration_by_fare_band: evaluation_sql.CALIBRATION_BY_FARE_BAND,
    accuracy.largest_errors: evaluation_sql.LARGEST_ERRORS,
    head_to_head.paired_model_comparison: evaluation_sql.PAIRED_MODEL_COMPARISON,
    baselines.baseline_metrics: evaluation_sql.BASELINE_METRICS,
    fares.seasonal_fare_rollup: market_sql.SEASONAL_FARE_ROLLUP,
    fares.booking_curve: market_sql.BOOKING_CURVE,
    fares.fare_class_cube: market_sql.FARE_CLASS_CUBE,
    fares.itinerary_fare_changes: market_sql.ITINERARY_FARE_CHANGES,
    quotes.stream_prepare_quotes: streaming_sql.PREPARED_FEED_QUOTES,
    current_fares.stream_current_fares: streaming_sql.CURRENT_FARES,
    model_metrics.stream_model_metrics: streaming_sql.DAILY_MODEL_METRICS,
    feed_health.stream_feed_health: streaming_sql.HOURLY_FEED_HEALTH,
}

SLOW_OPERATORS = (
    "EvalPython",
    "InPandas",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    result = job(spark, data_dir)
    assert_matches_sql(result, data_dir, REFERENCE_SQL_BY_JOB[job])
    assert not any(operator in physical_plan(result) for operator in SLOW_OPERATORS)


@parametrize_jobs
@pytest.mark.usefixtures("as_if_large")
def test_job_matches_reference_sql_on_large_input_code_paths(spark, awkward_dir, job):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, REFERENCE_SQL_BY_JOB[job])
