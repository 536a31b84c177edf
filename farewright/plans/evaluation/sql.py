"""DuckDB reference queries used in tests to verify the Spark evaluation jobs."""

from farewright.plans.preparation.sql import (
    DISTINCT_FEED,
    PREPARED_FEED,
    PREPARED_HISTORY,
)

PAIRS = f"""(
    SELECT *, estimate - total_fare AS error
    FROM (SELECT DISTINCT * FROM served_estimates) JOIN {DISTINCT_FEED} USING (quote_id)
    WHERE isfinite(estimate) AND isfinite(total_fare))"""

RMSE = "sqrt(avg(error * error))"

R2 = """CASE WHEN count(error) = 0 THEN NULL
    WHEN min(total_fare) < max(total_fare) THEN 1 - avg(error * error) / var_pop(total_fare)
    WHEN bool_and(error = 0) THEN 'NaN'::DOUBLE ELSE '-Infinity'::DOUBLE END"""

REGRESSION_METRICS = f"""
SELECT model, count(*) AS pairs, {R2} AS r2, {RMSE} AS rmse FROM {PAIRS} GROUP BY model
"""

R2_BY_ORIGIN = f"""
SELECT model, starting_airport, count(*) AS pairs, {R2} AS r2 FROM {PAIRS} GROUP BY 1, 2
"""

RMSE_BY_WEEKS_AHEAD = f"""
SELECT model, floor((flight_date - search_date) / 7)::INT AS weeks_ahead, count(*) AS pairs,
       {RMSE} AS rmse
FROM {PAIRS} GROUP BY 1, 2
"""

ERRORS_BY_SEGMENT = f"""
SELECT model, dimension, segment, count(*) AS pairs, {RMSE} AS rmse, avg(abs(error)) AS mae,
       avg(estimate) AS mean_estimate, avg(total_fare) AS mean_fare
FROM (SELECT *,
             unnest(['destination_airport', 'flight_month', 'is_basic_economy', 'is_non_stop'])
                 AS dimension,
             unnest([destination_airport, strftime(flight_date, '%Y-%m'),
                     is_basic_economy::TEXT, is_non_stop::TEXT]) AS segment
      FROM {PAIRS})
GROUP BY model, dimension, segment
"""

CALIBRATION_BY_FARE_BAND = f"""
SELECT model, greatest(0, least(20, floor(estimate / 50)))::INT AS band, count(*) AS pairs,
       avg(estimate) AS mean_estimate, avg(total_fare) AS mean_fare, {RMSE} AS rmse,
       count(*) FILTER (estimate > total_fare) / count(*) AS over_share
FROM {PAIRS} GROUP BY 1, 2
"""

LARGEST_ERRORS = f"""
SELECT estimate_id, model, destination_airport,
       (row_number() OVER (PARTITION BY model, destination_airport
                           ORDER BY abs(error) DESC, estimate_id))::INT AS error_rank,
       quote_id, estimate, total_fare, abs(error) AS abs_error
FROM {PAIRS} QUALIFY error_rank <= 20
"""

PAIRED_MODEL_COMPARISON = f"""
WITH latest AS (
    SELECT quote_id, model, abs(error) AS miss FROM {PAIRS}
    QUALIFY row_number() OVER (PARTITION BY quote_id, model
                               ORDER BY served_at DESC, estimate_id DESC) = 1)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS shared_quotes,
       count(*) FILTER (b.miss - a.miss >= 0.001) AS wins_a,
       count(*) FILTER (a.miss - b.miss >= 0.001) AS wins_b,
       count(*) FILTER (abs(a.miss - b.miss) < 0.001) AS draws,
       sqrt(avg(a.miss * a.miss)) AS rmse_a, sqrt(avg(b.miss * b.miss)) AS rmse_b
FROM latest a JOIN latest b ON a.quote_id = b.quote_id AND a.model < b.model GROUP BY 1, 2
"""

BASELINE_METRICS = f"""
WITH history AS {PREPARED_HISTORY},
means AS (SELECT destination_airport, avg(total_fare) AS mean_fare FROM history GROUP BY 1),
tested AS (
    SELECT total_fare, (SELECT avg(total_fare) FROM history) AS overall_mean,
           coalesce(mean_fare, (SELECT avg(total_fare) FROM history)) AS destination_mean,
           CASE WHEN (SELECT min(base_fare) < max(base_fare) FROM history)
                THEN (SELECT regr_intercept(total_fare, base_fare) FROM history)
                     + (SELECT regr_slope(total_fare, base_fare) FROM history) * base_fare
                ELSE (SELECT avg(total_fare) FROM history) END AS base_fare_line
    FROM {PREPARED_FEED} LEFT JOIN means USING (destination_airport)
    WHERE quote_id IN (SELECT quote_id FROM quote_feed WHERE isfinite(total_fare))),
errors AS (
    SELECT unnest(['overall_mean', 'destination_mean', 'base_fare_line']) AS baseline, total_fare,
           unnest([overall_mean, destination_mean, base_fare_line]) - total_fare AS error
    FROM tested)
SELECT baseline, (SELECT count(*) FROM history) AS train_rows, count(total_fare) AS test_rows,
       {R2} AS r2, {RMSE} AS rmse
FROM (VALUES ('overall_mean'), ('destination_mean'), ('base_fare_line')) AS baselines(baseline)
LEFT JOIN errors USING (baseline) GROUP BY baseline
"""
