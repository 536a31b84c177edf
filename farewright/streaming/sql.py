"""DuckDB reference queries used by the tests to validate the streaming jobs' final tables."""

from farewright.plans.evaluation.sql import PAIRS, R2, RMSE
from farewright.plans.preparation.sql import PREPARED_COLUMNS, PREPARED_FEED, USABLE

PREPARED_FEED_QUOTES = f"SELECT quote_id, {PREPARED_COLUMNS} FROM {PREPARED_FEED}"

CURRENT_FARES = """
SELECT leg_id, quote_id, timezone('UTC', quoted_at) AS quoted_at, total_fare, seats_remaining,
       min(total_fare) OVER (PARTITION BY leg_id) AS lowest_fare
FROM quote_feed WHERE quoted_at IS NOT NULL AND isfinite(total_fare) AND total_fare > 0
QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY quoted_at DESC, quote_id DESC) = 1
"""

DAILY_MODEL_METRICS = f"""
SELECT model, timezone('UTC', served_at)::DATE AS served_day, count(*) AS pairs, {R2} AS r2,
       {RMSE} AS rmse
FROM {PAIRS} GROUP BY 1, 2
"""

HOURLY_FEED_HEALTH = f"""
SELECT date_trunc('hour', timezone('UTC', received_at)) AS hour_start, count(*) AS stored_rows,
       count(DISTINCT quote_id) AS quotes,
       count(DISTINCT quote_id) FILTER (epoch_us(received_at) - epoch_us(quoted_at) > 3600e6)
           AS late_quotes,
       count(DISTINCT quote_id) FILTER (isfinite(total_fare) IS NOT TRUE) AS unpriced_quotes,
       count(DISTINCT quote_id) FILTER (NOT {USABLE}) AS unusable_quotes
FROM quote_feed GROUP BY 1
"""
