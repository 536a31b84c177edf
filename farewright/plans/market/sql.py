"""DuckDB reference queries that the tests use to verify the Spark fare summaries."""

_PRICED_QUOTES = (
    "(SELECT * FROM fare_quotes WHERE isfinite(total_fare) AND total_fare > 0)"
)

SEASONAL_FARE_ROLLUP = f"""
SELECT CASE grouping(region_name, flight_year, flight_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'region' ELSE 'all' END AS grain,
       region_name, flight_year, flight_month, count(*) AS quotes, avg(total_fare) AS mean_fare,
       min(total_fare) AS min_fare, max(total_fare) AS max_fare
FROM (SELECT coalesce(region_name, 'unknown') AS region_name, year(flight_date)::INT AS flight_year,
             month(flight_date)::INT AS flight_month, total_fare
      FROM {_PRICED_QUOTES} LEFT JOIN airports ON airport_code = destination_airport
      WHERE flight_date IS NOT NULL)
GROUP BY ROLLUP (region_name, flight_year, flight_month) HAVING count(*) > 0
"""

BOOKING_CURVE = f"""
SELECT destination_airport, (flight_date - search_date)::INT AS days_ahead, count(*) AS quotes,
       avg(total_fare) AS mean_fare, median(total_fare) AS median_fare,
       avg(total_fare) / any_value(usual_fare) AS fare_index
FROM (SELECT *, avg(total_fare) OVER (PARTITION BY destination_airport) AS usual_fare
      FROM {_PRICED_QUOTES} WHERE destination_airport <> '' AND search_date <= flight_date)
GROUP BY 1, 2
"""

FARE_CLASS_CUBE = f"""
SELECT coalesce(a, 'all') AS basic_economy, coalesce(b, 'all') AS refundable,
       coalesce(c, 'all') AS non_stop, count(*) AS quotes, avg(base_fare) AS mean_base_fare,
       avg(total_fare) AS mean_total_fare, sum(base_fare) / sum(total_fare) AS base_share
FROM (SELECT coalesce(is_basic_economy::TEXT, 'unknown') AS a,
             coalesce(is_refundable::TEXT, 'unknown') AS b,
             coalesce(is_non_stop::TEXT, 'unknown') AS c, base_fare, total_fare
      FROM {_PRICED_QUOTES} WHERE isfinite(base_fare) AND base_fare > 0)
GROUP BY CUBE (a, b, c) HAVING count(*) > 0
"""

ITINERARY_FARE_CHANGES = f"""
WITH daily AS (
    SELECT leg_id, search_date, min(total_fare) AS fare,
           fare - lag(fare) OVER (PARTITION BY leg_id ORDER BY search_date) AS change
    FROM {_PRICED_QUOTES} WHERE search_date IS NOT NULL GROUP BY leg_id, search_date)
SELECT leg_id, count(*) AS days_quoted, first(fare ORDER BY search_date) AS first_fare,
       last(fare ORDER BY search_date) AS last_fare, min(fare) AS lowest_fare,
       first(search_date ORDER BY fare, search_date) AS cheapest_day,
       count(*) FILTER (change > 0) AS rises, count(*) FILTER (change < 0) AS drops
FROM daily GROUP BY leg_id
"""
