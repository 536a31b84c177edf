"""DuckDB reference queries for testing the exactly reproducible parts of the modelling jobs."""

FARE_DROP_LABELS = """
WITH days AS (
    SELECT leg_id, search_date, (flight_date - search_date)::INT AS days_ahead,
           coalesce(seats_remaining, 0) AS seats, total_fare
    FROM fare_quotes WHERE days_ahead IS NOT NULL AND isfinite(total_fare) AND total_fare > 0
    QUALIFY row_number() OVER (
        PARTITION BY leg_id, search_date ORDER BY total_fare, flight_date, seats) = 1)
SELECT leg_id, search_date, days_ahead, seats AS seats_remaining, total_fare,
       (SELECT bool_or(later.total_fare < days.total_fare) FROM days AS later
        WHERE later.leg_id = days.leg_id
          AND later.search_date - days.search_date BETWEEN 1 AND 7) AS will_drop,
       CASE WHEN max(search_date) OVER () - search_date < 60 THEN 'test'
            WHEN max(search_date) OVER () - search_date < 67 THEN 'gap' ELSE 'train' END AS split
FROM days
"""
