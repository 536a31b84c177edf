"""DuckDB reference queries that the tests use to verify the Spark data quality jobs."""

from farewright.plans.preparation.sql import (
    ASSEMBLE_FEATURES,
    FEATURE_VALUES,
    MINUTES,
    PREPARED_FEED,
    PREPARED_HISTORY,
)

PREVIEW_ROWS = """
SELECT (row_number() OVER (
           ORDER BY leg_id, search_date NULLS FIRST, flight_date NULLS FIRST,
                    starting_airport NULLS FIRST, destination_airport NULLS FIRST,
                    travel_duration NULLS FIRST, total_fare NULLS FIRST))::INT AS row_no,
       leg_id, search_date, flight_date, starting_airport, destination_airport, travel_duration,
       total_fare
FROM fare_quotes QUALIFY row_no <= 20
"""

DURATION_MINUTES = rf"""
SELECT travel_duration, {MINUTES} AS total_minutes,
       CASE WHEN regexp_full_match(travel_duration, 'P(\d+D)?(T(\d+H)?(\d+M)?)?') THEN 'complete'
            WHEN starts_with(travel_duration, 'P') THEN 'partial'
            ELSE 'invalid' END AS status,
       count(*) AS quotes
FROM fare_quotes GROUP BY travel_duration
"""

ZERO_FILL_IMPACT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) - count(x) AS null_count,
           count(*) FILTER (isnan(x)) AS nan_count, count(*) FILTER (isinf(x)) AS infinite_count,
           count(*) FILTER (x = 0) AS zero_count, min(finite) AS min_value,
           max(finite) AS max_value, avg(finite) AS mean_value, stddev_pop(finite) AS stddev_value,
           avg(filled) AS mean_after_fill, stddev_pop(filled) AS stddev_after_fill
    FROM (SELECT {name}::DOUBLE AS x, CASE WHEN isfinite(x) THEN x END AS finite,
                 CASE WHEN x IS NULL OR isnan(x) THEN 0 ELSE finite END AS filled
          FROM fare_quotes)"""
    for name in (
        "elapsed_days",
        "base_fare",
        "total_fare",
        "seats_remaining",
        "total_travel_distance",
    )
)

UNKNOWN_AIRPORT_CODES = """
SELECT column_name, code, count(*) AS quotes, min(search_date) AS first_search_date,
       min(airport_code) AS suggested_code
FROM (SELECT unnest(['starting_airport', 'destination_airport']) AS column_name,
             unnest([starting_airport, destination_airport]) AS code, search_date
      FROM fare_quotes)
LEFT JOIN airports ON airport_code = upper(trim(code, ' '))
WHERE code <> '' AND code NOT IN (SELECT airport_code FROM airports)
GROUP BY column_name, code
"""

_NUMERIC_LIST_TEMPLATE = r"""[CASE WHEN regexp_full_match(item, '\d{{1,15}}') THEN item::BIGINT END
    FOR item IN string_split({}, '||')]"""

SEGMENT_CONSISTENCY = f"""
WITH lists AS (
    SELECT *, string_split(segments_arrival_airport_code, '||') AS stops,
           {_NUMERIC_LIST_TEMPLATE.format("segments_distance")} AS miles,
           {_NUMERIC_LIST_TEMPLATE.format("segments_departure_time_epoch_seconds")} AS takeoffs,
           {_NUMERIC_LIST_TEMPLATE.format("segments_arrival_time_epoch_seconds")} AS landings
    FROM fare_quotes),
outcomes AS (
    SELECT unnest(['non_stop', 'destination', 'distance', 'duration']) AS checked,
           unnest([is_non_stop = (len(stops) = 1),
                   destination_airport = stops[-1],
                   CASE WHEN list_count(miles) = len(miles)
                        THEN total_travel_distance = list_sum(miles) END,
                   60 * {MINUTES} = landings[-1] - takeoffs[1]]) AS passed
    FROM lists)
SELECT check_name, count(*) FILTER (passed) AS passed_rows,
       count(*) FILTER (NOT passed) AS failed_rows, count(checked) - count(passed) AS unknown_rows
FROM (VALUES ('non_stop'), ('destination'), ('distance'), ('duration')) AS checks(check_name)
LEFT JOIN outcomes ON checked = check_name GROUP BY check_name
"""

FARE_OUTLIERS = """
WITH ranked AS (
    SELECT leg_id, search_date, destination_airport, total_fare,
           row_number() OVER (PARTITION BY destination_airport ORDER BY total_fare) AS place,
           count(*) OVER (PARTITION BY destination_airport) AS n
    FROM fare_quotes WHERE isfinite(total_fare) AND destination_airport <> ''),
quartiles AS (
    SELECT destination_airport, max(total_fare) FILTER (place = ceil(n / 4)) AS q1,
           max(total_fare) FILTER (place = ceil(3 * n / 4)) AS q3
    FROM ranked GROUP BY destination_airport)
SELECT leg_id, search_date, destination_airport, total_fare, q1, q3,
       CASE WHEN total_fare < q1 THEN 'low' ELSE 'high' END AS side
FROM ranked JOIN quartiles USING (destination_airport)
WHERE total_fare NOT BETWEEN q1 - 1.5 * (q3 - q1) - 0.001 AND q3 + 1.5 * (q3 - q1) + 0.001
"""

_NUMERIC_FEATURES = """'flight_day_of_year', 'elapsed_days', 'is_basic_economy', 'is_refundable',
    'is_non_stop', 'seats_remaining', 'total_travel_distance', 'travel_duration_min', 'base_fare'"""

FEATURE_CORRELATIONS = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM ({ASSEMBLE_FEATURES})),
cells AS (UNPIVOT numbered ON {_NUMERIC_FEATURES}, 'total_fare' INTO NAME feature VALUE x),
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END
               AS correlation
    FROM cells a JOIN cells b ON a.id = b.id AND a.feature < b.feature GROUP BY 1, 2),
variables AS (SELECT unnest([{_NUMERIC_FEATURES}, 'total_fare']) AS feature)
SELECT feature_a, feature_b, correlation, coalesce(n, 0) AS usable_rows
FROM variables a(feature_a) JOIN variables b(feature_b) ON feature_a < feature_b
LEFT JOIN measured USING (feature_a, feature_b)
"""

FEATURE_DRIFT = f"""
WITH sides AS (
    SELECT true AS old, {FEATURE_VALUES} FROM {PREPARED_HISTORY}
    UNION ALL SELECT false, {FEATURE_VALUES} FROM {PREPARED_FEED}),
gaps AS (
    SELECT feature, old, x,
           abs(sum(old::INT) OVER up_to / nullif(sum(old::INT) OVER whole, 0)
               - sum(1 - old::INT) OVER up_to / nullif(sum(1 - old::INT) OVER whole, 0)) AS gap
    FROM (UNPIVOT sides ON {_NUMERIC_FEATURES} INTO NAME feature VALUE x)
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x))
SELECT feature, avg(x) FILTER (old) AS history_mean, avg(x) FILTER (NOT old) AS feed_mean,
       max(gap) AS max_gap
FROM (SELECT unnest([{_NUMERIC_FEATURES}]) AS feature) LEFT JOIN gaps USING (feature)
GROUP BY feature
"""
