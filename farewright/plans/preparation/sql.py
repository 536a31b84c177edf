"""DuckDB reference queries for testing the output of the Spark preparation jobs."""

from farewright.schemas import SEGMENT_COLUMNS

USABLE = """coalesce(
    starts_with(travel_duration, 'P') AND destination_airport <> ''
    AND is_basic_economy IS NOT NULL AND is_refundable IS NOT NULL AND is_non_stop IS NOT NULL
    AND isinf(base_fare) IS NOT TRUE AND isinf(total_fare) IS NOT TRUE, false)"""

MINUTES = r"""CASE WHEN starts_with(travel_duration, 'P') THEN
    1440 * ('0' || regexp_extract(travel_duration, '^P(\d+)D', 1))::DOUBLE
    + 60 * ('0' || regexp_extract(travel_duration, '^P(?:\d+D)?T(\d+)H', 1))::DOUBLE
    + ('0' || regexp_extract(travel_duration, '^P(?:\d+D)?T(?:\d+H)?(\d+)M', 1))::DOUBLE END"""

DISTINCT_FEED = "(SELECT DISTINCT * FROM quote_feed)"

_QUOTE_COLUMNS = """search_date, flight_date, destination_airport, travel_duration, elapsed_days,
    is_basic_economy, is_refundable, is_non_stop, base_fare, total_fare, seats_remaining,
    total_travel_distance"""

PREPARED_COLUMNS = f"""{_QUOTE_COLUMNS}, flight_day_of_year, travel_duration_min, flight_month,
    flight_year, search_day_of_year, destination_airport_id"""

_ZERO_FILLED = """REPLACE (
    coalesce(elapsed_days, 0) AS elapsed_days,
    CASE WHEN NOT isnan(base_fare) THEN base_fare ELSE 0 END AS base_fare,
    CASE WHEN NOT isnan(total_fare) THEN total_fare ELSE 0 END AS total_fare,
    coalesce(seats_remaining, 0) AS seats_remaining,
    coalesce(total_travel_distance, 0) AS total_travel_distance)"""

_QUOTES_WITHOUT_SEGMENTS = """(
    SELECT leg_id, search_date, flight_date, starting_airport, destination_airport,
           travel_duration, elapsed_days, is_basic_economy, is_refundable, is_non_stop,
           base_fare, total_fare, seats_remaining, total_travel_distance
    FROM fare_quotes)"""

CATEGORY_DICTIONARY = f"""
SELECT destination_airport,
       (row_number() OVER (ORDER BY count(*) DESC, destination_airport) - 1)::DOUBLE
           AS destination_airport_id,
       count(*) AS quotes
FROM fare_quotes WHERE {USABLE} GROUP BY destination_airport
"""

_PREPARED_TEMPLATE = f"""(
    SELECT * {_ZERO_FILLED},
           coalesce(dayofyear(flight_date), 0)::INT AS flight_day_of_year,
           {MINUTES} AS travel_duration_min,
           coalesce(month(flight_date), 0)::INT AS flight_month,
           coalesce(year(flight_date), 0)::INT AS flight_year,
           coalesce(dayofyear(search_date), 0)::INT AS search_day_of_year
    FROM {{source}} LEFT JOIN ({CATEGORY_DICTIONARY}) USING (destination_airport)
    WHERE {USABLE})"""

PREPARED_HISTORY = _PREPARED_TEMPLATE.format(source="fare_quotes")
PREPARED_FEED = _PREPARED_TEMPLATE.format(source=DISTINCT_FEED)

FEATURE_VALUES = """flight_day_of_year::DOUBLE AS flight_day_of_year,
    elapsed_days::DOUBLE AS elapsed_days, is_basic_economy::DOUBLE AS is_basic_economy,
    is_refundable::DOUBLE AS is_refundable, is_non_stop::DOUBLE AS is_non_stop,
    destination_airport_id, seats_remaining::DOUBLE AS seats_remaining,
    total_travel_distance::DOUBLE AS total_travel_distance, travel_duration_min, base_fare"""

PREPARE_FLIGHTS = f"SELECT {PREPARED_COLUMNS} FROM {PREPARED_HISTORY}"

REJECTED_QUOTES = f"""
SELECT leg_id, search_date, destination_airport, travel_duration,
       CASE WHEN starts_with(travel_duration, 'P') IS NOT TRUE THEN 'bad_duration'
            WHEN coalesce(destination_airport, '') = '' THEN 'missing_destination'
            WHEN is_basic_economy IS NULL OR is_refundable IS NULL OR is_non_stop IS NULL
                THEN 'missing_flag'
            ELSE 'infinite_fare' END AS reason
FROM fare_quotes WHERE NOT {USABLE}
"""

ASSEMBLE_FEATURES = f"""
SELECT leg_id, search_date, {FEATURE_VALUES}, total_fare FROM {PREPARED_HISTORY}
"""

_EACH_FEATURE = "COLUMNS(* EXCLUDE (source, leg_id, search_date))"

MINMAX_SCALE = f"""
WITH features AS (
    SELECT 'history' AS source, leg_id, search_date, {FEATURE_VALUES} FROM {PREPARED_HISTORY}
    UNION ALL
    SELECT 'feed', leg_id, search_date, {FEATURE_VALUES} FROM {PREPARED_FEED}
    WHERE destination_airport_id IS NOT NULL)
SELECT source, leg_id, search_date,
       coalesce(({_EACH_FEATURE} - min({_EACH_FEATURE}) FILTER (source = 'history') OVER ())
           / nullif(max({_EACH_FEATURE}) FILTER (source = 'history') OVER ()
                    - min({_EACH_FEATURE}) FILTER (source = 'history') OVER (), 0), 0.5)
FROM features
"""

EXTEND_CATEGORY_DICTIONARY = f"""
WITH history AS ({CATEGORY_DICTIONARY}),
feed AS (SELECT destination_airport, count(*) AS seen FROM {PREPARED_FEED} GROUP BY ALL)
SELECT destination_airport,
       (row_number() OVER (
           ORDER BY history.destination_airport_id NULLS LAST, seen DESC, destination_airport
       ) - 1)::DOUBLE AS destination_airport_id,
       coalesce(quotes, 0) AS history_quotes, coalesce(seen, 0) AS feed_quotes,
       quotes IS NULL AS is_new
FROM history FULL JOIN feed USING (destination_airport)
"""

CATEGORY_ENCODE = f"""
SELECT leg_id, search_date, destination_airport, destination_airport_id FROM {PREPARED_HISTORY}
"""

DERIVE_COLUMNS = f"""
SELECT *, dayofyear(flight_date)::INT AS flight_day_of_year, {MINUTES} AS travel_duration_min,
       month(flight_date)::INT AS flight_month, year(flight_date)::INT AS flight_year,
       dayofyear(search_date)::INT AS search_day_of_year
FROM {_QUOTES_WITHOUT_SEGMENTS}
"""

CAST_DOUBLE = f"""
SELECT * EXCLUDE (destination_airport_id) FROM (
    SELECT leg_id, search_date, {FEATURE_VALUES}
    FROM (SELECT *, NULL AS destination_airport_id FROM ({DERIVE_COLUMNS})))
"""

FILL_NUMERIC_NULLS = f"SELECT * {_ZERO_FILLED} FROM {_QUOTES_WITHOUT_SEGMENTS}"

DROP_COLUMNS = f"SELECT {_QUOTE_COLUMNS} FROM fare_quotes"

_FARES_PER_GROUP = f"""count(*) AS quotes,
    avg(total_fare) FILTER (isfinite(total_fare)) AS mean_fare FROM ({DERIVE_COLUMNS}) GROUP BY 1"""

FARES_BY_FLIGHT_DAY = f"SELECT flight_day_of_year, {_FARES_PER_GROUP}"
FARES_BY_FLIGHT_MONTH = f"SELECT flight_month, {_FARES_PER_GROUP}"
FARES_BY_FLIGHT_YEAR = f"SELECT flight_year, {_FARES_PER_GROUP}"
FARES_BY_SEARCH_DAY = f"SELECT search_day_of_year, {_FARES_PER_GROUP}"

_PRICED_QUOTES = "(FROM fare_quotes WHERE isfinite(total_fare) AND total_fare > 0)"

FARE_HISTORY_FEATURES = f"""
SELECT leg_id, search_date, starting_airport, destination_airport, total_fare, previous.*, route.*
FROM fare_quotes AS q,
     LATERAL (SELECT max(e.search_date) AS previous_search_date,
                     first(e.total_fare ORDER BY e.search_date DESC, e.total_fare) AS previous_fare
              FROM {_PRICED_QUOTES} AS e
              WHERE e.leg_id = q.leg_id AND e.search_date < q.search_date) AS previous,
     LATERAL (SELECT count(*) AS route_quotes, avg(e.total_fare) AS route_mean_fare,
                     min(e.total_fare) AS route_min_fare
              FROM {_PRICED_QUOTES} AS e
              WHERE e.starting_airport = q.starting_airport AND e.starting_airport <> ''
                AND e.destination_airport = q.destination_airport AND e.destination_airport <> ''
                AND q.search_date - e.search_date BETWEEN 1 AND 28) AS route
"""

_SEGMENT_LIST_COLUMNS = ", ".join(SEGMENT_COLUMNS)
_SEGMENT_ITEMS = ", ".join(
    f"nullif(unnest(string_split({name}, '||')), '') AS {name.removeprefix('segments_')}"
    for name in SEGMENT_COLUMNS
)
_NUMERIC_SEGMENT_ITEMS = ", ".join(
    f"CASE WHEN regexp_full_match({name}, '[0-9]{{1,15}}') THEN {name}::BIGINT END AS {name}"
    for name in (
        "departure_time_epoch_seconds",
        "arrival_time_epoch_seconds",
        "duration_in_seconds",
        "distance",
    )
)

VALID_SEGMENT_LISTS = f"""(list_count([{_SEGMENT_LIST_COLUMNS}]) = {len(SEGMENT_COLUMNS)}
    AND list_unique([len(string_split(text, '||')) FOR text IN [{_SEGMENT_LIST_COLUMNS}]]) = 1)"""

FLIGHT_SEGMENTS = f"""
WITH latest AS (
    FROM fare_quotes WHERE {VALID_SEGMENT_LISTS}
    QUALIFY row_number() OVER (
        PARTITION BY leg_id ORDER BY search_date DESC NULLS LAST, {_SEGMENT_LIST_COLUMNS}) = 1),
items AS (
    SELECT leg_id,
           generate_subscripts(string_split(segments_distance, '||'), 1)::INT AS segment_no,
           {_SEGMENT_ITEMS}
    FROM latest)
SELECT *, departure_time_epoch_seconds - lag(arrival_time_epoch_seconds) OVER (
              PARTITION BY leg_id ORDER BY segment_no) AS layover_seconds
FROM (SELECT * REPLACE ({_NUMERIC_SEGMENT_ITEMS}) FROM items)
"""
