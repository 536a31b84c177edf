"""DuckDB reference queries that the tests use to verify the Spark ingestion jobs."""

from farewright.schemas import FARE_QUOTES

_NUMBER_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN"

# SQL templates for parsing each data type; "@" is the placeholder for the raw field.
_PARSE_TEMPLATES = {
    "string": "nullif(@, '')",
    "int": r"CASE WHEN regexp_full_match(@, '[+-]?\d+(\.0)?') THEN try_cast(@ AS INT) END",
    "double": f"CASE WHEN regexp_full_match(@, '{_NUMBER_PATTERN}') THEN try_cast(@ AS DOUBLE) END",
    "boolean": "CASE lower(@) WHEN 'true' THEN true WHEN 'false' THEN false END",
    "date": r"""CASE WHEN regexp_full_match(@, '(?s)\d{4}-\d\d-\d\d([ T].*)?')
        AND NOT starts_with(@, '0000') THEN try_cast(left(@, 10) AS DATE) END""",
}

_COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in FARE_QUOTES}
_HEADER_KEYS = {name: name.replace("_", "") for name in _COLUMN_TYPES}
_RAW_EXPRS = {
    name: f"fields[list_position(keys, '{key}')]" for name, key in _HEADER_KEYS.items()
}
_PARSED_EXPRS = {
    name: _PARSE_TEMPLATES[dtype].replace("@", _RAW_EXPRS[name])
    for name, dtype in _COLUMN_TYPES.items()
}

_CLASSIFIED_LINES = """(
    WITH split AS (
        SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
            [CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
             FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
            END AS fields
        FROM quote_lines),
    headers AS (
        SELECT file_name, line_no AS header_no, line_text AS header_text,
               CASE WHEN line_text <> '' THEN fields END AS names
        FROM split QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1)
    SELECT *, [lower(replace(n, '_', '')) FOR n IN names] AS keys,
           CASE WHEN line_no = header_no THEN 'header'
                WHEN line_text IN ('', header_text) THEN 'skipped'
                WHEN len(fields) = len(names) THEN 'loaded'
                ELSE 'malformed' END AS status
    FROM split JOIN headers USING (file_name))"""

_TYPED_COLUMNS = ", ".join(f"{expr} AS {name}" for name, expr in _PARSED_EXPRS.items())

LOAD_QUOTE_FILES = f"""
SELECT file_name, line_no, {_TYPED_COLUMNS} FROM {_CLASSIFIED_LINES} WHERE status = 'loaded'
"""

_PARSE_ERROR_COUNT = " + ".join(
    f"coalesce({_RAW_EXPRS[name]} <> '' AND ({expr}) IS NULL, false)::INT"
    for name, expr in _PARSED_EXPRS.items()
)

QUOTE_FILE_REPORT = f"""
SELECT file_name, count(*) - 1 AS body_lines,
       count(*) FILTER (status = 'loaded') AS loaded_lines,
       count(*) FILTER (status = 'skipped') AS skipped_lines,
       count(*) FILTER (status = 'malformed') AS malformed_lines,
       coalesce(sum({_PARSE_ERROR_COUNT}) FILTER (status = 'loaded'), 0)::BIGINT AS unreadable_fields,
       (26 - coalesce(max(found), 0))::INT AS missing_columns,
       coalesce(max(len(names) - found), 0)::INT AS extra_columns
FROM (SELECT *, len(list_intersect(keys, {list(_HEADER_KEYS.values())})) AS found FROM {_CLASSIFIED_LINES})
GROUP BY file_name
"""

INFER_QUOTE_SCHEMA = rf"""
WITH cells AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name,
           unnest(fields) AS written, status
    FROM {_CLASSIFIED_LINES} WHERE status IN ('header', 'loaded') AND names IS NOT NULL),
filled AS (
    SELECT *, CASE WHEN status = 'loaded' THEN nullif(written, '') END AS cell,
           regexp_full_match(cell, '[+-]?\d+') AS whole
    FROM cells)
SELECT file_name, column_no, column_name,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(cell AS INT)) FILTER (whole) THEN 'int'
           WHEN count(try_cast(cell AS BIGINT)) FILTER (whole) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(cell, '{_NUMBER_PATTERN}')) THEN 'double'
           WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
           WHEN count({_PARSE_TEMPLATES["date"].replace("@", "cell")}) FILTER (len(cell) = 10) THEN 'date'
           ELSE 'string' END AS inferred_type,
       count(cell) AS filled_values
FROM filled GROUP BY file_name, column_no, column_name
"""

# Spark's date cast accepts a year, a year and month, or a full date. A full date may be followed
# by a space or "T" and arbitrary text.
_LENIENT_DATE_PATTERN = (
    r"(?s)^[\x00- ]*([+-]?\d{4,7})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?[\x00- ]*$"
)
_YEAR, _MONTH, _DAY = (
    f"try_cast(regexp_extract(written, '{_LENIENT_DATE_PATTERN}', {group}) AS INT)"
    for group in (1, 2, 3)
)
_CAST_DATE = f"try(make_date({_YEAR}, coalesce({_MONTH}, 1), coalesce({_DAY}, 1)))"

DATE_SPELLINGS = f"""
SELECT column_name, written, count(*) AS lines,
       {_PARSE_TEMPLATES["date"].replace("@", "written")} AS read_as,
       year({_CAST_DATE})::INT AS prepared_year,
       dayofyear({_CAST_DATE})::INT AS prepared_day_of_year
FROM (SELECT unnest(['search_date', 'flight_date']) AS column_name,
             unnest([{_RAW_EXPRS["search_date"]}, {_RAW_EXPRS["flight_date"]}]) AS written
      FROM {_CLASSIFIED_LINES} WHERE status = 'loaded')
WHERE written <> '' GROUP BY column_name, written
"""

EXPORT_ORIGIN_EXTRACTS = """
SELECT nullif(starting_airport, '') AS starting_airport, count(*) AS quotes,
       count(DISTINCT nullif(leg_id, '')) AS itineraries,
       min(search_date) AS first_search_date, max(search_date) AS last_search_date,
       coalesce(sum(total_fare) FILTER (isfinite(total_fare)), 0) AS fare_sum,
       coalesce(sum(length(segments_equipment_description)), 0)::BIGINT AS equipment_chars
FROM fare_quotes GROUP BY 1
"""

_EMPTY_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name, dtype in _COLUMN_TYPES.items()
    if dtype == "string"
)

CSV_SCAN = f"SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM fare_quotes"

MERGE_FEED_INTO_HISTORY = """
SELECT leg_id, search_date, total_fare, seats_remaining, quote_id
FROM (SELECT *, true AS from_feed FROM quote_feed
      UNION ALL BY NAME SELECT *, false AS from_feed FROM fare_quotes)
WHERE search_date IS NOT NULL AND isfinite(total_fare)
QUALIFY row_number() OVER (
    PARTITION BY leg_id, search_date
    ORDER BY from_feed DESC, quoted_at DESC NULLS LAST, quote_id DESC,
             total_fare, seats_remaining NULLS LAST) = 1
"""
