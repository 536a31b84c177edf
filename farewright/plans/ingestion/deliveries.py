"""Load and audit delivered CSV files, given as ``(file_name, line_no, line_text)`` rows.

Each file is parsed using its own header. Headers are aggregated to one row per file and joined to
the lines, so lines are parsed in their existing partitions and a large file spans many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farewright.functions.csv_fields import (
    fitting_types,
    header_key,
    name_key,
    narrowest_type,
    read_field,
    split_fields,
)
from farewright.functions.dates import day_of_year, year_of
from farewright.operators.joins import lookup_join
from farewright.schemas import FARE_QUOTES
from farewright.sources.stored_table import StoredTable
from farewright.sources.tables import read_table
from farewright.sources.workspace import checkpoint_dataframe, resolve_output_folder

HEADER = "header"
SKIPPED = "skipped"
MALFORMED = "malformed"
LOADED = "loaded"

LINE_KEY = ("file_name", "line_no")

_COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in FARE_QUOTES}


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line, its column ``names`` and its ``matched`` quote column count.

    ``<column>_at`` is a quote column's 1-based position in the header. The parsed columns are all
    null if the header is empty or has invalid quoting.
    """
    first_lines = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line_text", "line_no").alias("header_text"),
    )
    text = F.col("header_text")
    header_keys = {name: name_key(name) for name in FARE_QUOTES.names}
    positions = {
        f"{name}_at": F.expr(f"int(nullif(array_position(keys, '{key}'), 0))")
        for name, key in header_keys.items()
    }
    matched_count = F.array_size(
        F.array_intersect("keys", F.lit(list(header_keys.values())))
    )
    return checkpoint_dataframe(
        first_lines.withColumn("names", F.when(text != "", split_fields(text)))
        .withColumn("keys", F.transform("names", header_key))
        .withColumns({**positions, "matched": matched_count})
        .drop("keys")
    )


def classify_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add each line's parsed ``fields``, its ``status`` and, if it is malformed, its ``fault``."""
    file_layouts = headers.withColumn("width", F.array_size("names")).drop("names")
    text = F.col("line_text")
    error_reason = (
        F.when(F.col("width").isNull(), "bad_header")
        .when(F.col("fields").isNull(), "bad_quoting")
        .when(F.array_size("fields") != F.col("width"), "wrong_field_count")
    )
    status = (
        F.when(F.col("line_no") == F.col("header_no"), HEADER)
        .when((text == "") | (text == F.col("header_text")), SKIPPED)
        .when(error_reason.isNotNull(), MALFORMED)
        .otherwise(LOADED)
    )
    return (
        lookup_join(lines, file_layouts, ["file_name"])
        .withColumn("fields", split_fields(text))
        .withColumn("status", status)
        .withColumn("fault", F.when(F.col("status") == MALFORMED, error_reason))
    )


def _with_raw_columns(classified: DataFrame) -> DataFrame:
    """Add the 26 quote columns as raw strings; they are null unless the status is ``LOADED``."""
    loaded = classified.withColumn(
        "fields", F.when(F.col("status") == LOADED, F.col("fields"))
    )
    return loaded.withColumns(
        {
            name: F.try_element_at("fields", F.col(f"{name}_at"))
            for name in FARE_QUOTES.names
        }
    )


class DeliveredQuotes:
    """Loaded and quarantined lines, stored in one table so that each load is atomic.

    Lines may arrive out of order or more than once. If a file's header arrives late, the lines
    parsed without it are invalidated and are reprocessed when they are redelivered.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType.fromDDL(
            "file_name string, line_no bigint, header_no bigint, status string, fault string,"
            " line_text string"
        )
        self._table = StoredTable(
            spark, path, StructType(schema.fields + FARE_QUOTES.fields), F.col("status")
        )

    def load(self, lines: DataFrame) -> None:
        """Load the lines that have not yet been parsed with their file's current header."""
        if self._table.is_empty:
            classified = classify_lines(lines, parse_file_headers(lines))
        else:
            known_headers = self._table.read([HEADER]).select(*LINE_KEY, "line_text")
            headers = parse_file_headers(
                lines.select(*known_headers.columns).union(known_headers)
            )
            stored = self._under_true_header(self._table.read(), headers)
            classified = classify_lines(
                lines.join(stored, list(LINE_KEY), "left_anti"), headers
            )
        typed_cols = {
            name: read_field(F.col(name), dtype)
            for name, dtype in _COLUMN_TYPES.items()
        }
        raw_text = F.when(F.col("status") != LOADED, F.col("line_text"))
        self._table.commit(
            _with_raw_columns(classified).withColumns(
                {**typed_cols, "line_text": raw_text}
            )
        )

    def quotes(self) -> DataFrame:
        """Return the typed quotes with their source file name and line number."""
        return self._valid_lines(LOADED).select(*LINE_KEY, *FARE_QUOTES.names)

    def quarantine(self) -> DataFrame:
        """Return the malformed lines with their raw text and error reason."""
        return self._valid_lines(MALFORMED).select(*LINE_KEY, "line_text", "fault")

    def _valid_lines(self, status: str) -> DataFrame:
        by_file = self._table.read([HEADER]).groupBy("file_name")
        headers = by_file.agg(
            F.min("line_no").alias("header_no"), F.count("*").alias("readings")
        )
        stored = self._table.read([status])
        if headers.filter(F.col("readings") > 1).isEmpty():
            return stored
        return self._under_true_header(stored, headers)

    @staticmethod
    def _under_true_header(stored: DataFrame, headers: DataFrame) -> DataFrame:
        join_keys = ["file_name", "header_no"]
        return lookup_join(stored, headers.select(*join_keys), join_keys)


def load_quote_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered files into one typed table of quotes, quarantining malformed lines."""
    delivered = DeliveredQuotes(
        spark, resolve_output_folder(spark, "load_quote_files", output_dir)
    )
    delivered.load(read_table(spark, data_dir, "quote_lines"))
    return delivered.quotes()


def quote_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line counts by status, parse errors and schema drift for each delivered file."""
    lines = read_table(spark, data_dir, "quote_lines")
    parse_error_count = sum(
        F.when(
            (F.col(name) != "") & read_field(F.col(name), dtype).isNull(), 1
        ).otherwise(0)
        for name, dtype in _COLUMN_TYPES.items()
        if dtype != "string"
    )
    matched_count = F.max("matched")
    return (
        _with_raw_columns(classify_lines(lines, parse_file_headers(lines)))
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("status") != HEADER).alias("body_lines"),
            *(
                F.count_if(F.col("status") == status).alias(f"{status}_lines")
                for status in (LOADED, SKIPPED, MALFORMED)
            ),
            F.sum(parse_error_count).alias("unreadable_fields"),
            (len(FARE_QUOTES) - F.coalesce(matched_count, F.lit(0))).alias(
                "missing_columns"
            ),
            F.coalesce(F.max("width") - matched_count, F.lit(0)).alias("extra_columns"),
        )
    )


def infer_quote_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of every delivered file from all of its loaded lines."""
    lines = read_table(spark, data_dir, "quote_lines")
    headers = parse_file_headers(lines)
    # Each file has only a few distinct type patterns, so aggregate them before exploding.
    pattern = F.when(F.col("status") == LOADED, F.transform("fields", fitting_types))
    patterns = (
        classify_lines(lines, headers)
        .groupBy("file_name", pattern.alias("pattern"))
        .count()
    )
    type_counts = patterns.select(
        "file_name", F.posexplode_outer("pattern").alias("at", "types"), "count"
    ).dropna()
    column_names = headers.select(
        "file_name", F.posexplode("names").alias("at", "name")
    )
    return (
        column_names.unionByName(type_counts, allowMissingColumns=True)
        .groupBy("file_name", (F.col("at") + 1).alias("column_no"))
        .agg(
            F.max("name").alias("column_name"),
            narrowest_type(F.bit_and("types")).alias("inferred_type"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("filled_values"),
        )
    )


def cast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct date string in the delivered files with its parsed date, if any.

    ``read_as`` comes from the loader's strict parser. ``prepared_year`` and
    ``prepared_day_of_year`` come from the more lenient cast that the calendar features use.
    """
    lines = read_table(spark, data_dir, "quote_lines")
    date_cols = [name for name, dtype in _COLUMN_TYPES.items() if dtype == "date"]

    def build_date_struct(name: str) -> Column:
        return F.struct(F.lit(name).alias("column_name"), F.col(name).alias("written"))

    return (
        _with_raw_columns(classify_lines(lines, parse_file_headers(lines)))
        .select(F.inline(F.array(*map(build_date_struct, date_cols))))
        .filter(F.col("written") != "")
        .groupBy("column_name", "written")
        .agg(F.count("*").alias("lines"))
        .withColumn("read_as", read_field(F.col("written"), "date"))
        .withColumn("prepared_year", year_of("written"))
        .withColumn("prepared_day_of_year", day_of_year("written"))
    )
