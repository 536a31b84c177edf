"""Quote validation and feature engineering rules shared by training and scoring."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewright.functions.dates import day_of_year, month_of, year_of
from farewright.functions.durations import is_duration, parse_duration_minutes
from farewright.functions.values import has_text, is_infinite
from farewright.operators.cleaning import require_columns, zero_fill
from farewright.operators.dictionary import Category
from farewright.schemas import QUOTE, SEGMENT_COLUMNS

DESTINATION = Category(
    "destination_airport", "destination_airport_id", frequency="quotes"
)

FLAGS = ("is_basic_economy", "is_refundable", "is_non_stop")

LABEL = "total_fare"

# Columns that identify a quote in per-quote results; not used as features.
QUOTE_KEY_COLUMNS = ("leg_id", "search_date")

# Feature columns, in feature vector order.
FEATURES = (
    "flight_day_of_year",
    "elapsed_days",
    "is_basic_economy",
    "is_refundable",
    "is_non_stop",
    "destination_airport_id",
    "seats_remaining",
    "total_travel_distance",
    "travel_duration_min",
    "base_fare",
)

# The numeric features and their high-cardinality subset.
NUMERIC_FEATURES = tuple(name for name in FEATURES if name != DESTINATION.number)
WIDE_RANGE_FEATURES = (
    "flight_day_of_year",
    "total_travel_distance",
    "travel_duration_min",
    "base_fare",
)

# Columns not used by any model.
UNUSED_COLUMNS = ("leg_id", "starting_airport", *SEGMENT_COLUMNS)

REQUIRED_COLUMNS = tuple(name for name in QUOTE.names if name not in UNUSED_COLUMNS)


def _validation_rules() -> dict[str, Column]:
    """Return the predicates a usable quote must satisfy, keyed by rejection reason."""
    has_basic_economy, has_refundable, has_non_stop = (
        F.col(flag).isNotNull() for flag in FLAGS
    )
    return {
        "bad_duration": is_duration("travel_duration"),
        "missing_destination": has_text("destination_airport"),
        "missing_flag": has_basic_economy & has_refundable & has_non_stop,
        "infinite_fare": ~is_infinite("base_fare") & ~is_infinite("total_fare"),
    }


def is_usable() -> Column:
    """Return true for a quote that passes every validation rule; never null."""
    usable = F.lit(True)
    for rule in _validation_rules().values():
        usable &= rule
    return usable


def filter_usable_quotes(quotes: DataFrame) -> DataFrame:
    """Check that the required columns exist and return the quotes that pass validation."""
    require_columns(quotes, REQUIRED_COLUMNS)
    return quotes.filter(is_usable())


def unusable_quotes(quotes: DataFrame) -> DataFrame:
    """Return invalid quotes with all their columns and the first failed rule as ``reason``."""
    require_columns(quotes, REQUIRED_COLUMNS)
    reason = F.coalesce(
        *(F.when(~rule, name) for name, rule in _validation_rules().items())
    )
    return quotes.filter(~is_usable()).withColumn("reason", reason)


def deduplicate_quotes(feed: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``quote_id``, ``extra_cols`` and the required columns, and drop duplicate rows."""
    return feed.select("quote_id", *extra_cols, *REQUIRED_COLUMNS).distinct()


def build_destination_dictionary(quotes: DataFrame) -> DataFrame:
    """Build the destination-to-ID dictionary from the usable quotes."""
    return DESTINATION.build_dictionary(filter_usable_quotes(quotes))


def derived_columns() -> dict[str, Column]:
    """Return expressions for the calendar features and the travel duration in minutes."""
    return {
        "flight_day_of_year": day_of_year("flight_date"),
        "travel_duration_min": parse_duration_minutes("travel_duration"),
        "flight_month": month_of("flight_date"),
        "flight_year": year_of("flight_date"),
        "search_day_of_year": day_of_year("search_date"),
    }


def clean_quotes(quotes: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Filter to usable quotes, add derived columns and zero-fill missing numeric values.

    Unused columns are dropped unless listed in ``keep``.
    """
    filled = zero_fill(filter_usable_quotes(quotes).withColumns(derived_columns()))
    return filled.drop(*(name for name in UNUSED_COLUMNS if name not in keep))


def prepare(quotes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Build the modelling table: :func:`clean_quotes` plus the destination ID (null if unknown)."""
    return DESTINATION.encode(clean_quotes(quotes), dictionary)


def model_columns(names: Collection[str] = (*FEATURES, LABEL)) -> list[Column]:
    """Return the feature or label columns of a raw, encoded quote as zero-filled doubles."""
    derived = derived_columns()
    zero = F.lit(0.0)
    return [
        F.coalesce(
            F.nanvl(derived.get(name, F.col(name)).cast("double"), zero), zero
        ).alias(name)
        for name in names
    ]


def model_input(
    quotes: DataFrame,
    dictionary: DataFrame,
    *keep: str,
    category: Category = DESTINATION,
    features: Collection[str] = FEATURES,
) -> DataFrame:
    """Select ``keep``, features and label for usable quotes with a destination in the dictionary."""
    encoded = category.encode(filter_usable_quotes(quotes), dictionary)
    matched = encoded.filter(F.col(category.number).isNotNull())
    return matched.select(*keep, *model_columns((*features, LABEL)))
