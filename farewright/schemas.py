"""Schema definitions for the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(**columns: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in columns.items()]


# Itinerary and fare fields common to all quotes.
QUOTE = StructType(
    _fields(
        leg_id=StringType(),
        search_date=DateType(),
        flight_date=DateType(),
        starting_airport=StringType(),
        destination_airport=StringType(),
        travel_duration=StringType(),
        elapsed_days=IntegerType(),
        is_basic_economy=BooleanType(),
        is_refundable=BooleanType(),
        is_non_stop=BooleanType(),
        base_fare=DoubleType(),
        total_fare=DoubleType(),
        seats_remaining=IntegerType(),
        total_travel_distance=IntegerType(),
    )
)

# "||"-delimited lists with one item per flight segment.
SEGMENT_COLUMNS = (
    "segments_departure_time_epoch_seconds",
    "segments_departure_time_raw",
    "segments_arrival_time_epoch_seconds",
    "segments_arrival_time_raw",
    "segments_arrival_airport_code",
    "segments_departure_airport_code",
    "segments_airline_name",
    "segments_airline_code",
    "segments_equipment_description",
    "segments_duration_in_seconds",
    "segments_distance",
    "segments_cabin_code",
)

FARE_QUOTES = StructType(
    QUOTE.fields + _fields(**dict.fromkeys(SEGMENT_COLUMNS, StringType()))
)

QUOTE_FEED = StructType(
    _fields(quote_id=LongType(), quoted_at=TimestampType(), received_at=TimestampType())
    + QUOTE.fields
)

SERVED_ESTIMATES = StructType(
    _fields(
        estimate_id=LongType(),
        quote_id=LongType(),
        model=StringType(),
        served_at=TimestampType(),
        estimate=DoubleType(),
    )
)
