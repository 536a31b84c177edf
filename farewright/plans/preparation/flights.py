"""Extract each itinerary's flight segments from the segment list columns, which no model uses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.functions.segments import item_count, parse_numeric_item, items
from farewright.operators.concurrency import run_concurrently
from farewright.operators.ordering import top_n_per_group
from farewright.schemas import SEGMENT_COLUMNS
from farewright.sources.files import join_path
from farewright.sources.tables import read_table
from farewright.sources.versions import publishing
from farewright.sources.workspace import resolve_output_folder

_DEPARTURE = "segments_departure_time_epoch_seconds"
_ARRIVAL = "segments_arrival_time_epoch_seconds"
_NUMERIC_LIST_COLUMNS = (
    _DEPARTURE,
    _ARRIVAL,
    "segments_duration_in_seconds",
    "segments_distance",
)


def segment_list_error() -> Column:
    """Return a rejection reason if segment lists are missing or differ in length, else null."""
    lengths = F.array(*map(item_count, SEGMENT_COLUMNS))
    any_missing = F.greatest(*(F.col(name).isNull() for name in SEGMENT_COLUMNS))
    length_mismatch = F.array_min(lengths) != F.array_max(lengths)
    return F.when(any_missing, "missing_list").when(length_mismatch, "unequal_lists")


def explode_segments(quotes: DataFrame) -> DataFrame:
    """Explode each itinerary's latest quote with valid lists into one typed row per segment.

    Ties on search date are broken by the lexicographic order of the lists. Empty items and
    unparseable numbers become null. ``layover_seconds`` is the time since the previous segment's
    arrival and may be negative. Each task shuffles only one quote per itinerary, so frequently
    quoted itineraries do not cause skew.
    """
    valid_quotes = quotes.filter(segment_list_error().isNull())
    sort_order = [F.desc_nulls_last("search_date"), *SEGMENT_COLUMNS]
    segment_arrays = top_n_per_group(
        valid_quotes, ["leg_id"], sort_order, 1, "recency"
    ).select("leg_id", *(items(name).alias(name) for name in SEGMENT_COLUMNS))

    def get_segment_value(name: str, lag: int = 0) -> Column:
        item = F.get(name, F.col("segment_no") - 1 - lag)
        return (
            parse_numeric_item(item)
            if name in _NUMERIC_LIST_COLUMNS
            else F.nullif(item, F.lit(""))
        )

    return segment_arrays.withColumn(
        "segment_no", F.explode(F.sequence(F.lit(1), F.size(_ARRIVAL)))
    ).select(
        "leg_id",
        "segment_no",
        *(
            get_segment_value(name).alias(name.removeprefix("segments_"))
            for name in SEGMENT_COLUMNS
        ),
        (get_segment_value(_DEPARTURE) - get_segment_value(_ARRIVAL, lag=1)).alias(
            "layover_seconds"
        ),
    )


def flight_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish flights and layovers as ``segments``, and quotes with invalid lists as ``rejected``."""
    quotes = read_table(spark, data_dir, "fare_quotes")
    segments = explode_segments(quotes)
    rejected = quotes.withColumn("reason", segment_list_error()).filter(
        F.col("reason").isNotNull()
    )
    with publishing(
        spark, resolve_output_folder(spark, "flight_segments", output_dir)
    ) as folder:
        run_concurrently(
            spark,
            lambda: segments.write.parquet(join_path(folder, "segments")),
            lambda: rejected.write.parquet(join_path(folder, "rejected")),
        )
    return spark.read.schema(segments.schema).parquet(join_path(folder, "segments"))
