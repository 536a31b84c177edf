"""The fare history: one fare per itinerary and search date, updated incrementally from the feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farewright.functions.dates import period_start_micros
from farewright.functions.values import is_finite
from farewright.sources.stored_table import BatchId, StoredTable
from farewright.sources.tables import read_table
from farewright.sources.workspace import resolve_output_folder

_KEY_COLUMNS = ("leg_id", "search_date")
_FARE_COLUMNS = ("total_fare", "seats_remaining", "quote_id")
_HISTORY_SCHEMA = (
    "leg_id string, search_date date, total_fare double, seats_remaining int,"
    " quote_id bigint, quoted_at timestamp"
)


def _deduplicate_fares(rows: DataFrame) -> DataFrame:
    """Keep the highest-precedence row for each key.

    Precedence is a total order, so merges are commutative and idempotent. Nulls sort lowest, so
    history rows (no timestamp or ID) rank below every feed quote.
    """
    negated_seats = -F.col("seats_remaining").cast("long")
    precedence = F.struct("quoted_at", "quote_id", -F.col("total_fare"), negated_seats)
    latest = F.max_by(F.struct(*_FARE_COLUMNS, "quoted_at"), precedence)
    return (
        rows.groupBy(*_KEY_COLUMNS)
        .agg(latest.alias("winner"))
        .select(*_KEY_COLUMNS, "winner.*")
    )


def _filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    return quotes.filter(F.col("search_date").isNotNull() & is_finite("total_fare"))


class FareHistory:
    """The stored history, partitioned by search month so that a batch touches only recent data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        month = F.trunc("search_date", "month")
        self._table = StoredTable(
            spark, path, StructType.fromDDL(_HISTORY_SCHEMA), month, _deduplicate_fares
        )

    def start_from(self, quotes: DataFrame) -> None:
        """Backfill the table from historical quotes, unless it has already been backfilled."""
        null = F.lit(None)
        null_metadata = {
            "quote_id": null.cast("long"),
            "quoted_at": null.cast("timestamp"),
        }
        self._table.commit(
            _filter_valid_quotes(quotes).withColumns(null_metadata),
            BatchId("history", 0),
        )

    def upsert(self, feed: DataFrame, batch_id: BatchId | None = None) -> None:
        """Upsert feed quotes atomically. A late-arriving quote never overwrites a newer one."""
        self._table.commit(_filter_valid_quotes(feed), batch_id)

    def catch_up(self, feed: DataFrame, batch_span: timedelta) -> None:
        """Upsert the feed in batches by arrival time, skipping batches already committed.

        Each batch ID includes the row count and a checksum of the quote IDs, so a batch that has
        gained rows since its last commit is reprocessed.
        """
        span_micros = batch_span // timedelta(microseconds=1)
        batch_stats = feed.groupBy(period_start_micros("received_at", span_micros)).agg(
            F.count("*"), F.bit_xor(F.xxhash64("quote_id"))
        )
        received_at = F.col("received_at")
        for start, row_count, checksum in sorted(batch_stats.collect()):
            start_ts, end_ts = (
                F.timestamp_micros(F.lit(t)) for t in (start, start + span_micros)
            )
            batch_id = BatchId(
                f"feed from {start} for {span_micros} microseconds",
                f"{row_count} rows, {checksum}",
            )
            self.upsert(
                feed.filter((received_at >= start_ts) & (received_at < end_ts)),
                batch_id,
            )

    def fares(self) -> DataFrame:
        """Return the current fares. ``quote_id`` is null for a fare that is not from the feed."""
        return self._table.read().select(*_KEY_COLUMNS, *_FARE_COLUMNS)


def merge_feed_into_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_span: timedelta = timedelta(days=10),
) -> DataFrame:
    """Upsert the feed into the stored fare history, resuming where an earlier run stopped."""
    history = FareHistory(
        spark, resolve_output_folder(spark, "merge_feed_into_history", output_dir)
    )
    history.start_from(read_table(spark, data_dir, "fare_quotes"))
    history.catch_up(read_table(spark, data_dir, "quote_feed"), batch_span)
    return history.fares()
