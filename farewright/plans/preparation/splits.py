"""Random splits of the quotes, each expressed as a predicate on ``row_key``.

Rows are assigned individually, so the split ratios hold even if one itinerary or one duplicated row
dominates the table. The splits are independent of each other.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.functions import draws
from farewright.plans.preparation.rules import LABEL, clean_quotes, filter_usable_quotes
from farewright.sources.tables import ROW_KEY, read_table, with_row_key
from farewright.sources.versions import publish_table
from farewright.sources.workspace import resolve_output_folder

TRAIN_RATIO = 0.7
FOLDS = 3

# Included in the row key with the row's position, to distinguish same-named files across folders.
KEY_COLUMNS = ("flight_date", "destination_airport", "travel_duration")

log = logging.getLogger(__name__)


def with_quote_row_key(quotes: DataFrame) -> DataFrame:
    """Add the ``row_key`` used by all splits to file-backed quotes. The key excludes fares."""
    return with_row_key(quotes, *KEY_COLUMNS)


def is_train(key_col: str = ROW_KEY, train_ratio: float = TRAIN_RATIO) -> Column:
    """Return true for training rows and false for test rows. Equal keys get the same split."""
    return draws.uniform("split", key_col) < train_ratio


def split_name() -> Column:
    """Return the name of the row's split: ``train`` or ``test``."""
    return F.when(is_train(), "train").otherwise("test")


def fold_number(num_folds: int = FOLDS) -> Column:
    """Return the cross-validation fold of a training row."""
    return draws.random_int(num_folds, "fold", ROW_KEY)


def is_held_out(fit_ratio: float) -> Column:
    """Return true for holdout rows, leaving ``fit_ratio`` of the training rows for fitting."""
    return draws.uniform("holdout", ROW_KEY) >= fit_ratio


def is_sampled(fraction: float) -> Column:
    """Return true for a random fraction of the rows. A larger sample contains every smaller one."""
    return draws.uniform("sample", ROW_KEY) < fraction


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training and test rows."""
    quotes = filter_usable_quotes(
        with_quote_row_key(read_table(spark, data_dir, "fare_quotes"))
    )
    return quotes.groupBy(split_name().alias("split")).agg(F.count("*").alias("quotes"))


def train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the prepared quotes 70/30 and assign the training rows to three folds.

    The row count of each split is logged and published.
    """
    folder = resolve_output_folder(spark, "train_test_split", output_dir)
    counts = dict(publish_table(split_counts(spark, data_dir), folder).collect())
    log.info(
        "%d training rows, %d test rows", counts.get("train", 0), counts.get("test", 0)
    )
    return clean_quotes(
        with_quote_row_key(read_table(spark, data_dir, "fare_quotes")), keep=["leg_id"]
    ).select(
        "leg_id",
        "search_date",
        "destination_airport",
        LABEL,
        split_name().alias("split"),
        F.when(is_train(), fold_number()).alias("fold"),
    )
