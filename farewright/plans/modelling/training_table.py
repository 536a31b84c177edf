"""The narrow, materialized table that every fit in a job reads instead of the raw quotes."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.operators.concurrency import JobPool, create_fit_pool
from farewright.operators.ensembles import choose_num_partitions
from farewright.operators.vectors import mark_categorical
from farewright.plans.preparation.rules import (
    DESTINATION,
    FEATURES,
    build_destination_dictionary,
    model_input,
)
from farewright.plans.preparation.splits import is_train, with_quote_row_key
from farewright.sources.tables import ROW_KEY, read_table
from farewright.sources.workspace import materialize


@dataclass(frozen=True)
class TrainingTable:
    """The ``row_key``, features and label of every usable quote."""

    rows: DataFrame
    dictionary: DataFrame
    size: int

    @classmethod
    def build(
        cls,
        quotes: DataFrame,
        keep: Sequence[str] = (),
        extending: DataFrame | None = None,
        features: Sequence[str] = FEATURES,
    ) -> TrainingTable:
        """Build the table from quotes that have a ``row_key``, scanning the input twice.

        ``keep`` lists extra columns to pass through. If ``extending`` provides an existing
        dictionary, its destination IDs are preserved.
        """
        dictionary = build_destination_dictionary(quotes)
        cardinality, row_count = dictionary.agg(
            F.count("*"), F.sum(DESTINATION.frequency)
        ).first()
        if not cardinality:
            raise ValueError("there are no usable quotes to train on")
        if extending is not None:
            dictionary = DESTINATION.extend_dictionary(extending, dictionary)
            cardinality = dictionary.count()
        rows = model_input(quotes, dictionary, ROW_KEY, *keep, features=features)
        materialized = materialize(
            rows,
            "training-table",
            file_rows=math.ceil(row_count / choose_num_partitions(row_count)),
        )
        if DESTINATION.number in features:
            materialized = mark_categorical(
                materialized, DESTINATION.number, cardinality
            )
        return cls(materialized, dictionary, row_count)

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        keep: Sequence[str] = (),
        extending: DataFrame | None = None,
    ) -> TrainingTable:
        """Build the table from the quote history in ``data_dir``."""
        return cls.build(
            with_quote_row_key(read_table(spark, data_dir, "fare_quotes")),
            keep,
            extending,
        )

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.filter(is_train())

    @property
    def test(self) -> DataFrame:
        """The test rows."""
        return self.rows.filter(~is_train())

    def pool(self) -> JobPool:
        """Create a job pool for concurrent fits on this table, sized to the cluster's capacity."""
        return create_fit_pool(self.rows.sparkSession, self.size)
