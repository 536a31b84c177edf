"""Category dictionaries: lookup tables that index a string column by descending frequency.

Indices match those of ``StringIndexer``. Because a dictionary is a DataFrame, it can also be
persisted, extended without reindexing, built per group, and scaled beyond one machine's memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewright.operators.joins import lookup_join
from farewright.operators.ordering import with_row_number
from farewright.sources.tables import create_small_dataframe
from farewright.sources.workspace import checkpoint_dataframe

# Up to this many values are indexed with one top-k query; more require a distributed ranking.
SMALL_DICTIONARY = 10_000


@dataclass(frozen=True)
class Category:
    """The column names of a dictionary: the string value, its index and its frequency.

    With ``group_by``, each group is indexed independently.
    """

    column: str
    number: str
    frequency: str = "frequency"
    group_by: tuple[str, ...] = ()

    @property
    def _key(self) -> list[str]:
        return [*self.group_by, self.column]

    def count(self, df: DataFrame) -> DataFrame:
        """Count the occurrences of each non-null value. Values are compared exactly."""
        non_null_df = df.filter(F.col(self.column).isNotNull())
        return non_null_df.groupBy(*self._key).agg(F.count("*").alias(self.frequency))

    def build_dictionary(self, df: DataFrame) -> DataFrame:
        """Index the values from 0 by descending frequency, breaking ties in code point order."""
        return self._numbered(self.count(df), first=0)

    def extend_dictionary(
        self, dictionary: DataFrame, counts_df: DataFrame
    ) -> DataFrame:
        """Append unseen values from ``counts_df``, or return the dictionary unchanged if none.

        Existing values keep their indices, so models trained with them stay valid.
        """
        if self.group_by:
            raise ValueError("a dictionary kept per group cannot be extended")
        unseen_df = counts_df.join(dictionary, self.column, "left_anti")
        added_df = self._numbered(
            unseen_df.select(self.column, self.frequency), dictionary.count()
        )
        return dictionary if added_df.isEmpty() else dictionary.unionByName(added_df)

    def encode(self, df: DataFrame, dictionary: DataFrame) -> DataFrame:
        """Append the index column, which is null for values missing from the dictionary."""
        lookup_df = dictionary.select(*self._key, self.number)
        return lookup_join(df, lookup_df, self._key, "left").select(
            *df.columns, self.number
        )

    def _numbered(self, counts_df: DataFrame, first: int) -> DataFrame:
        order_by = [F.desc(self.frequency), F.asc(self.column)]
        if not self.group_by:
            top_rows = (
                counts_df.orderBy(*order_by).limit(SMALL_DICTIONARY + 1).collect()
            )
            if len(top_rows) <= SMALL_DICTIONARY:
                entries = (
                    (value, float(i), freq)
                    for i, (value, freq) in enumerate(top_rows, first)
                )
                schema = f"{self.column} string, {self.number} double, {self.frequency} bigint"
                return create_small_dataframe(counts_df.sparkSession, entries, schema)
        ranked_df = with_row_number(counts_df, self.group_by, order_by, "_position")
        index_col = (F.col("_position") + (first - 1)).cast("double").alias(self.number)
        return checkpoint_dataframe(
            ranked_df.select(*self._key, index_col, self.frequency)
        )
