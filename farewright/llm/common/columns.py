"""Column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a cumulative sum or maximum.

    Uses recursive doubling, which takes O(n log n) work and needs no shuffle.
    """

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            acc,
            lambda value, idx: F.when(idx < stride, value).otherwise(
                combine(F.get(acc, idx - stride), value)
            ),
        )

    def scan(array: Column) -> Column:
        powers = F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1)).cast("int"))
        # Spark requires the initial accumulator to match the merge result's nullable element type.
        initial_acc = F.transform(array, lambda item: F.when(item.isNotNull(), item))
        return F.aggregate(powers, initial_acc, scan_step)

    return let(items, scan)
