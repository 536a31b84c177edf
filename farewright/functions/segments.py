"""Parse an itinerary's per-segment lists, stored as ``||``-delimited strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "||"

# Numeric items have 1 to 15 digits, so a double represents them exactly.
NUMBER_PATTERN = "[0-9]{1,15}+"


def has_one_item(name: str) -> Column:
    """Return true for a single-segment list. An empty string counts as one item."""
    return ~F.col(name).contains(SEPARATOR)


def items(name: str) -> Column:
    """Split the list into an array, matching separators left to right and keeping empty items."""
    return F.split(name, r"\|\|", -1)


def item_count(name: str) -> Column:
    """Count the items without splitting the string."""
    separator_bytes = F.octet_length(name) - F.octet_length(
        F.replace(name, F.lit(SEPARATOR))
    )
    return (separator_bytes / len(SEPARATOR)).cast("int") + 1


def first_item(name: str) -> Column:
    """Return the first item."""
    return F.substring_index(name, SEPARATOR, 1)


def last_item(name: str) -> Column:
    """Return the last item. Separators match left to right, so ``a|||b`` returns ``|b``."""
    last_from_split = F.element_at(items(name), -1)
    is_ambiguous = F.col(name).contains("|||")
    return F.when(is_ambiguous, last_from_split).otherwise(
        F.substring_index(name, SEPARATOR, -1)
    )


def parse_numeric_item(item: Column) -> Column:
    """Parse an item as a long, returning null if it is not numeric."""
    return F.when(item.rlike(rf"^{NUMBER_PATTERN}\z"), item.cast("long"))


def sum_segments(name: str) -> Column:
    """Sum the items, returning null if any item is not numeric."""
    all_numeric = F.col(name).rlike(rf"^{NUMBER_PATTERN}(?:\|\|{NUMBER_PATTERN})*+\z")
    # Split on a single character so Java does not compile a regex for every row.
    numbers = F.split(F.replace(name, F.lit(SEPARATOR), F.lit(",")), ",").cast(
        "array<long>"
    )
    return F.when(
        all_numeric, F.aggregate(numbers, F.lit(0.0), lambda acc, item: acc + item)
    )
