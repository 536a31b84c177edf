"""Null-safe predicates for missing and invalid values. Each always returns true or false."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(name: str) -> Column:
    """Return true unless the value is null, NaN or infinite.

    Spark orders NaN above infinity, so two comparisons suffice, and both push down to Parquet.
    """
    value = F.col(name)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def is_positive(name: str) -> Column:
    """Return true if the value is finite and greater than zero."""
    value = F.col(name)
    return value.isNotNull() & (value > 0) & (value < math.inf)


def is_infinite(name: str) -> Column:
    """Return true for positive or negative infinity."""
    return F.abs(F.col(name).cast("double")).eqNullSafe(math.inf)


def has_text(name: str) -> Column:
    """Return true unless the string is null or empty. Whitespace counts as non-empty."""
    value = F.col(name)
    return value.isNotNull() & (value != "")
