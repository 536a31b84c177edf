"""Pairwise Pearson correlations between DataFrame columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement
from statistics import median_low

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each column is centered on the median of this many rows.
_CENTERING_SAMPLE_ROWS = 101


def compute_correlations(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, dict[tuple[str, str], float | None]]:
    """Return the row count and each pair's correlation (``None`` if either column is constant).

    Sums the values and their products in a single pass. This is several times faster than one
    ``corr`` per pair, whose aggregation buffers are too wide for whole-stage code generation and
    which fails on a constant column. Values must not be null.
    """
    # Center each column on a sample median to avoid catastrophic cancellation in the variance.
    sample_rows = df.select(*columns).take(_CENTERING_SAMPLE_ROWS)
    if not sample_rows:
        return 0, dict.fromkeys(combinations(columns, 2))
    medians = {
        name: float(median_low(row[name] for row in sample_rows)) for name in columns
    }
    centered = df.select(
        *((F.col(name) - median).alias(name) for name, median in medians.items())
    )

    terms = [*combinations(columns, 1), *combinations_with_replacement(columns, 2)]
    products = (" * ".join(f"`{name}`" for name in term) for term in terms)
    count, *totals = centered.selectExpr(
        "count(*)", *(f"sum({term})" for term in products)
    ).first()
    sums = dict(zip(terms, totals, strict=True))

    def comoment(a: str, b: str) -> float:
        return sums[(a, b)] - sums[(a,)] * sums[(b,)] / count

    def correlation(a: str, b: str) -> float | None:
        if comoment(a, a) <= 0 or comoment(b, b) <= 0:
            return None
        pearson_r = (
            comoment(a, b) / math.sqrt(comoment(a, a)) / math.sqrt(comoment(b, b))
        )
        return max(-1.0, min(1.0, pearson_r))

    return count, {pair: correlation(*pair) for pair in combinations(columns, 2)}
