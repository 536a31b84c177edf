"""Baseline accuracy thresholds for fare models on a given history, computed without Spark."""

from __future__ import annotations

import math

from farewright.plans.preparation.sql import ASSEMBLE_FEATURES
from tests.compare import sql_frame


class HistoryBaseline:
    """Model input for a data directory and the minimum R2 thresholds derived from it."""

    def __init__(self, data_dir: str) -> None:
        self.rows = sql_frame(data_dir, ASSEMBLE_FEATURES)
        self.size = len(self.rows)
        self.destinations = self.rows.destination_airport_id.nunique()

    def floor(self, family: str) -> float:
        """Return the minimum R2 with base fare: a fraction of the R2 of a linear fit on it."""
        fraction = (
            0.65 if self.size < 100_000 else {"forest": 0.8, "boosted": 0.9}[family]
        )
        return fraction * self.rows.base_fare.corr(self.rows.total_fare) ** 2

    def floor_without_base_fare(self) -> float:
        """Return the R2 of predicting each destination's mean fare, or 0 for small datasets."""
        means = self.rows.groupby("destination_airport_id").total_fare.transform("mean")
        return 0 if self.size < 100_000 else means.var() / self.rows.total_fare.var()


def assert_proportion_close(count: int, total: int, expected: float) -> None:
    """Assert that a sample proportion is within five worst-case standard errors of `expected`."""
    assert abs(count / total - expected) <= 2.5 / math.sqrt(total)
