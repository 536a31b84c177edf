"""Regression metrics as aggregate expressions, so they can all be computed in a single pass."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def absolute_error(label: str, prediction: str) -> Column:
    """Return the per-row absolute error."""
    return F.abs(F.col(prediction) - F.col(label))


def squared_error(label: str, prediction: str) -> Column:
    """Return the per-row squared error."""
    error = F.col(prediction) - F.col(label)
    return error * error


def rmse(label: str, prediction: str) -> Column:
    """Return the root mean squared error, or null for empty input."""
    return F.sqrt(F.avg(squared_error(label, prediction)))


def mae(label: str, prediction: str) -> Column:
    """Return the mean absolute error, or null for empty input."""
    return F.avg(absolute_error(label, prediction))


def r2(label: str, prediction: str) -> Column:
    """Return the coefficient of determination, or null for empty input.

    Unlike ``regr_r2``, which is a squared correlation, this penalizes bias and can be negative.
    """
    mean_squared_error = F.avg(squared_error(label, prediction))
    return compute_r2(mean_squared_error, F.var_pop(label), is_constant(label))


def compute_r2(error: Column, variance: Column, is_constant_label: Column) -> Column:
    """Compute R2 from squared errors and squared label deviations, both summed or both averaged.

    A constant label has zero variance, so a perfect fit returns NaN and any other fit returns
    negative infinity, matching ``RegressionEvaluator``.
    """
    degenerate_r2 = F.when(error == 0, math.nan).when(error > 0, -math.inf)
    return F.when(is_constant_label, degenerate_r2).otherwise(
        1 - F.try_divide(error, variance)
    )


def is_constant(name: str) -> Column:
    """Return an aggregate that is true if all values are equal.

    Compares min and max because floating-point error can leave the variance slightly above zero.
    """
    return F.min(name) == F.max(name)
