"""Helpers for comparing results with each other and with DuckDB reference queries."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def sql_frame(data_dir: str, sql: str) -> pd.DataFrame:
    """Return the result of :func:`run_sql` as a pandas DataFrame."""
    return run_sql(data_dir, sql).to_pandas()


def _normalize_nan(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_keys, [
            f"{value + 0.0:.10g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted((tuple(map(_normalize_nan, row)) for row in rows), key=sort_key)


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as plain tuples."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates, in any order and within float tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected, strict=True):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a job's result has the same columns, types and rows as the reference query."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(rows_of(actual), rows_of(expected))


def reference_r2(labels: Sequence[float], predictions: Sequence[float]) -> float:
    """Compute R2 directly from its definition."""
    return 1 - reference_rmse(labels, predictions) ** 2 / np.var(np.asarray(labels))


def reference_rmse(labels: Sequence[float], predictions: Sequence[float]) -> float:
    """Compute RMSE directly from its definition."""
    return math.sqrt(np.mean((np.asarray(labels) - np.asarray(predictions)) ** 2))


def rank_error(values: Sequence[float], value: float, quantile: float) -> float:
    """Return the distance from the quantile's target rank to the nearest rank of ``value``.

    ``value`` must occur in ``values``.
    """
    sorted_values = np.sort(np.asarray(values))
    min_rank = np.searchsorted(sorted_values, value) + 1
    max_rank = np.searchsorted(sorted_values, value, "right")
    assert min_rank <= max_rank, f"{value} does not occur"
    return max(
        min_rank - quantile * len(sorted_values),
        quantile * len(sorted_values) - max_rank,
        0,
    )


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
