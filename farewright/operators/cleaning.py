"""Helpers for validating columns, filling nulls and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with a ``ValueError`` listing any required columns that are missing."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise ValueError(f"required columns are missing: {', '.join(missing)}")


def zero_fill(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Replace null and NaN with 0 in numeric columns. Non-numeric columns keep their nulls."""
    numeric_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]
    return df.fillna(0, numeric_cols) if numeric_cols else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)
