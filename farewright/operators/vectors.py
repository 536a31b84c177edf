"""Feature vectors, categorical column metadata and min-max scaling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES_COL = "features"

Bounds = Mapping[str, tuple[float | None, float | None]]


def mark_categorical(df: DataFrame, col_name: str, num_categories: int) -> DataFrame:
    """Mark a column as nominal for tree models, with categories ``0 .. num_categories - 1``."""
    return df.withMetadata(
        col_name, {"ml_attr": {"type": "nominal", "num_vals": num_categories}}
    )


def get_num_categories(df: DataFrame, col_name: str) -> int:
    """Return the number of categories in a column's metadata, or 0 for a continuous column."""
    ml_attr = df.schema[col_name].metadata.get("ml_attr", {})
    return ml_attr.get("num_vals", len(ml_attr.get("vals", ())))


def build_assembler(
    feature_cols: Sequence[str], vector_col: str = FEATURES_COL
) -> VectorAssembler:
    """Build an assembler for numeric and boolean columns, keeping order and category metadata."""
    return VectorAssembler(inputCols=list(feature_cols), outputCol=vector_col)


def vector_to_columns(
    col_names: Sequence[str], vector_col: str = FEATURES_COL
) -> list[Column]:
    """Return a vector's elements as named double columns."""
    values = vector_to_array(F.col(vector_col))
    return [values[i].alias(name) for i, name in enumerate(col_names)]


def compute_bounds(df: DataFrame, columns: Sequence[str]) -> Bounds:
    """Compute each column's minimum and maximum in a single pass."""
    bounds_row = df.agg(
        *(F.struct(F.min(name), F.max(name)) for name in columns)
    ).first()
    return {
        name: tuple(min_max) for name, min_max in zip(columns, bounds_row, strict=True)
    }


def min_max_scale(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Rescale each column so its bounds map to 0 and 1, as ``MinMaxScaler`` does for a vector.

    Out-of-range values are not clamped, and a column with equal bounds is set to 0.5.
    """
    return df.withColumns(
        {
            name: F.lit(0.5) if low == high else (F.col(name) - low) / (high - low)
            for name, (low, high) in bounds.items()
        }
    )
