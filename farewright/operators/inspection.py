"""Model inspection: partial dependence, permutation importance and staged error.

Each row, or group of rows that agree on all of a tree's splits, is scored once per variant within
the task that read it, so only partial aggregates are shuffled.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewright.functions import draws
from farewright.functions.metrics import squared_error
from farewright.operators.concurrency import get_shuffle_partitions
from farewright.operators.ensembles import PREDICTION_COL, Model

# Rows are permuted within random blocks of about this size.
SHUFFLE_BLOCK_ROWS = 2_000


class _Tree:
    """A tree's split thresholds and category sets by feature index, and its leaves in order."""

    def __init__(self, root: Any) -> None:
        self.thresholds: dict[int, list[float]] = defaultdict(list)
        self.level_sets: dict[int, list[set[int]]] = defaultdict(list)
        self.leaves: list[float] = []
        self._read(root)

    def _read(self, node: Any) -> None:
        if not node.numDescendants():
            self.leaves.append(node.prediction())
            return
        split = node.split()
        if split.getClass().getSimpleName() == "ContinuousSplit":
            insort(self.thresholds[split.featureIndex()], split.threshold())
        else:
            self.level_sets[split.featureIndex()].append(
                set(map(int, split.leftCategories()))
            )
        self._read(node.leftChild())
        self._read(node.rightChild())

    def classes(self, feature_idx: int, values: Iterable[float]) -> list[int]:
        """Return an equivalence class ID per value, shared by values that agree on every split."""
        thresholds = self.thresholds[feature_idx]
        level_sets = self.level_sets[feature_idx]
        class_ids = {}
        signatures = (
            (bisect_left(thresholds, value), *(value in left for left in level_sets))
            for value in values
        )
        return [
            class_ids.setdefault(signature, len(class_ids)) for signature in signatures
        ]


def _lookup_by_tree(table: list[list[float]], element_type: str) -> Column:
    """Look up the array for each row's ``_tree``. JSON keeps the table a single plan literal."""
    return F.from_json(F.lit(json.dumps(table)), f"array<array<{element_type}>>")[
        F.col("_tree")
    ]


def _group_by_tree_splits(
    model: Model, trees: Sequence[_Tree], df: DataFrame
) -> DataFrame:
    """Per ``_tree``, collapse rows that agree on every split into one, counted in ``_rows``."""
    features = model.spec.features
    vector = vector_to_array(F.col(model.ensemble.getFeaturesCol()))
    binned_df = model.vectorize(df).select(*features, vector.alias("_slots"))
    bin_cols, class_cols = [], []
    for feature_idx in range(len(features)):
        value_col = f"_value{feature_idx}"
        bin_col = f"_place{feature_idx}"
        binned_df = binned_df.withColumn(value_col, F.col("_slots")[feature_idx])
        edges = sorted(
            {edge for tree in trees for edge in tree.thresholds[feature_idx]}
        )
        levels = {
            level
            for tree in trees
            for left in tree.level_sets[feature_idx]
            for level in left
        }
        if edges:
            # A bucket excludes its upper bound, whereas a split's left side includes the threshold.
            bounds = [
                -math.inf,
                *(math.nextafter(edge, math.inf) for edge in edges),
                math.inf,
            ]
            binned_df = Bucketizer(
                splits=bounds, inputCol=value_col, outputCol=bin_col
            ).transform(binned_df)
            bin_values = [*edges, math.inf]
        elif levels:
            bin_values = range(max(levels) + 1)
            binned_df = binned_df.withColumn(
                bin_col, F.when(F.col(value_col) % 1 == 0, F.col(value_col))
            )
        else:
            continue
        class_ids = _lookup_by_tree(
            [tree.classes(feature_idx, bin_values) for tree in trees], "int"
        )
        bin_idx = F.col("_places")[len(bin_cols)]
        # A category outside the lookup table is its own class; it cannot collide with a class ID.
        class_cols.append(
            F.coalesce(F.get(class_ids, bin_idx), bin_idx).alias(f"_class{feature_idx}")
        )
        bin_cols.append(F.col(bin_col).try_cast("int"))

    # Pre-aggregate rows that are equivalent across all trees, so fewer are exploded per tree.
    representative_cols = [F.min(name).alias(name) for name in features]
    by_bins = binned_df.groupBy(F.array(*bin_cols).alias("_places"))
    counts_df = by_bins.agg(F.count("*").alias("_rows"), *representative_cols)
    per_tree_df = counts_df.withColumn(
        "_tree", F.explode(F.lit(list(range(len(trees)))))
    )
    classes_df = per_tree_df.groupBy("_tree", *class_cols).agg(
        F.sum("_rows").alias("_rows"), *representative_cols
    )
    return classes_df.select("_tree", "_rows", *features).repartition(
        get_shuffle_partitions(df.sparkSession)
    )


def _explode_variants(
    model: Model, df: DataFrame, variants: Sequence[tuple[str, Column]]
) -> DataFrame:
    """Replicate each row per ``(feature, new value)`` override, with its index in ``variant``."""
    features = model.spec.features
    feature_indices = F.lit([features.index(feature) for feature, _ in variants])
    values = F.posexplode(F.array(*(value.cast("double") for _, value in variants)))
    overrides = {
        name: F.when(
            feature_indices[F.col("variant")] == feature_idx, F.col("_value")
        ).otherwise(F.col(name).cast("double"))
        for feature_idx, name in enumerate(features)
    }
    return df.select("*", values.alias("variant", "_value")).withColumns(overrides)


def compute_partial_dependence(
    model: Model, df: DataFrame, grid_points: Iterable[tuple[str, float]]
) -> dict[tuple[str, float], float]:
    """Compute the mean prediction for each ``(feature, value)``, with that value set in all rows.

    Rows that agree on every split of a tree reach the same leaf under any single-feature override.
    They are aggregated in one pass, so scoring cost scales with the trees, not the row count.
    """
    unique_points = sorted(set(grid_points))
    variants = [(feature, F.lit(value)) for feature, value in unique_points]
    ensemble = model.ensemble
    # PySpark does not expose tree nodes, so read them from the underlying JVM model.
    trees = [_Tree(tree.rootNode()) for tree in ensemble._java_obj.trees()]
    variants_df = model.vectorize(
        _explode_variants(model, _group_by_tree_splits(model, trees, df), variants)
    )
    scored_df = ensemble.transform(variants_df, {ensemble.leafCol: "_leaves"})

    weighted_trees = zip(trees, ensemble.treeWeights, strict=True)
    leaf_values = [
        [weight * value for value in tree.leaves] for tree, weight in weighted_trees
    ]
    leaf_idx = vector_to_array(F.col("_leaves"))[F.col("_tree")].cast("int")
    tree_mean = F.sum(
        _lookup_by_tree(leaf_values, "double")[leaf_idx] * F.col("_rows")
    ) / F.sum("_rows")
    scale_factor = 1 if model.spec.family == "forest" else len(trees)
    means_df = scored_df.groupBy("variant").agg(tree_mean * scale_factor)
    return {unique_points[variant]: mean for variant, mean in means_df.collect()}


def with_permuted_columns(
    df: DataFrame, columns: Sequence[str], key_col: str
) -> DataFrame:
    """Add a ``shuffled`` struct holding ``columns`` from another row, using each row exactly once.

    Rows are randomly assigned to small blocks, randomly ordered within each block and cyclically
    shifted by one. Every row is equally likely to be the source, and no global sort is needed.
    """
    num_blocks = max(1, math.ceil(df.count() / SHUFFLE_BLOCK_ROWS))
    blocks_df = df.withColumn("_block", draws.random_int(num_blocks, "block", key_col))
    # An explicit partition count prevents AQE coalescing, which does not account for scoring cost.
    blocks_df = blocks_df.repartition(get_shuffle_partitions(df.sparkSession), "_block")
    block_window = Window.partitionBy("_block").orderBy(
        draws.random_bits("circle", key_col)
    )
    original = F.struct(*columns)
    permuted = F.coalesce(
        F.lead(original).over(block_window), F.first(original).over(block_window)
    )
    return blocks_df.withColumn("shuffled", permuted).drop("_block")


def compute_permutation_rmse(
    model: Model, df: DataFrame, key_col: str
) -> tuple[float | None, dict[str, float | None]]:
    """Return the baseline RMSE and the RMSE after permuting each feature in turn."""
    features = model.spec.features
    label = model.spec.label
    permuted_df = with_permuted_columns(
        df.select(key_col, *features, label), features, key_col
    )
    baseline_variant = (features[0], F.col(features[0]))
    variants = [
        baseline_variant,
        *((name, F.col("shuffled")[name]) for name in features),
    ]
    squared_errors_df = model.predict(
        _explode_variants(model, permuted_df, variants)
    ).select("variant", squared_error(label, PREDICTION_COL).alias("square"))
    # A single-row aggregate sums all variants in the same order, so equal errors give equal sums.
    mse_cols = (
        F.avg(F.when(F.col("variant") == i, F.col("square")))
        for i in range(len(variants))
    )
    baseline_rmse, *permuted_rmses = squared_errors_df.agg(
        *map(F.sqrt, mse_cols)
    ).first()
    return baseline_rmse, dict(zip(features, permuted_rmses, strict=True))


def compute_staged_mse(model: Model, df: DataFrame) -> list[float]:
    """Compute the mean squared error after each boosting iteration in a single pass."""
    return list(model.ensemble.evaluateEachIteration(model.vectorize(df), "squared"))
