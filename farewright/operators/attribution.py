"""Decompose tree ensemble predictions into per-feature contributions.

Each split on a row's decision path changes the expected label, and that change is attributed to
the split feature. Contributions depend only on the leaf, so they are precomputed once per model
and each row needs just one lookup per tree.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewright.operators.ensembles import Model


def _iter_leaf_contributions(
    node: Any, mean: float, contribs: list[float]
) -> Iterator[list[float]]:
    """Yield feature contributions for each leaf under ``node``, in Spark's left-to-right order."""
    if not node.numDescendants():
        yield contribs
        return
    feature_idx = node.split().featureIndex()
    for child in (node.leftChild(), node.rightChild()):
        child_mean = child.prediction()
        child_contribs = list(contribs)
        child_contribs[feature_idx] += child_mean - mean
        yield from _iter_leaf_contributions(child, child_mean, child_contribs)


def with_contributions(model: Model, df: DataFrame) -> DataFrame:
    """Append ``prediction``, ``baseline`` and a ``<feature>_contribution`` for each feature.

    The baseline is the model's prediction before any split. The baseline and the contributions
    sum to the prediction.
    """
    features = model.spec.features
    ensemble = model.ensemble
    weights = ensemble.treeWeights
    if model.spec.family == "forest":
        weights = [1 / len(weights)] * len(weights)

    # PySpark does not expose tree nodes, so read them from the underlying JVM model.
    roots = [tree.rootNode() for tree in ensemble._java_obj.trees()]
    zeros = [0.0] * len(features)
    baseline, lookup_table = 0.0, []
    for root, weight in zip(roots, weights, strict=True):
        baseline += weight * root.prediction()
        leaf_contribs = _iter_leaf_contributions(root, root.prediction(), zeros)
        lookup_table.append(
            [[weight * value for value in contribs] for contribs in leaf_contribs]
        )

    # Indexed by tree, leaf and feature. One JSON string keeps it a single literal in the plan.
    contribs = F.from_json(
        F.lit(json.dumps(lookup_table)), "array<array<array<double>>>"
    )
    leaf_indices = vector_to_array(F.col("_leaves"))
    tree_contribs = F.transform(
        leaf_indices, lambda leaf, tree: contribs[tree][leaf.cast("int")]
    )
    totals = F.aggregate(
        tree_contribs,
        F.lit(zeros),
        lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b),
    )
    contrib_cols = {
        f"{name}_contribution": F.col("_totals")[i] for i, name in enumerate(features)
    }
    return (
        ensemble.transform(model.vectorize(df), {ensemble.leafCol: "_leaves"})
        .withColumn("_totals", totals)
        .withColumns({"baseline": F.lit(baseline), **contrib_cols})
        .drop("_leaves", "_totals")
    )
