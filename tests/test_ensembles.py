import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from farewright.functions import draws
from farewright.operators.attribution import with_contributions
from farewright.operators.ensembles import ModelSpec, fit_model, training_set
from farewright.operators.inspection import (
    compute_staged_mse,
    compute_partial_dependence,
    compute_permutation_rmse,
)
from farewright.operators.vectors import build_assembler, mark_categorical
from farewright.sources.tables import ROW_KEY
from tests.compare import reference_rmse

FEATURES = ("flag", "other_flag", "level", "amount", "constant")
FOREST = ModelSpec("forest", FEATURES, "label", num_trees=5, max_depth=4)
BOOSTED = ModelSpec("boosted", FEATURES, "label", num_trees=3, max_depth=4)
FLAGS_ONLY_SPEC = replace(BOOSTED, features=FEATURES[:2], num_trees=1)

parametrize_families = pytest.mark.parametrize(
    "spec", [FOREST, BOOSTED], ids=lambda spec: spec.family
)


@pytest.fixture(scope="module")
def rows(spark):
    random_df = spark.range(0, 3000, 1, 2).withColumns(
        {
            "flag": draws.uniform("flag", "id") < 0.3,
            "other_flag": draws.random_int(2, "other", "id"),
            "level": draws.random_int(40, "level", "id").cast("double"),
            "amount": draws.uniform("amount", "id") * 100,
            "constant": F.lit(1.0),
            "noise": draws.uniform("noise", "id"),
            "fold": draws.random_int(3, "fold", "id"),
        }
    )
    label = F.expr(
        "amount + 20 * int(flag) + 8 * other_flag + 15 * (level % 2) + noise"
    )
    return mark_categorical(random_df.withColumn("label", label), "level", 40)


def test_single_fully_grown_tree_predicts_group_means(rows):
    predictions = (
        fit_model(FLAGS_ONLY_SPEC, rows)
        .predict(rows)
        .select(*rows.columns, "prediction")
        .toPandas()
    )
    means = predictions.groupby(["flag", "other_flag"]).label.transform("mean")
    assert np.allclose(predictions.prediction, means)


def test_second_boosted_tree_applies_gradient_step(rows):
    model = fit_model(replace(FLAGS_ONLY_SPEC, num_trees=2, max_depth=1), rows)
    predictions = model.predict(rows).select(*rows.columns, "prediction").toPandas()
    first_tree_pred = predictions.groupby("flag").label.transform("mean")
    gradient = (
        (2 * (predictions.label - first_tree_pred))
        .groupby(predictions.other_flag)
        .transform("mean")
    )
    assert np.allclose(predictions.prediction, first_tree_pred + 0.1 * gradient)
    expected_mse = [
        reference_rmse(predictions.label, pred) ** 2
        for pred in (first_tree_pred, predictions.prediction)
    ]
    assert compute_staged_mse(model, rows) == pytest.approx(expected_mse)


def test_low_cardinality_boosting_preaggregates_and_matches_row_level_fit(
    rows, stop_at
):
    spec = replace(BOOSTED, features=("flag", "level"), max_bins=40)
    assembled_df = build_assembler(spec.features).transform(rows)
    reference_model = GBTRegressor(maxIter=3, maxDepth=4, maxBins=40).fit(assembled_df)
    fit_calls = stop_at(GBTRegressor, "fit", 0)
    with training_set(rows, FEATURES) as train:
        model = train.fit(spec)
        assert [input_df.count() for _, input_df in fit_calls] == [
            80
        ] and model.fit_rows == 3000

    actual, expected = (
        scored_df.sort("id").select("prediction").toPandas()
        for scored_df in (model.predict(rows), reference_model.transform(assembled_df))
    )
    assert np.allclose(actual, expected, rtol=1e-10)
    assert np.allclose(
        model.ensemble.featureImportances, reference_model.featureImportances
    )


@pytest.mark.parametrize(
    "spec",
    [
        replace(FOREST, features=FLAGS_ONLY_SPEC.features),
        replace(FLAGS_ONLY_SPEC, features=("level",), scaled=True),
    ],
    ids=["a forest", "more values than bins"],
)
def test_skips_preaggregation_when_it_would_change_the_trees(
    rows, stop_at, monkeypatch, spec
):
    monkeypatch.setattr("farewright.operators.ensembles.GLANCE_ROWS", 1)
    fit_calls = stop_at(
        GBTRegressor if spec.family == "boosted" else RandomForestRegressor, "fit", 0
    )
    with training_set(rows, FEATURES) as train:
        train.fit(spec)
        assert [input_df.count() for _, input_df in fit_calls] == [3000]


def test_categorical_feature_uses_subset_splits_and_increases_max_bins(rows):
    stump = replace(BOOSTED, features=("level",), num_trees=1, max_depth=1, max_bins=25)
    parity_df = rows.withColumn("label", F.col("level") % 2)
    categorical_model = fit_model(stump, parity_df)
    continuous_model = fit_model(replace(stump, scaled=True), parity_df)
    assert (categorical_model.spec.max_bins, continuous_model.spec.max_bins) == (40, 25)
    assert categorical_model.evaluate(parity_df).r2 == pytest.approx(1)
    assert continuous_model.evaluate(parity_df).r2 < 0.1


def test_feature_stays_categorical_when_cardinality_exceeds_row_count(
    spark, rows, tmp_path
):
    stump = replace(BOOSTED, features=("level",), num_trees=1, max_depth=1)
    small_df = spark.range(12).selectExpr(
        "double(3 * id) AS level", "double(id % 2) AS label"
    )
    model = fit_model(stump, mark_categorical(small_df, "level", 40))
    assert model.evaluate(small_df).r2 == pytest.approx(1)

    model.stages.save(str(tmp_path / "stages"))
    predictions = (
        PipelineModel.load(str(tmp_path / "stages")).transform(rows).toPandas()
    )
    assert set(predictions.prediction) == {0, 1}
    assert [vector[0] for vector in predictions.features] == list(predictions.level)


def test_forest_on_over_a_million_rows_predicts_heavily_duplicated_row(spark):
    is_duplicate = F.col("id") % 3 == 0
    feature_names = ("first", "second", "third")
    feature_exprs = {
        name: F.when(is_duplicate, 2.0).otherwise(draws.uniform(name, "id"))
        for name in feature_names
    }
    label = F.when(is_duplicate, 1000.0).otherwise(100 * F.col("first"))
    large_df = (
        spark.range(1_200_000).withColumns(feature_exprs).withColumn("label", label)
    )
    large_df = large_df.withColumn(ROW_KEY, F.col("id"))
    model = fit_model(ModelSpec("forest", feature_names, "label"), large_df)
    assert model.fit_rows == 1_200_000
    assert model.predict(large_df.where("id = 0")).first().prediction == pytest.approx(
        1000, rel=0.01
    )


@parametrize_families
def test_fit_on_keyed_rows_is_independent_of_partitioning_and_order(rows, spec):
    copies = F.explode(F.sequence(F.lit(1), F.lit(10)))
    keyed_df = rows.withColumn("copy", copies).withColumn(
        ROW_KEY, F.xxhash64("id", "copy")
    )
    layouts = (keyed_df.repartition(7), keyed_df.coalesce(1).sort("amount"))
    repartitioned_rmse, sorted_rmse = (
        fit_model(spec, layout).evaluate(rows).rmse for layout in layouts
    )
    assert repartitioned_rmse == pytest.approx(sorted_rmse, rel=1e-12)


@pytest.mark.parametrize(("read_by", "stored_in"), [(1, 5), (3, 3)])
def test_unkeyed_rows_are_repartitioned_only_when_partitions_are_oversized(
    spark, read_by, stored_in
):
    with training_set(spark.range(0, 150_000, 1, read_by), ["id"]) as train:
        partition_sizes = train.rows.groupBy(F.spark_partition_id()).count().collect()
        assert [size for _, size in partition_sizes] == [
            150_000 // stored_in
        ] * stored_in
        assert train.size == train.rows.distinct().count() == 150_000


@parametrize_families
def test_importances_rank_most_predictive_feature_first(rows, spec):
    model = fit_model(spec, rows)
    importances = dict(model.ranked_features())
    assert next(iter(importances)) == "amount" and importances["constant"] == 0
    assert sum(importances.values()) == pytest.approx(1)

    baseline_rmse, permuted_rmse = compute_permutation_rmse(model, rows, "id")
    assert baseline_rmse == pytest.approx(model.evaluate(rows).rmse)
    assert (
        max(permuted_rmse, key=permuted_rmse.get) == "amount"
        and permuted_rmse["constant"] == baseline_rmse
    )


@parametrize_families
def test_partial_dependence_matches_brute_force_rescoring(rows, spec):
    model = fit_model(spec, rows)
    grid_points = [("amount", 0.0), ("amount", 55.5), ("other_flag", 1.0)]
    scored_dfs = (
        model.predict(rows.withColumn(name, F.lit(value)))
        for name, value in grid_points
    )
    expected = [
        scored_df.agg(F.avg("prediction")).first()[0] for scored_df in scored_dfs
    ]
    actual = compute_partial_dependence(model, rows, grid_points * 2)
    assert actual == pytest.approx(dict(zip(grid_points, expected, strict=True)))


@pytest.mark.parametrize(
    "spec",
    [FOREST, BOOSTED, replace(FOREST, scaled=True)],
    ids=["forest", "boosted", "scaled"],
)
def test_partial_dependence_deduplicates_rows_with_identical_split_outcomes(
    rows, stop_at, spec
):
    model = fit_model(spec, rows)
    # The added rows also cover values exactly on a split threshold and unseen categories.
    expanded_df = rows.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(19)))
    ).withColumns(
        {
            "amount": F.expr("amount + copy / 7"),
            "other_flag": F.expr("copy % 3 / 2"),
            "level": F.expr("level + copy % 2"),
        }
    )
    grid_points = [("amount", 55.5), ("level", 3.0), ("other_flag", 0.5)]
    scored_dfs = (
        model.predict(expanded_df.withColumn(name, F.lit(value)))
        for name, value in grid_points
    )
    expected = [
        scored_df.agg(F.avg("prediction")).first()[0] for scored_df in scored_dfs
    ]

    transform_calls = stop_at(type(model.ensemble), "transform", 0)
    actual = compute_partial_dependence(model, expanded_df, grid_points)
    assert actual == pytest.approx(
        dict(zip(grid_points, expected, strict=True)), rel=1e-10
    )
    assert (
        0 < sum(call[1].count() for call in transform_calls) < expanded_df.count() / 2
    )


def test_partial_dependence_is_constant_for_trees_without_splits(rows):
    model = fit_model(FOREST, rows.withColumn("label", F.lit(130.0)))
    assert compute_partial_dependence(model, rows, [("amount", 1.0)]) == {
        ("amount", 1.0): 130
    }
    assert (
        compute_partial_dependence(model, rows.where("id < 0"), [("amount", 1.0)]) == {}
    )


@parametrize_families
def test_contributions_sum_to_prediction(rows, spec):
    contribution_columns = ["baseline", *(f"{name}_contribution" for name in FEATURES)]
    contributions = with_contributions(fit_model(spec, rows), rows)
    contributions = contributions.select("prediction", *contribution_columns).toPandas()
    assert np.allclose(
        contributions[contribution_columns].sum(axis=1), contributions.prediction
    )
    assert (
        contributions.constant_contribution == 0
    ).all() and contributions.baseline.nunique() == 1


def test_split_contribution_equals_change_in_node_mean(rows):
    contributions = (
        with_contributions(fit_model(FLAGS_ONLY_SPEC, rows), rows)
        .drop("features")
        .toPandas()
    )
    mean_by_flag = contributions.groupby("flag").label.transform("mean")
    assert np.allclose(contributions.baseline, contributions.label.mean())
    assert np.allclose(
        contributions.flag_contribution, mean_by_flag - contributions.label.mean()
    )
    assert np.allclose(
        contributions.other_flag_contribution, contributions.prediction - mean_by_flag
    )


@parametrize_families
@pytest.mark.parametrize(
    ("size", "levels"), [(1, 1), (1, 40), (5, 40), (50, 1), (50, 2)]
)
def test_fit_handles_tiny_tables_and_degenerate_categories(rows, spec, size, levels):
    small_df = rows.where(F.col("id") < size).withColumn(
        "level", F.col("level") % levels
    )
    small_df = mark_categorical(small_df, "level", levels)
    predictions = (
        fit_model(spec, small_df)
        .predict(small_df)
        .select("label", "prediction")
        .toPandas()
    )
    assert len(predictions) == size and np.isfinite(predictions.prediction).all()


@pytest.mark.parametrize(
    "spec", [FOREST, FLAGS_ONLY_SPEC], ids=["with wide features", "with flags only"]
)
def test_pipeline_predictions_match_after_save_and_load(rows, tmp_path, spec):
    model = fit_model(spec, rows)
    model.stages.save(str(tmp_path / "stages"))
    loaded = PipelineModel.load(str(tmp_path / "stages"))
    assert loaded.transform(rows).collect() == model.predict(rows).collect()


def test_constant_label_gives_zero_importances(rows):
    model = fit_model(FOREST, rows.withColumn("label", F.lit(130.0)))
    assert model.ranked_features() == [(name, 0) for name in sorted(FEATURES)]


def test_fit_on_feature_subset_assembles_each_row_once(spark, rows, stop_at):
    spec = FOREST.without("constant")
    expected = fit_model(spec, rows).evaluate(rows)
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def count_reads(value):
        read_count.add(1)
        return value

    fit_calls = stop_at(RandomForestRegressor, "fit", 0)
    with training_set(rows, FEATURES) as train:
        instrumented_train = replace(
            train, stored=train.stored.withColumn("amount", count_reads("amount"))
        )
        model = instrumented_train.fit(spec)
        assert read_count.value == 3000
        assert [input_df.storageLevel for _, input_df in fit_calls] == [
            StorageLevel.NONE
        ]
    assert model.evaluate(rows).rmse == pytest.approx(expected.rmse, rel=1e-12)


def test_rejects_empty_training_data_and_unknown_model_family(rows):
    with pytest.raises(ValueError, match="no rows"):
        fit_model(FOREST, rows.limit(0))
    with pytest.raises(ValueError, match="family"):
        replace(FOREST, family="linear")
