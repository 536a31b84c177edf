"""Fare model diagnostics: the effects of tree count, training data and feature selection."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.functions.metrics import is_constant, compute_r2
from farewright.operators.concurrency import run_concurrently
from farewright.operators.ensembles import (
    ModelSpec,
    TrainingSet,
    fit_model,
    training_set,
)
from farewright.operators.inspection import compute_staged_mse
from farewright.operators.tuning import merit
from farewright.plans.modelling.presets import (
    BOOSTED,
    FOREST,
    HOLDOUT_TRAIN_RATIO,
    MODELS,
)
from farewright.plans.modelling.training_table import TrainingTable
from farewright.plans.preparation.rules import FEATURES, LABEL
from farewright.plans.preparation.splits import is_held_out, is_sampled, is_train
from farewright.sources.tables import ROW_KEY, create_small_dataframe

LEARNING_CURVE_PERCENTS = (10, 25, 50, 100)


def boosting_round_curve(
    spark: SparkSession, data_dir: str, num_trees: int = 30
) -> DataFrame:
    """Compute the training and validation error after each boosting round."""
    table = TrainingTable.read(spark, data_dir)
    is_validation = is_held_out(HOLDOUT_TRAIN_RATIO["boosted"])
    train_df = table.train.filter(~is_validation)
    validation_df = table.train.filter(is_validation)
    model = fit_model(replace(BOOSTED, num_trees=num_trees), train_df)
    train_mse, validation_mse, (variance, is_constant_label) = run_concurrently(
        spark,
        lambda: compute_staged_mse(model, train_df),
        lambda: compute_staged_mse(model, validation_df),
        validation_df.agg(F.var_pop(LABEL), is_constant(LABEL)).first,
    )
    best_round = validation_mse.index(min(validation_mse)) + 1
    errors = zip(range(1, num_trees + 1), train_mse, validation_mse, strict=True)
    return create_small_dataframe(
        spark, errors, "round_no int, fit double, validation double"
    ).select(
        "round_no",
        F.lit(table.size).cast("long").alias("usable_rows"),
        F.sqrt("fit").alias("fit_rmse"),
        F.sqrt("validation").alias("validation_rmse"),
        compute_r2(
            F.col("validation"), F.lit(variance), F.lit(bool(is_constant_label))
        ).alias("validation_r2"),
        (F.col("round_no") == best_round).alias("is_best"),
    )


def models_without_base_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both model families with and without base fare, which leaks most of the label."""
    table = TrainingTable.read(spark, data_dir)

    def run_trial(spec: ModelSpec) -> tuple:
        metrics = train_set.fit(spec).evaluate(table.test)
        return (spec.family, "base_fare" in spec.features, table.size, *metrics)

    specs = [
        spec
        for preset in MODELS.values()
        for spec in (preset, preset.without("base_fare"))
    ]
    with training_set(table.train, FEATURES) as train_set, table.pool() as pool:
        return create_small_dataframe(
            spark,
            pool.map(run_trial, specs),
            "model string, uses_base_fare boolean, usable_rows bigint, test_rows bigint,"
            " r2 double, rmse double",
        )


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data leakage by comparing a train/test split by quote with a split by itinerary.

    An itinerary is quoted on many days, so with a split by quote most test rows belong to
    itineraries seen in training; ``seen_share`` reports that fraction. Uses the boosted model
    without the base fare, which benefits most from memorising itineraries.
    """
    table = TrainingTable.read(spark, data_dir, keep=["leg_id"])
    spec = BOOSTED.without("base_fare")
    splits = {"quote": is_train(ROW_KEY), "itinerary": is_train("leg_id")}
    flagged_df = table.rows.withColumns(splits)
    overlap_ratios = _itinerary_overlap_ratios(flagged_df, list(splits))

    def run_trial(split_by: str, train_set: TrainingSet) -> tuple:
        model = train_set.fit(spec)
        metrics = model.evaluate(flagged_df.filter(~F.col(split_by)))
        return (
            split_by,
            model.fit_rows,
            metrics.rows,
            overlap_ratios[split_by],
            metrics.r2,
            metrics.rmse,
        )

    with training_set(
        flagged_df.drop("leg_id"), spec.features
    ) as dataset, table.pool() as pool:
        return create_small_dataframe(
            spark,
            pool.map(run_trial, splits, dataset.subsets(*map(F.col, splits))),
            "split_by string, train_rows bigint, test_rows bigint, seen_share double,"
            " r2 double, rmse double",
        )


def _itinerary_overlap_ratios(
    df: DataFrame, train_flags: list[str]
) -> dict[str, float | None]:
    """Return, per training flag, the fraction of test rows whose itinerary appears in training."""
    test_counts = {flag: F.count_if(~F.col(flag)) for flag in train_flags}
    itineraries = df.groupBy("leg_id").agg(
        *(test_counts[flag].alias(f"{flag}_tested") for flag in train_flags),
        *(
            (F.bool_or(flag).cast("int") * test_counts[flag]).alias(f"{flag}_seen")
            for flag in train_flags
        ),
    )
    ratios = (
        F.try_divide(F.sum(f"{flag}_seen"), F.sum(f"{flag}_tested"))
        for flag in train_flags
    )
    return dict(zip(train_flags, itineraries.agg(*ratios).first(), strict=True))


def unpriced_label_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how training on unpriced quotes affects the boosted model's test metrics.

    Preparation keeps these quotes, with a zero or negative label. One model is trained with them
    and one without, and both are evaluated on the same priced test quotes.
    """
    table = TrainingTable.read(spark, data_dir)
    is_priced = F.col(LABEL) > 0

    def run_trial(subset_name: str, subset: TrainingSet) -> tuple:
        model = subset.fit(BOOSTED)
        return (
            subset_name,
            model.fit_rows,
            *model.evaluate(table.test.filter(is_priced)),
        )

    with training_set(table.train, FEATURES) as train_set, table.pool() as pool:
        return create_small_dataframe(
            spark,
            pool.map(
                run_trial, ("all", "priced"), (train_set, *train_set.subsets(is_priced))
            ),
            "trained_on string, train_rows bigint, test_rows bigint, r2 double, rmse double",
        )


def monthly_backtest(
    spark: SparkSession, data_dir: str, num_months: int = 3
) -> DataFrame:
    """Backtest the random forest on each recent month, training on all earlier searches."""
    table = TrainingTable.read(spark, data_dir, keep=["search_date"])
    search_date = F.col("search_date")
    months_df = (
        table.rows.select(F.trunc(search_date, "month").alias("month"))
        .dropna()
        .distinct()
    )
    # Take one extra month, used only for training, so that every test month has earlier data.
    recent_months = [
        month for (month,) in months_df.orderBy(F.desc("month")).take(num_months + 1)
    ]

    def run_trial(month: date, train_set: TrainingSet) -> tuple:
        model = train_set.fit(FOREST)
        in_test_month = search_date.between(month, F.last_day(F.lit(month)))
        return (
            month,
            model.fit_rows,
            *model.evaluate(table.rows.filter(in_test_month)),
        )

    test_months = sorted(recent_months[:-1])
    with training_set(table.rows, FEATURES) as dataset, table.pool() as pool:
        return create_small_dataframe(
            spark,
            pool.map(
                run_trial,
                test_months,
                dataset.subsets(*(search_date < month for month in test_months)),
            ),
            "test_month date, train_rows bigint, test_rows bigint, r2 double, rmse double",
        )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's learning curve on nested training samples of increasing size."""
    table = TrainingTable.read(spark, data_dir)

    def run_trial(percent: int, sample: TrainingSet) -> tuple:
        model = sample.fit(FOREST)
        train = model.evaluate(sample.rows)
        test = model.evaluate(table.test)
        return (
            percent,
            table.size,
            train.rows,
            test.rows,
            train.rmse,
            test.r2,
            test.rmse,
        )

    with training_set(table.train, FEATURES) as train_set, table.pool() as pool:
        samples = train_set.subsets(
            *(is_sampled(percent / 100) for percent in LEARNING_CURVE_PERCENTS)
        )
        return create_small_dataframe(
            spark,
            pool.map(run_trial, LEARNING_CURVE_PERCENTS, samples),
            "train_percent int, usable_rows bigint, fit_rows bigint, test_rows bigint,"
            " fit_rmse double, r2 double, rmse double",
        )


def backward_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features by repeatedly dropping the least important one and refitting the forest."""
    table = TrainingTable.read(spark, data_dir)
    is_validation = is_held_out(HOLDOUT_TRAIN_RATIO["forest"])
    train_df = table.train.filter(~is_validation)
    validation_df = table.train.filter(is_validation)

    dropped, futures = {}, {}
    spec = FOREST
    with training_set(train_df, FEATURES) as train_set, table.pool() as pool:
        while spec.features:
            model = train_set.fit(spec)
            # Evaluate asynchronously, since the next fit needs only the feature importances.
            futures[spec.features] = pool.submit(model.evaluate, validation_df)
            least_important, _ = min(
                model.ranked_features(), key=lambda pair: (pair[1], pair[0])
            )
            dropped[spec.features] = least_important if len(spec.features) > 1 else None
            spec = spec.without(least_important)

    scores = {features: future.result().r2 for features, future in futures.items()}
    best = max(scores, key=lambda features: (merit(scores[features]), -len(features)))
    rows = (
        (
            len(features),
            ",".join(features),
            dropped[features],
            table.size,
            score,
            features == best,
        )
        for features, score in scores.items()
    )
    return create_small_dataframe(
        spark,
        rows,
        "feature_count int, features string, dropped_feature string, usable_rows bigint,"
        " r2 double, is_best boolean",
    )
