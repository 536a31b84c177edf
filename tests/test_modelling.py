"""Tests for the full-size fare models: holdout accuracy, row counts and persisted outputs."""

import json
import math
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from farewright.plans.modelling import (
    diagnostics,
    explanations,
    pricing,
)
from farewright.plans.modelling.fare_drops import fare_drop_forecast
from farewright.plans.modelling.presets import StudyConfig
from farewright.plans.modelling.sql import FARE_DROP_LABELS
from farewright.plans.preparation.rules import FEATURES
from farewright.plans.preparation.splits import split_counts, train_test_split
from farewright.plans.preparation.sql import ASSEMBLE_FEATURES, REJECTED_QUOTES
from farewright.sources.workspace import ScratchSpace
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    reference_r2,
    rows_of,
)
from tests.samples import quote, make_random_quotes, write_tables
from tests.yardsticks import HistoryBaseline, assert_proportion_close

parametrize_histories = pytest.mark.parametrize(
    "data_dir", ["learnable_dir", "medium_dir"], indirect=True
)


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(getattr(request, "param", "learnable_dir"))


@pytest.fixture
def history(data_dir):
    return HistoryBaseline(data_dir)


@pytest.fixture
def sizes(spark, data_dir):
    return dict(split_counts(spark, data_dir).collect())


@pytest.mark.parametrize(
    "changes",
    [
        {"features": ["total_fare"]},
        {"grid": {"depth": [3]}},
        {"train_share": 1},
        {"folds": 1},
    ],
)
def test_invalid_study_config_is_rejected(changes):
    with pytest.raises(ValueError):
        StudyConfig.of("forest", **changes)


def test_training_rmse_decreases_with_each_boosting_round(spark, data_dir, history):
    curve = diagnostics.boosting_round_curve(spark, data_dir).toPandas()
    assert (
        list(curve.round_no) == list(range(1, 31))
        and curve.fit_rmse.is_monotonic_decreasing
    )
    assert list(curve.index[curve.is_best]) == [curve.validation_rmse.idxmin()]
    assert curve.validation_r2.max() >= history.floor("boosted")
    assert np.ptp(curve.validation_rmse**2 / (1 - curve.validation_r2)) < 1e-6


@pytest.mark.parametrize(
    "data_dir", ["learnable_dir", "medium_dir", "large_dir"], indirect=True
)
def test_models_without_base_fare_score_lower_but_beat_baseline(
    spark, data_dir, history
):
    result = diagnostics.models_without_base_fare(spark, data_dir).toPandas()
    r2 = result.set_index(["model", "uses_base_fare"]).r2
    assert len(r2) == 4 and result.test_rows.nunique() == 1
    for family in ("forest", "boosted"):
        assert history.floor_without_base_fare() < r2[family, False] < r2[family, True]
        assert r2[family, True] >= history.floor(family)


def test_split_by_quote_leaks_itineraries_and_inflates_r2(
    spark, data_dir, history, sizes
):
    by_quote, by_itinerary = diagnostics.split_leakage(spark, data_dir).collect()
    split_pdf = train_test_split(spark, data_dir).toPandas()
    train, test = (
        split_pdf.leg_id[split_pdf.split == split] for split in ("train", "test")
    )
    assert (by_quote.train_rows, by_quote.test_rows) == (sizes["train"], sizes["test"])
    assert by_itinerary.train_rows + by_itinerary.test_rows == history.size
    assert (by_quote.seen_share, by_itinerary.seen_share) == (
        test.isin(train).mean(),
        0,
    )
    assert by_quote.r2 > by_itinerary.r2


def test_split_leakage_groups_by_leg_id_once_and_checkpoints_without_it(
    spark, tmp_path, stop_at
):
    quotes = [quote(leg_id=f"leg{i % 20}") for i in range(400)]
    data_dir = write_tables(tmp_path, fare_quotes=quotes)
    checkpoint_calls = stop_at(ScratchSpace, "checkpoint", 0)
    group_by_calls = stop_at(type(spark.range(1)), "groupBy", 0)
    result = diagnostics.split_leakage(spark, data_dir).collect()
    assert [(row.split_by, row.seen_share) for row in result] == [
        ("quote", 1),
        ("itinerary", 0),
    ]
    assert ["leg_id" in df.columns for _, df in checkpoint_calls] == [False]
    assert [str(key) for _, *keys in group_by_calls for key in keys].count(
        "leg_id"
    ) == 1


def test_zero_filled_labels_bias_predictions_downward(spark, tmp_path):
    quotes = [quote(total_fare=fare) for fare in (130.0, 130.0, None, math.nan)] * 250
    data_dir = write_tables(tmp_path, fare_quotes=quotes)
    zero_filled, priced_only = diagnostics.unpriced_label_impact(
        spark, data_dir
    ).collect()
    assert (
        zero_filled.test_rows == priced_only.test_rows == 500 - priced_only.train_rows
    )
    unpriced_fraction = 1 - priced_only.train_rows / zero_filled.train_rows
    assert (zero_filled.rmse, priced_only.rmse) == pytest.approx(
        (130 * unpriced_fraction, 0)
    )


@parametrize_histories
def test_backtest_covers_latest_three_months(spark, data_dir, history):
    result = diagnostics.monthly_backtest(spark, data_dir).toPandas()
    months = history.rows.search_date.dropna().map(lambda day: day.replace(day=1))
    assert list(result.test_month) == sorted(set(months))[-3:]
    assert list(result.train_rows) == [
        (months < month).sum() for month in result.test_month
    ]
    assert list(result.test_rows) == [
        (months == month).sum() for month in result.test_month
    ]
    for month in result.itertuples():
        if month.test_rows == 1:
            assert month.r2 == -math.inf
        else:
            assert month.r2 >= history.floor("forest")


def test_backtest_skips_first_month_and_does_not_leak_future_labels(spark, tmp_path):
    quotes = [
        *make_random_quotes(60, search_date=date(2023, 12, 31), total_fare=100.0),
        *make_random_quotes(40, search_date=date(2024, 2, 29), total_fare=900.0),
        *make_random_quotes(30, search_date=None, total_fare=5000.0),
    ]
    data_dir = write_tables(tmp_path, fare_quotes=quotes)
    (row,) = diagnostics.monthly_backtest(spark, data_dir).collect()
    assert tuple(row) == (date(2024, 2, 1), 60, 40, -math.inf, pytest.approx(800))


def test_learning_curve_extends_to_full_training_set(spark, data_dir, history, sizes):
    curve = (
        diagnostics.learning_curve(spark, data_dir)
        .toPandas()
        .set_index("train_percent")
    )
    assert (
        list(curve.index) == [10, 25, 50, 100] and curve.fit_rows[100] == sizes["train"]
    )
    assert set(curve.test_rows) == {sizes["test"]}
    assert curve.r2[[50, 100]].min() >= history.floor("forest")
    for percent, fit_rows in curve.fit_rows.items():
        assert_proportion_close(fit_rows, sizes["train"], percent / 100)


def test_backward_elimination_drops_one_feature_per_step_until_base_fare(
    spark, data_dir, history
):
    steps = diagnostics.backward_feature_elimination(spark, data_dir).collect()
    remaining = list(FEATURES)
    for step in steps:
        assert (step.feature_count, step.features) == (
            len(remaining),
            ",".join(remaining),
        )
        remaining = [name for name in remaining if name != step.dropped_feature]
    assert (len(steps), remaining, steps[-1].dropped_feature) == (
        10,
        ["base_fare"],
        None,
    )
    assert [step.r2 for step in steps if step.is_best] == [
        max(step.r2 for step in steps)
    ]
    assert steps[0].r2 >= history.floor("forest")


def test_base_fare_has_highest_permutation_importance(spark, data_dir):
    ranking = explanations.permutation_importance(spark, data_dir).toPandas()
    assert (
        sorted(ranking.feature) == sorted(FEATURES)
        and ranking.feature[0] == "base_fare"
    )
    assert np.allclose(
        ranking.rmse_increase, ranking.shuffled_rmse - ranking.baseline_rmse
    )
    assert ranking.rmse_increase.is_monotonic_decreasing
    assert ranking.shuffled_rmse[0] > 1.5 * ranking.baseline_rmse[0]


def test_base_fare_has_strongest_partial_dependence(spark, data_dir, history):
    curves = (
        explanations.partial_dependence(spark, data_dir).toPandas().groupby("feature")
    )
    assert (
        len(curves) == 4 and curves.mean_prediction.agg(np.ptp).idxmax() == "base_fare"
    )
    for feature, curve in curves:
        values = history.rows[feature]
        assert np.allclose(
            curve.feature_value, np.linspace(values.min(), values.max(), 11)
        )
    by_base_fare = curves.get_group("base_fare").mean_prediction
    assert by_base_fare.iloc[0] < by_base_fare.iloc[-1]


def test_baseline_and_feature_contributions_sum_to_prediction(spark, data_dir, history):
    explained = explanations.explain_predictions(spark, data_dir).toPandas()
    contributions = explained[[f"{feature}_contribution" for feature in FEATURES]]
    assert len(explained) == history.size
    assert np.allclose(
        explained.baseline + contributions.sum(axis=1), explained.prediction
    )
    assert np.allclose(explained.baseline, explained.total_fare.mean(), rtol=0.02)
    assert contributions.abs().mean().idxmax() == "base_fare_contribution"


def test_prediction_intervals_cover_90_percent_of_test_fares(spark, data_dir, history):
    intervals = pricing.fare_prediction_intervals(spark, data_dir).toPandas()
    calibration, test = (
        intervals[intervals.split == split] for split in ("calibration", "test")
    )
    errors = sorted((calibration.prediction - calibration.total_fare).abs())
    margin = errors[math.ceil(9 * (len(errors) + 1) / 10) - 1]
    assert len(intervals) == history.size
    assert (intervals.upper_fare == intervals.prediction + margin).all()
    assert (intervals.lower_fare == intervals.prediction - margin).all()
    covered = test.total_fare.between(test.lower_fare, test.upper_fare)
    assert covered.mean() == pytest.approx(0.9, abs=0.03)
    assert reference_r2(test.total_fare, test.prediction) >= history.floor("boosted")


def test_underpriced_quotes_are_scored_out_of_fold_by_itinerary(
    spark, data_dir, history
):
    quotes = pricing.underpriced_quotes(spark, data_dir).toPandas()
    assert len(quotes) == (history.rows.total_fare > 0).sum()
    assert quotes.groupby("leg_id").fold.nunique().max() == 1
    for itinerary_count in quotes.groupby("fold").leg_id.nunique():
        assert_proportion_close(itinerary_count, quotes.leg_id.nunique(), 1 / 3)
    assert (quotes.is_bargain == (quotes.total_fare < 0.7 * quotes.expected_fare)).all()
    assert (
        reference_r2(quotes.total_fare, quotes.expected_fare)
        > history.floor_without_base_fare()
    )


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_fare_drop_forecast_beats_single_feature_baselines(spark, large_dir):
    forecast = fare_drop_forecast(spark, large_dir).toPandas()
    test = forecast[(forecast.split == "test") & forecast.will_drop.notna()]
    labels = test.will_drop.astype(bool)
    baselines = [
        area_under_roc(labels, test[name]) for name in ("days_ahead", "seats_remaining")
    ]
    assert area_under_roc(labels, test.drop_probability) > max(
        *baselines, 1 - min(baselines)
    )
    assert test.drop_probability.mean() == pytest.approx(labels.mean(), abs=0.05)
    assert len(test) >= 10_000 and forecast.drop_probability.between(0, 1).all()


@pytest.mark.parametrize(
    "data_dir", ["medium_dir", "awkward_dir", "empty_dir"], indirect=True
)
def test_fare_drops_are_labelled_and_split_by_day(spark, data_dir):
    labelled_df = fare_drop_forecast(spark, data_dir).drop("drop_probability")
    assert_matches_sql(labelled_df, data_dir, FARE_DROP_LABELS)


def test_later_searches_do_not_affect_earlier_forecasts(spark, tmp_path):
    quotes = make_random_quotes(3000)
    cutoff = date(2024, 5, 1)
    changed = [
        row | {"total_fare": 1.0} if row["search_date"] > cutoff else row
        for row in quotes
    ]
    before_df, after_df = (
        fare_drop_forecast(spark, write_tables(tmp_path / name, fare_quotes=rows))
        .where(f"search_date <= '{cutoff}'")
        .drop("will_drop")
        for name, rows in (("before", quotes), ("after", changed))
    )
    assert before_df.where("drop_probability IS NULL").isEmpty()
    assert_same_rows(rows_of(after_df), rows_of(before_df))
