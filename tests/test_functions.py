import csv
import math
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from farewright.functions import draws, metrics
from farewright.functions.dates import day_of_year, month_of, utc_day, utc_hour, year_of
from farewright.functions.durations import parse_duration_minutes
from farewright.functions.segments import (
    first_item,
    has_one_item,
    last_item,
    sum_segments,
)
from farewright.functions.values import is_finite, is_infinite, is_positive
from farewright.sources.tables import create_small_dataframe
from tests.compare import rows_of

few_large_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, values, data_type="string"):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [value for (value,) in rows_of(df.select(expression))]


def assert_maps(spark, expression, expected, data_type="string"):
    results = evaluate(spark, expression, expected, data_type)
    assert dict(zip(expected, results, strict=True)) == expected


def test_duration_parsing_uses_longest_valid_prefix(spark):
    expected_minutes = {
        **{"PT10H30M": 630, "PT45M": 45, "PT5H": 300, "P1D": 1440, "P1DT2H3M": 1563},
        **{
            "P1DT15M": 1455,
            "PT90M": 90,
            "PT1H30M45S": 90,
            "PT30M2H": 30,
            "PT1H2M3H4M": 62,
        },
        **{"PT999999H999999M": 60_999_939, "PT99999999999H1M": 5_999_999_999_941},
        **dict.fromkeys(
            ["P", "PT", "PT1.5H", "P2W", "P1M", "P1Y2DT3H", "Pxyz", "PT٣H"], 0
        ),
        **dict.fromkeys(["pt1h", "-PT1H", " PT1H", "", None]),
    }
    assert_maps(spark, parse_duration_minutes("x"), expected_minutes)


def test_strict_duration_parsing_rejects_trailing_characters(spark):
    expected = {"PT1H": 60, "PT1H30M45S": None, "P2W": None, "PT1H\n": None}
    assert_maps(spark, parse_duration_minutes("x", strict=True), expected)


@pytest.mark.parametrize("text", ["1 hour", None])
def test_invalid_duration_raises_when_fail_is_enabled(spark, text):
    with pytest.raises(PySparkException, match="is not a duration"):
        create_small_dataframe(spark, [(text,)], "x string").select(
            parse_duration_minutes("x", fail=True)
        ).collect()


@few_large_examples
@given(
    st.lists(
        st.tuples(*[st.none() | st.integers(0, 10**7)] * 3), min_size=50, max_size=50
    )
)
def test_duration_format_and_parse_round_trip(spark, parts):
    def format_component(amount, unit):
        return "" if amount is None else f"{amount}{unit}"

    durations = [
        f"P{format_component(d, 'D')}T{format_component(h, 'H')}{format_component(m, 'M')}"
        for d, h, m in parts
    ]
    expected = [1440 * (d or 0) + 60 * (h or 0) + (m or 0) for d, h, m in parts]
    assert (
        evaluate(spark, parse_duration_minutes("x", strict=True), durations) == expected
    )


def test_calendar_features_accept_strings_and_return_null_for_invalid_dates(spark):
    expected_days = {
        "2023-03-01": 60,
        "2024-03-01": 61,
        "2024-12-31": 366,
        "2023-02-29": None,
        None: None,
    }
    assert_maps(spark, day_of_year("x"), expected_days)
    assert_maps(spark, month_of("x"), {"2024-12-31": 12, "soon": None})
    assert_maps(spark, year_of("x"), {"2024-12-31": 2024, "soon": None})


def test_utc_buckets_ignore_session_time_zone_and_work_before_1970(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 45, tzinfo=timezone.utc) for year in (1969, 2024)
    ]
    assert evaluate(spark, utc_day("x"), timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    expected_hours = [ts.replace(minute=0) for ts in timestamps]
    assert evaluate(spark, utc_hour("x"), timestamps, "timestamp") == expected_hours


def test_numeric_predicates_never_return_null(spark):
    values = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 2.0]
    assert evaluate(spark, is_finite("x"), values, "double") == [0, 0, 0, 0, 1, 1, 1]
    assert evaluate(spark, is_positive("x"), values, "double") == [0, 0, 0, 0, 0, 0, 1]
    assert evaluate(spark, is_infinite("x"), values, "double") == [0, 0, 1, 1, 0, 0, 0]


@few_large_examples
@given(st.lists(st.text("12|x", max_size=9), min_size=80, max_size=80))
def test_segment_list_parsing_matches_str_split(spark, texts):
    def compute_expected(items):
        total = sum(map(int, items)) if all(item.isdigit() for item in items) else None
        return (len(items) == 1, items[0], items[-1], total)

    df = create_small_dataframe(spark, [(text,) for text in texts], "x string")
    parsed_df = df.select(
        has_one_item("x"), first_item("x"), last_item("x"), sum_segments("x")
    )
    assert rows_of(parsed_df) == [compute_expected(text.split("||")) for text in texts]


def scores(spark, pairs):
    df = create_small_dataframe(spark, pairs, "label double, prediction double")
    metric_exprs = (
        metric(*df.columns) for metric in (metrics.r2, metrics.rmse, metrics.mae)
    )
    return df, df.agg(*metric_exprs).first()


def test_metrics_match_regression_evaluator(spark):
    df, actual = scores(spark, [(100, 110), (200, 190), (300, 330), (400, 370)])
    expected = [
        RegressionEvaluator(metricName=m).evaluate(df) for m in ("r2", "rmse", "mae")
    ]
    assert list(actual) == pytest.approx(expected)
    assert list(actual) == pytest.approx([0.96, math.sqrt(500), 20])


def test_r2_handles_constant_label_and_empty_input(spark):
    assert math.isnan(scores(spark, [(0.1, 0.1)] * 77)[1][0])
    assert scores(spark, [(0.1, 0.2)] * 77)[1][0] == -math.inf
    assert tuple(scores(spark, [])[1]) == (None, None, None)


def test_random_samples_are_uncorrelated_and_match_uniform_and_poisson_moments(spark):
    samples_df = spark.range(100_000).select(
        draws.uniform("one", "id").alias("a"),
        draws.uniform("two", "id").alias("b"),
        draws.poisson_count(draws.uniform("three", "id")).alias("n"),
    )
    moments_df = samples_df.agg(
        F.avg("a"), F.var_pop("a"), F.corr("a", "b"), F.avg("n"), F.var_pop("n")
    )
    assert list(moments_df.first()) == pytest.approx([0.5, 1 / 12, 0, 1, 1], abs=0.02)
