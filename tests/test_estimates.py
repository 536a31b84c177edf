"""Compare the approximate results of sketch-based jobs with exact results."""

import pytest

from farewright.plans.evaluation.accuracy import (
    error_quantiles,
    rmse_confidence_intervals,
)
from farewright.plans.evaluation.sql import PAIRS, REGRESSION_METRICS
from farewright.plans.market.fares import distinct_itineraries, route_fare_quantiles
from farewright.plans.preparation.rules import WIDE_RANGE_FEATURES
from farewright.plans.preparation.sql import ASSEMBLE_FEATURES
from farewright.plans.quality.features import feature_bin_edges
from tests.compare import assert_matches_sql, rank_error, rows_of, run_sql, sql_frame
from tests.samples import quote, write_tables


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_bin_edges_are_within_rank_error_tolerance(spark, data_dir):
    features_df = sql_frame(data_dir, ASSEMBLE_FEATURES)
    edges = feature_bin_edges(spark, data_dir).collect()
    expected = [
        (name, edge)
        for name in WIDE_RANGE_FEATURES
        for edge in range(1, 25)
        if len(features_df)
    ]
    assert sorted((edge.feature, edge.edge_no) for edge in edges) == sorted(expected)
    for feature, edge_no, edge, usable_rows in edges:
        assert usable_rows == len(features_df)
        assert (
            rank_error(features_df[feature], edge, edge_no / 25)
            <= 0.001 * len(features_df) + 1
        )


def test_route_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT starting_airport, destination_airport, list(total_fare) FROM fare_quotes
           WHERE isfinite(total_fare) AND total_fare > 0
             AND starting_airport <> '' AND destination_airport <> '' GROUP BY 1, 2""",
    )
    fares_by_route = {
        (origin, destination): fares for origin, destination, fares in rows_of(exact)
    }
    for origin, destination, quote_count, *quantiles in route_fare_quantiles(
        spark, data_dir
    ).collect():
        fares = fares_by_route.pop((origin, destination))
        assert quote_count == len(fares) and quantiles == sorted(quantiles)
        for value, probability in zip(quantiles, (0.1, 0.5, 0.9), strict=True):
            assert rank_error(fares, value, probability) <= 0.005 * quote_count + 1
    assert not fares_by_route


def test_error_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    exact = run_sql(
        data_dir, f"SELECT model, list(abs(error)) FROM {PAIRS} GROUP BY model"
    )
    errors_by_model = dict(rows_of(exact))
    for model, pair_count, *quantiles in error_quantiles(spark, data_dir).collect():
        errors = errors_by_model.pop(model)
        assert pair_count == len(errors) and quantiles == sorted(quantiles)
        for value, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert rank_error(errors, value, probability) <= 0.001 * pair_count + 1
    assert not errors_by_model


def test_confidence_intervals_contain_exact_rmse(spark, data_dir):
    intervals_df = rmse_confidence_intervals(spark, data_dir)
    reference_sql = f"SELECT model, pairs, rmse FROM ({REGRESSION_METRICS})"
    assert_matches_sql(
        intervals_df.select("model", "pairs", "rmse"), data_dir, reference_sql
    )
    squared_error_stddevs = run_sql(
        data_dir, f"SELECT model, stddev_pop(error * error) FROM {PAIRS} GROUP BY 1"
    )
    for model, pair_count, rmse, lower, upper in intervals_df.collect():
        assert 0 <= lower <= upper
        if pair_count >= 1000:
            standard_error = dict(rows_of(squared_error_stddevs))[model] / (
                2 * rmse * pair_count**0.5
            )
            assert all(
                0.8 <= margin / standard_error <= 3.5
                for margin in (rmse - lower, upper - rmse)
            )


def test_distinct_itinerary_counts_are_within_tolerance(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT destination_airport, month, count(*), count(DISTINCT leg_id)
           FROM (SELECT *, unnest([strftime(search_date, '%Y-%m'), 'all']) AS month
                 FROM fare_quotes)
           WHERE search_date IS NOT NULL AND destination_airport <> '' GROUP BY 1, 2""",
    )
    actual = sorted(rows_of(distinct_itineraries(spark, data_dir)))
    for (*group, approx_count), (*expected, exact_count) in zip(
        actual, sorted(rows_of(exact)), strict=True
    ):
        assert (
            group == expected
            and approx_count >= 1
            and abs(approx_count - exact_count) <= 0.05 * exact_count + 2
        )


@pytest.mark.parametrize("itineraries", [1200, 2000, 50_000])
def test_distinct_itinerary_counts_ignore_duplicates_and_row_order(
    spark, tmp_path, itineraries
):
    quotes = [quote(leg_id=f"leg{i}") for i in range(itineraries)]
    unique_dir = write_tables(tmp_path / "once", files=1, fare_quotes=quotes)
    duplicated_dir = write_tables(
        tmp_path / "twice", files=7, fare_quotes=quotes[::-1] * 2
    )
    results = (
        distinct_itineraries(spark, input_dir).collect()
        for input_dir in (unique_dir, duplicated_dir)
    )
    approx_counts = {row.itineraries for result in results for row in result}
    assert list(approx_counts) == [pytest.approx(itineraries, rel=0.03)]
