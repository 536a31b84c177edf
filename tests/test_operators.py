import math
import random
import threading
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import MinMaxScaler, StringIndexer
from pyspark.sql import functions as F

from farewright.operators.bootstrap import bootstrap_rmse
from farewright.operators.cleaning import require_columns, zero_fill
from farewright.operators.concurrency import create_fit_pool, run_fits, run_concurrently
from farewright.operators.correlation import compute_correlations
from farewright.operators.dictionary import Category
from farewright.operators.inspection import with_permuted_columns
from farewright.operators.joins import (
    BROADCAST_LIMIT_CONF_KEY,
    fits_broadcast,
    lookup_join,
)
from farewright.operators.ordering import (
    top_n_per_group,
    with_row_number,
    with_running_totals,
)
from farewright.operators.quantiles import compare_distributions, order_statistics
from farewright.operators.vectors import (
    build_assembler,
    compute_bounds,
    min_max_scale,
    vector_to_columns,
)
from farewright.sources.tables import read_table, create_small_dataframe
from tests.compare import assert_same_rows, physical_plan, rows_of


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_zero_fill_only_fills_numeric_columns(spark):
    schema = "i int, d double, e double, b boolean, s string"
    df = create_small_dataframe(spark, [(None, math.nan, math.inf, None, None)], schema)
    assert rows_of(zero_fill(df)) == [(0, 0.0, math.inf, None, None)]
    assert rows_of(zero_fill(df, exclude=["i"]).select("i", "d")) == [(None, 0.0)]


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(ValueError, match="missing: a, b"):
        require_columns(spark.range(1), ["a", "id", "b"])


def test_fits_broadcast_uses_byte_size_not_row_count(spark, settings):
    settings(BROADCAST_LIMIT_CONF_KEY, 10_000)
    long_text = F.repeat(F.lit("x"), 6_000)
    assert fits_broadcast(spark.range(100))
    assert not fits_broadcast(spark.range(2).select(long_text.alias("text")))
    assert not fits_broadcast(spark.range(2).select(F.array(long_text).alias("texts")))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("exact_copies", [False, True])
def test_large_lookup_join_matches_plain_join_and_avoids_skew(spark, how, exact_copies):
    is_hot_key = F.col("id") % 2 == 0
    facts_df = spark.range(0, 20_000, 1, 64).select(
        F.when(is_hot_key, 8).when(F.col("id") % 11 > 0, F.col("id")).alias("key"),
        F.when(is_hot_key & F.lit(exact_copies), 0)
        .otherwise(F.col("id"))
        .alias("fact"),
    )
    lookup_df = spark.range(15_000).select(
        F.col("id").cast("int").alias("key"), -F.col("id")
    )
    joined_df = lookup_join(
        facts_df, lookup_df.union(lookup_df), ["key"], how, has_copies=True
    )
    assert_same_rows(rows_of(joined_df), rows_of(facts_df.join(lookup_df, "key", how)))
    assert largest_partition_fraction(joined_df) < 0.3


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_are_exact_and_split_skewed_group_across_partitions(spark):
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["a", "b", None]
    data = [(rng.choice(groups), i, rng.randint(-5, 9)) for i in range(5000)]
    group_totals, expected = Counter(), []
    for group, i, amount in data:
        group_totals[group] += amount
        expected.append((group, i, amount, group_totals[group]))

    df = create_small_dataframe(spark, data, "group string, at int, amount long")
    totals_df = with_running_totals(df, ["group"], ["at"], ["amount"])
    assert_same_rows(
        rows_of(totals_df), [(*row, group_totals[row[0]]) for row in expected]
    )
    tasks = totals_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert tasks[tasks.group == "hot"].task.nunique() > 2


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_contiguous_across_partitions(spark):
    numbered_df = with_row_number(spark.range(1000), [], [F.desc("id")], "place")
    assert_same_rows(rows_of(numbered_df), [(id_, 1000 - id_) for id_ in range(1000)])


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("group", F.col("id") % 2)
    top_df = top_n_per_group(df, ["group"], [F.desc("id")], 2, "place")
    assert_same_rows(
        rows_of(top_df), [(999, 1, 1), (997, 1, 2), (998, 0, 1), (996, 0, 2)]
    )
    assert "row_number(), 2, Partial" in physical_plan(top_df)


@pytest.mark.usefixtures("as_if_large")
def test_order_statistics_match_sorted_values_across_distributions(spark):
    rng = random.Random(2)
    groups = {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-30, 30) for _ in range(500)],
        "narrow": [100 + rng.random() * 1e-9 for _ in range(2000)],
        "tied": [float(rng.randrange(3)) for _ in range(301)],
        "zeros": [-0.0, 0.0, -1.0, 1.0],
        "single": [7.0],
    }
    values = [(name, x) for name, xs in groups.items() for x in xs]
    df = create_small_dataframe(spark, values, "name string, x double")
    stats_df = order_statistics(
        df,
        ["name"],
        "x",
        least=lambda size: F.lit(1),
        third=lambda size: F.ceil(size / 3),
        most=lambda size: size,
    )
    assert set(rows_of(stats_df.drop("mean"))) == {
        (name, len(xs), min(xs), sorted(xs)[math.ceil(len(xs) / 3) - 1], max(xs))
        for name, xs in groups.items()
    }


def test_compare_distributions_on_equal_shifted_and_disjoint_columns(spark):
    left_df = spark.range(100).selectExpr("id AS same", "id AS shifted", "id AS apart")
    right_df = spark.range(200).selectExpr(
        "id % 100 AS same", "id % 100 + 25 AS shifted", "id + 500 AS apart"
    )
    assert_same_rows(
        rows_of(compare_distributions(left_df, right_df, left_df.columns)),
        [
            ("same", 49.5, 49.5, 0.0),
            ("shifted", 49.5, 74.5, 0.25),
            ("apart", 49.5, 599.5, 1.0),
        ],
    )


def test_correlations_handle_large_offset_and_constant_column(spark):
    noise = np.random.default_rng(3).normal(size=(2, 500))
    a, b = 1e9 + noise[0], noise[0] + noise[1]
    df = create_small_dataframe(
        spark, [(x, y, 0.1) for x, y in zip(a, b)], "a double, b double, c double"
    )
    count, actual = compute_correlations(df, df.columns)
    expected = pytest.approx(np.corrcoef(a, b)[0, 1])
    assert (count, actual) == (
        500,
        {("a", "b"): expected, ("a", "c"): None, ("b", "c"): None},
    )


CODE = Category("code", "number")


def make_codes_df(spark, **counts):
    rows = [(code,) for code, count in counts.items() for _ in range(count)]
    return create_small_dataframe(spark, [*rows, (None,)], "code string")


@pytest.mark.parametrize("large", [False, True])
def test_dictionary_encoding_matches_string_indexer(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    df = make_codes_df(spark, D=3, C=2, B=2, A=1, b=2)
    labels = StringIndexer(inputCol="code", outputCol="number").fit(df).labels
    encoded_df = CODE.encode(df, CODE.build_dictionary(df))
    assert dict(rows_of(encoded_df)) == {None: None} | {
        code: i for i, code in enumerate(labels)
    }


def test_extend_dictionary_preserves_existing_ids(spark):
    existing_df = CODE.build_dictionary(make_codes_df(spark, A=2, B=1))
    new_counts_df = CODE.count(make_codes_df(spark, B=9, Z=2, Y=1, X=1))
    extended_df = CODE.extend_dictionary(existing_df, new_counts_df)
    assert [row.code for row in extended_df.orderBy("number").collect()] == list(
        "ABZXY"
    )
    assert CODE.extend_dictionary(extended_df, new_counts_df) is extended_df


def test_build_dictionary_assigns_ids_per_group(spark):
    df = create_small_dataframe(
        spark, ["1A", "1B", "1B", "2A", "2C"], "group string, code string"
    )
    dictionary_df = Category("code", "number", group_by=("group",)).build_dictionary(df)
    assert_same_rows(
        rows_of(dictionary_df),
        [
            ("1", "B", 0.0, 2),
            ("1", "A", 1.0, 1),
            ("2", "A", 0.0, 1),
            ("2", "C", 1.0, 1),
        ],
    )


def test_min_max_scale_matches_mllib_scaler(spark):
    train_df = create_small_dataframe(spark, [(1, 7), (5, 7)], "a double, b double")
    test_df = create_small_dataframe(
        spark, [(-1, 7), (2, 9), (9, 0)], "a double, b double"
    )
    assembler = build_assembler(["a", "b"])
    scaler = MinMaxScaler(inputCol="features", outputCol="scaled").fit(
        assembler.transform(train_df)
    )
    expected_df = scaler.transform(assembler.transform(test_df)).select(
        *vector_to_columns("ab", "scaled")
    )
    scaled_df = min_max_scale(test_df, compute_bounds(train_df, ["a", "b"]))
    assert_same_rows(rows_of(scaled_df), rows_of(expected_df))


def test_permuted_column_preserves_values_and_is_uncorrelated_with_original(spark):
    permuted_df = with_permuted_columns(spark.range(20_000), ["id"], "id").select(
        "id", "shuffled.id"
    )
    original, permuted = np.array(rows_of(permuted_df)).T
    assert sorted(permuted) == list(range(20_000))
    assert abs(np.corrcoef(original, permuted)[0, 1]) < 0.03


def test_bootstrap_interval_width_matches_normal_approximation(spark):
    rng = np.random.default_rng(4)
    errors = {"few": rng.normal(size=1000), "many": rng.laplace(size=60_000)}
    errors |= {"equal": np.array([0.1, -0.1] * 50), "single": np.array([3.0])}
    values = [(name, error) for name, group in errors.items() for error in group]
    indexed_rows = [(i, *value) for i, value in enumerate(values)]
    df = create_small_dataframe(
        spark, indexed_rows, "id long, name string, error double"
    )
    intervals_df = bootstrap_rmse(df, ["name"], F.col("error"), "id")
    intervals_by_name = {row.name: row for row in intervals_df.collect()}
    for name, group in errors.items():
        row, rmse = intervals_by_name[name], math.sqrt(np.mean(group**2))
        standard_error = np.std(group**2) / (2 * rmse * math.sqrt(len(group)))
        assert (row.rows, row.rmse) == (len(group), pytest.approx(rmse))
        margin = pytest.approx(1.96 * standard_error, rel=0.3, abs=1e-15)
        assert row.rmse - row.rmse_low == margin and row.rmse_high - row.rmse == margin


def test_concurrent_jobs_inherit_local_properties_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("farewright.test", "inherited")
    results = run_concurrently(
        spark, lambda: sc.getLocalProperty("farewright.test"), lambda: 2
    )
    sc.setLocalProperty("farewright.test", None)
    assert results == ["inherited", 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_fit_pool_runs_small_fits_concurrently_and_large_fits_serially(spark):
    barrier = threading.Barrier(2, timeout=30)
    with create_fit_pool(spark, rows_per_fit=1000) as pool:
        assert sorted(pool.map(lambda _: barrier.wait(), range(2))) == [0, 1]
    with create_fit_pool(spark, rows_per_fit=10**12) as pool:
        assert len(set(pool.map(lambda _: threading.get_ident(), range(20)))) == 1


def test_small_fits_run_alongside_large_fit_but_large_fits_run_serially(spark):
    barrier = threading.Barrier(3, timeout=30)
    lock = threading.Lock()
    sizes = (10**12, 1000, 1000)
    assert sorted(
        run_fits(spark, ((row_count, barrier.wait) for row_count in sizes))
    ) == [0, 1, 2]

    def check_no_overlap():
        was_unlocked = not lock.locked()
        with lock:
            time.sleep(0.05)
        return was_unlocked

    assert list(run_fits(spark, [(10**12, check_no_overlap)] * 4)) == [True] * 4


def test_fits_broadcast_skips_scan_when_input_far_exceeds_limit(
    spark, small_dir, settings
):
    settings(BROADCAST_LIMIT_CONF_KEY, 1)
    fail_on_read_df = read_table(spark, small_dir, "fare_quotes").where(
        "int(leg_id) > 0"
    )
    assert not fits_broadcast(fail_on_read_df)
