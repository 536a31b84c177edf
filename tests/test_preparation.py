import pandas as pd
import pytest
from pyspark.ml.linalg import VectorUDT

from farewright.plans.preparation.modelling_table import (
    assemble_features,
    prepare_flights,
    rejected_quotes,
)
from farewright.plans.preparation.rules import (
    build_destination_dictionary,
    model_input,
    prepare,
)
from farewright.plans.preparation.splits import train_test_split
from farewright.plans.preparation.sql import PREPARED_HISTORY, USABLE
from farewright.sources.tables import read_table
from farewright.sources.versions import require_published_folder, read_published
from tests.compare import assert_matches_sql, assert_same_rows, physical_plan, rows_of
from tests.yardsticks import assert_proportion_close


def test_prepared_and_rejected_counts_sum_to_input_count(spark, awkward_dir, tmp_path):
    prepared_df = prepare_flights(spark, awkward_dir, tmp_path)
    rejected_df = spark.read.parquet(
        f"{require_published_folder(spark, tmp_path)}/rejected"
    )
    quotes_df = read_table(spark, awkward_dir, "fare_quotes")
    assert prepared_df.count() + rejected_df.count() == quotes_df.count()


def test_quarantine_preserves_all_columns(spark, awkward_dir, tmp_path):
    rejected_quotes(spark, awkward_dir, tmp_path)
    quarantine_df = read_published(spark, tmp_path).drop("reason")
    assert_matches_sql(
        quarantine_df, awkward_dir, f"FROM fare_quotes WHERE NOT {USABLE}"
    )


def test_preparation_reports_missing_columns_before_writing(spark, small_dir, tmp_path):
    quotes_df = read_table(spark, small_dir, "fare_quotes").drop(
        "flight_date", "seats_remaining"
    )
    quotes_df.write.parquet(str(tmp_path / "fare_quotes.parquet"))
    with pytest.raises(ValueError, match="flight_date, seats_remaining"):
        prepare_flights(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("step", [prepare, model_input])
def test_preparation_uses_one_pruned_scan_without_shuffle_or_udfs(
    spark, small_dir, settings, step
):
    settings("spark.sql.maxMetadataStringLength", 10_000)
    quotes_df = read_table(spark, small_dir, "fare_quotes")
    plan = physical_plan(step(quotes_df, build_destination_dictionary(quotes_df)))
    assert plan.count("FileScan") == 1 and "StringStartsWith(travel_duration,P)" in plan
    assert not any(
        token in plan for token in ("segments_", "hashpartitioning", "Python")
    )


def test_feature_vector_metadata_marks_destination_as_categorical(
    spark, small_dir, tmp_path
):
    assemble_features(spark, small_dir, tmp_path)
    features_field = read_published(spark, tmp_path).schema["features"]
    ml_attrs = features_field.metadata["ml_attr"]
    assert (features_field.dataType, ml_attrs["num_attrs"]) == (VectorUDT(), 10)
    assert [(attr["idx"], attr["name"]) for attr in ml_attrs["attrs"]["nominal"]] == [
        (5, "destination_airport_id")
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_split_is_complete_balanced_and_deterministic(
    spark, request, tmp_path, settings, tables
):
    data_dir = request.getfixturevalue(tables)
    split_df = train_test_split(spark, data_dir, tmp_path)
    passthrough_columns = "leg_id, search_date, destination_airport, total_fare"
    expected_sql = f"SELECT {passthrough_columns} FROM {PREPARED_HISTORY}"
    assert_matches_sql(split_df.drop("split", "fold"), data_dir, expected_sql)
    assert "Exchange" not in physical_plan(split_df)

    pdf = split_df.toPandas()
    is_train = pdf.split == "train"
    months = pd.to_datetime(pdf.search_date).dt.to_period("M")
    for grouping in (lambda _: 0, pdf.destination_airport, months, pdf.leg_id == "hot"):
        for _, group in is_train.groupby(grouping):
            assert_proportion_close(group.sum(), len(group), 0.7)
    assert (pdf.fold.notna() == is_train).all()
    for fold in range(3):
        assert_proportion_close((pdf.fold == fold).sum(), is_train.sum(), 1 / 3)
    assert (
        dict(read_published(spark, tmp_path).collect())
        == pdf.split.value_counts().to_dict()
    )

    first_run_rows = rows_of(split_df)
    settings("spark.sql.files.maxPartitionBytes", 20_000)
    assert_same_rows(rows_of(train_test_split(spark, data_dir)), first_run_rows)
