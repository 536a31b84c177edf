"""Tests for streaming jobs with multiple micro-batches, out-of-order data and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from farewright.plans.modelling.presets import FOREST
from farewright.plans.preparation.sql import DISTINCT_FEED, USABLE
from farewright.plans.serving.batch import score_feed, train_model
from farewright.sources.stored_table import StoredTable, read_appended
from farewright.sources.versions import Journal
from farewright.streaming import sql
from farewright.streaming.current_fares import stream_current_fares
from farewright.streaming.feed_health import stream_feed_health
from farewright.streaming.model_metrics import stream_model_metrics
from farewright.streaming.quotes import stream_prepare_quotes, stream_score_quotes
from farewright.streaming.runner import ID_RUN_BITS, TriggerConfig
from tests.compare import assert_matches_sql, assert_same_rows, rows_of
from tests.samples import (
    add_file,
    estimate,
    message,
    quote,
    make_random_quotes,
    write_tables,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.mark.parametrize(
    ("job", "expected", "failing_commit"),
    [
        (stream_prepare_quotes, sql.PREPARED_FEED_QUOTES, 4),
        (stream_current_fares, sql.CURRENT_FARES, 2),
        (stream_feed_health, sql.HOURLY_FEED_HEALTH, 3),
        (stream_feed_health, sql.HOURLY_FEED_HEALTH, 4),
        (stream_model_metrics, sql.DAILY_MODEL_METRICS, 4),
        (stream_model_metrics, sql.DAILY_MODEL_METRICS, 6),
    ],
    ids=lambda value: getattr(
        value, "__name__", "sql" if isinstance(value, str) else None
    ),
)
def test_stream_recovers_from_failure_in_second_micro_batch(
    spark, awkward_dir, tmp_path, stop_at, job, expected, failing_commit
):
    stop_at(Journal, "record", failing_commit)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job(spark, awkward_dir, tmp_path, ONE_FILE_PER_BATCH)
    for _ in range(2):
        assert_matches_sql(
            job(spark, awkward_dir, tmp_path, ONE_FILE_PER_BATCH), awkward_dir, expected
        )


def test_invalid_quotes_are_quarantined_exactly_once(spark, awkward_dir, tmp_path):
    stream_prepare_quotes(spark, awkward_dir, tmp_path, ONE_FILE_PER_BATCH)
    rejected_df = read_appended(spark, tmp_path / "rejected").drop("reason")
    assert_matches_sql(
        rejected_df, awkward_dir, f"FROM {DISTINCT_FEED} WHERE NOT {USABLE}"
    )


def test_restarted_stream_scores_exactly_once_and_matches_batch_scoring(
    spark, awkward_dir, tmp_path, stop_at
):
    stop_at(Journal, "record", 5)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        stream_score_quotes(spark, awkward_dir, tmp_path, ONE_FILE_PER_BATCH)
    stream_df = stream_score_quotes(
        spark, awkward_dir, tmp_path, ONE_FILE_PER_BATCH
    ).drop("leg_id")
    batch_df = score_feed(spark, awkward_dir, tmp_path / "model", tmp_path / "batch")
    scored_df = batch_df.filter("status = 'scored'")
    unscored_df = batch_df.filter("status <> 'scored'")
    assert_same_rows(rows_of(stream_df), rows_of(scored_df.select(*stream_df.columns)))
    quarantine_df = read_appended(spark, tmp_path / "set_aside").select(
        "quote_id", "status"
    )
    assert_same_rows(
        rows_of(quarantine_df), rows_of(unscored_df.select(*quarantine_df.columns))
    )


def test_stream_keeps_pinned_model_when_newer_version_is_published(spark, tmp_path):
    history = make_random_quotes(50, total_fare=100.0)
    data_dir = write_tables(tmp_path, fare_quotes=history, quote_feed=[message(1)])
    stream_score_quotes(spark, data_dir, tmp_path / "out")
    add_file(data_dir, "fare_quotes", make_random_quotes(500, total_fare=900.0))
    add_file(data_dir, "quote_feed", [message(2)])
    train_model(spark, data_dir, tmp_path / "out" / "model", FOREST)
    scored_df = stream_score_quotes(spark, data_dir, tmp_path / "out")
    assert_same_rows(
        rows_of(scored_df.select("quote_id", "prediction")), [(1, 100.0), (2, 100.0)]
    )


def test_stream_keeps_pinned_dictionary_when_history_changes(spark, tmp_path):
    data_dir = write_tables(tmp_path, fare_quotes=[quote()], quote_feed=[message(1)])
    stream_prepare_quotes(spark, data_dir, tmp_path / "out")
    add_file(data_dir, "fare_quotes", [quote(destination_airport="BUSY")] * 5)
    next_batch = [message(1), message(2), message(3, destination_airport="BUSY")]
    add_file(data_dir, "quote_feed", next_batch)
    prepared_df = stream_prepare_quotes(spark, data_dir, tmp_path / "out")
    destination_ids_df = prepared_df.select("quote_id", "destination_airport_id")
    assert_same_rows(rows_of(destination_ids_df), [(1, 0.0), (2, 0.0), (3, None)])


def test_quotes_and_estimates_join_when_either_arrives_a_year_late(spark, tmp_path):
    early_quote = message(1, total_fare=1e9 + 1)
    early_estimate = estimate(20, 2, 1e9 + 2)
    data_dir = write_tables(
        tmp_path, quote_feed=[early_quote], served_estimates=[early_estimate]
    )
    assert stream_model_metrics(spark, data_dir, tmp_path / "out").isEmpty()
    add_file(
        data_dir,
        "quote_feed",
        [early_quote, message(2, hours=9000, total_fare=1e9 + 3)],
    )
    assert stream_model_metrics(spark, data_dir, tmp_path / "out").first().pairs == 1
    add_file(data_dir, "served_estimates", [early_estimate, estimate(10, 1, 1e9 + 1)])
    metrics_df = stream_model_metrics(spark, data_dir, tmp_path / "out")
    assert_same_rows(
        rows_of(metrics_df.select("pairs", "r2", "rmse")), [(2, 0.5, 0.5**0.5)]
    )


def test_late_arriving_id_reads_only_matching_partition(spark, tmp_path, stop_at):
    ids = [partition << ID_RUN_BITS for partition in range(6)]
    estimates = [estimate(quote_id, quote_id, 100.0) for quote_id in ids]
    data_dir = write_tables(
        tmp_path, quote_feed=list(map(message, ids)), served_estimates=estimates
    )
    stream_model_metrics(spark, data_dir, tmp_path / "out")
    add_file(
        data_dir,
        "served_estimates",
        [estimate(1, ids[0], 90.0), estimate(2, ids[-1], 90.0)],
    )
    read_calls = stop_at(StoredTable, "read", 0)
    assert stream_model_metrics(spark, data_dir, tmp_path / "out").first().pairs == 8
    assert {name for _, *args in read_calls for names in args for name in names} == {
        "0",
        "5",
    }
    assert [len(call) for call in read_calls].count(1) == 1
