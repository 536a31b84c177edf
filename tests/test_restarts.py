"""Tests for batch job failure recovery, idempotent reruns and incremental loads."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from farewright.plans.ingestion import sql
from farewright.plans.ingestion.deliveries import DeliveredQuotes, load_quote_files
from farewright.plans.ingestion.history import FareHistory, merge_feed_into_history
from farewright.plans.preparation.destinations import extend_category_dictionary
from farewright.sources.tables import read_table
from farewright.sources.versions import Journal, require_published_folder
from tests.compare import assert_matches_sql, assert_same_rows, rows_of
from tests.samples import add_file, file_lines, message, quote, write_tables


def test_rerun_loads_only_new_lines(spark, tmp_path, stop_at):
    # The malformed lines are synthetic test data.
    lines = file_lines("a", ["legID,totalFare", "x,1", "", '"open,2', "y"])
    lines += file_lines("b", ['"', "z"])
    data_dir = write_tables(tmp_path, quote_lines=lines)
    out_dir = tmp_path / "loaded"
    stop_at(Journal, "record", 1)
    with pytest.raises(InterruptedError):
        load_quote_files(spark, data_dir, out_dir)
    assert DeliveredQuotes(spark, out_dir).quotes().isEmpty()
    for _ in range(2):
        assert load_quote_files(spark, data_dir, out_dir).count() == 1

    add_file(
        data_dir,
        "quote_lines",
        file_lines("a", ["w,3"], 6) + file_lines("c", ["legID", "v"]),
    )
    assert_matches_sql(
        load_quote_files(spark, data_dir, out_dir), data_dir, sql.LOAD_QUOTE_FILES
    )
    assert_same_rows(
        rows_of(DeliveredQuotes(spark, out_dir).quarantine()),
        [
            ("a", 4, '"open,2', "bad_quoting"),
            ("a", 5, "y", "wrong_field_count"),
            ("b", 2, "z", "bad_header"),
        ],
    )


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ("line_no NOT BETWEEN 5 AND 20", "true"),
        ("line_no % 3 <> 0 OR is_header", "line_no % 3 = 0 AND NOT is_header"),
        ("NOT is_header", "true"),
    ],
    ids=[
        "a gap, then everything",
        "gaps, then only their lines",
        "no headers, then everything",
    ],
)
def test_incremental_load_with_late_lines_matches_full_load(
    spark, medium_dir, tmp_path, first, second
):
    df = read_table(spark, medium_dir, "quote_lines")
    is_header = F.expr("line_no = min(line_no) OVER (PARTITION BY file_name)")
    full, incremental = (
        DeliveredQuotes(spark, tmp_path / name) for name in ("once", "parts")
    )
    full.load(df)
    for predicate in (first, second):
        incremental.load(
            df.withColumn("is_header", is_header).filter(predicate).drop("is_header")
        )
    assert_same_rows(rows_of(incremental.quotes()), rows_of(full.quotes()))
    assert_same_rows(rows_of(incremental.quarantine()), rows_of(full.quarantine()))


def test_interrupted_merge_resumes_from_uncommitted_batches(
    spark, awkward_dir, tmp_path, stop_at
):
    commit_calls = stop_at(Journal, "record", 3)
    with pytest.raises(InterruptedError):
        merge_feed_into_history(spark, awkward_dir, tmp_path)
    for _ in range(2):
        merged_df = merge_feed_into_history(spark, awkward_dir, tmp_path)
        assert_matches_sql(merged_df, awkward_dir, sql.MERGE_FEED_INTO_HISTORY)
    finished_batches = Journal(spark, tmp_path / "_journal").latest["finished"]
    assert len(finished_batches) > 3 and len(commit_calls) == len(finished_batches) + 1


def test_upsert_is_idempotent_and_independent_of_batch_boundaries_and_order(
    spark, awkward_dir, tmp_path
):
    history = FareHistory(spark, tmp_path)
    feed_df = read_table(spark, awkward_dir, "quote_feed")
    for bucket in (2, 0, 2, 1):
        history.upsert(feed_df.filter(F.pmod(F.hash("quote_id"), F.lit(3)) == bucket))
    history.start_from(read_table(spark, awkward_dir, "fare_quotes"))
    assert_matches_sql(history.fares(), awkward_dir, sql.MERGE_FEED_INTO_HISTORY)


def test_late_arriving_row_in_completed_period_is_merged(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, fare_quotes=[quote()], quote_feed=[message(1, hours=2)]
    )
    merge_feed_into_history(spark, data_dir, tmp_path / "history", timedelta(days=1))
    add_file(
        data_dir,
        "quote_feed",
        [message(2, hours=1), message(3, hours=1, leg_id="other")],
    )
    merged_df = merge_feed_into_history(
        spark, data_dir, tmp_path / "history", timedelta(days=1)
    )
    assert dict(rows_of(merged_df.select("leg_id", "quote_id"))) == {
        "leg": 1,
        "other": 3,
    }


def test_persisted_dictionary_is_append_only(spark, tmp_path):
    feed = [message(1, destination_airport="RARE")]
    data_dir = write_tables(tmp_path, fare_quotes=[quote()], quote_feed=feed)
    out_dir = tmp_path / "dictionary"

    def refresh_codes():
        dictionary_df = extend_category_dictionary(spark, data_dir, out_dir)
        return [
            code for code, *_ in dictionary_df.sort("destination_airport_id").collect()
        ]

    assert refresh_codes() == ["BBBB", "RARE"]
    version = require_published_folder(spark, out_dir)
    assert (
        refresh_codes() == ["BBBB", "RARE"]
        and require_published_folder(spark, out_dir) == version
    )
    new_messages = [
        message(quote_id, destination_airport="BUSY") for quote_id in range(2, 9)
    ]
    add_file(data_dir, "quote_feed", new_messages)
    assert refresh_codes() == ["BBBB", "RARE", "BUSY"]
