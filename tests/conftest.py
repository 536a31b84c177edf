from __future__ import annotations

import os
import threading
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Retry a failed task once, to mimic task retries on a cluster.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # A half-hour offset exposes any job that assumes the session time zone is UTC.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        message = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory) -> str:
    history = samples.make_learnable_history()
    return samples.write_tables(
        tmp_path_factory.mktemp("learnable"), fare_quotes=history
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    tables = dict.fromkeys(samples.SCHEMAS, ())
    return samples.write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Force joins and rankings to use their large-input code paths on small inputs."""
    settings("spark.farewright.broadcastLimitBytes", 0)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr("farewright.operators.dictionary.SMALL_DICTIONARY", 0)


@pytest.fixture
def move_to_another_cluster(settings):
    """Simulate a different cluster by changing how scans and shuffles are partitioned."""

    def change_partitioning() -> None:
        settings("spark.sql.shuffle.partitions", 3)
        settings("spark.sql.leafNodeDefaultParallelism", 1)
        settings("spark.sql.files.openCostInBytes", 1)
        settings("spark.sql.adaptive.coalescePartitions.enabled", "false")

    return change_partitioning


@pytest.fixture
def stop_at(monkeypatch):
    """Simulate a killed job by failing the n-th call to a function before it runs.

    The helper returns a list that records every call. Pass ``call=0`` to record without failing.
    """

    def inject_failure(owner: object, name: str, call: int) -> list[tuple]:
        original = getattr(owner, name)
        calls = []
        lock = threading.Lock()

        def wrapper(*args, **kwargs):
            with lock:
                calls.append(args)
                if len(calls) == call:
                    raise InterruptedError("stopped by the test")
            return original(*args, **kwargs)

        monkeypatch.setattr(owner, name, wrapper)
        return calls

    return inject_failure
