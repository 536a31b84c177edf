"""Run independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

PARALLEL_FITS_CONF_KEY = "spark.farewright.parallelFits"
MAX_PARALLEL_FITS = 8

# Each running fit caches its own binned copy of its training data; this is the budget per core.
CACHED_ROWS_PER_CORE = 1_000_000
MAX_CAPACITY_FRACTION = 0.75


class JobPool(ThreadPoolExecutor):
    """A thread pool whose Spark jobs inherit the caller's job group, tags and scheduler pool.

    If the ``with`` block raises an exception, jobs that have not started are cancelled.
    """

    def __init__(self, spark: SparkSession, workers: int) -> None:
        super().__init__(max_workers=workers, thread_name_prefix="farewright")
        self.workers = workers
        self._spark = spark

    def submit(self, job: Callable[..., Any], /, *args: Any, **kwargs: Any) -> Future:
        return super().submit(
            inheritable_thread_target(self._spark)(job), *args, **kwargs
        )

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        self.shutdown(cancel_futures=exc_type is not None)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run a few jobs concurrently and return their results in input order."""
    with JobPool(spark, len(jobs)) as pool:
        return list(pool.map(lambda job: job(), jobs))


def create_fit_pool(spark: SparkSession, rows_per_fit: int) -> JobPool:
    """Create a thread pool sized for model fits of about ``rows_per_fit`` rows each.

    Training a tree is a sequence of short jobs, so small fits leave most cores idle and are run
    concurrently. A large fit saturates the cluster's cores and memory, so it runs alone.
    """
    max_fits = _max_cached_rows(spark) // max(rows_per_fit, 1)
    override = spark.conf.get(PARALLEL_FITS_CONF_KEY, None)
    return JobPool(
        spark, int(override) if override else max(1, min(max_fits, MAX_PARALLEL_FITS))
    )


def run_fits(
    spark: SparkSession, fits: Iterable[tuple[int, Callable[[], Any]]]
) -> Iterator[Any]:
    """Run fits of varying size, given as ``(num_rows, fit)`` pairs, and yield their results.

    A fit starts once there is enough free cache capacity for its rows. Each reservation is capped
    at a fraction of the capacity, so small fits can run alongside even the largest one. ``fits``
    is consumed lazily.
    """
    capacity = _max_cached_rows(spark)
    reservations: dict[Future, float] = {}
    with create_fit_pool(spark, 0) as pool:
        for num_rows, fit in fits:
            required = min(num_rows, capacity * MAX_CAPACITY_FRACTION)
            while (
                len(reservations) >= pool.workers
                or sum(reservations.values()) + required > capacity
            ):
                for finished in wait(reservations, return_when=FIRST_COMPLETED).done:
                    del reservations[finished]
                    yield finished.result()
            reservations[pool.submit(fit)] = required
        yield from (future.result() for future in reservations)


def _max_cached_rows(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * CACHED_ROWS_PER_CORE
