"""Parallelism helpers that improve cluster utilization for small jobs, such as one per table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def map_as_completed(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[tuple[Item, Result]]:
    """Apply ``func`` to the items concurrently and yield ``(item, result)`` in completion order."""
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        future_to_item = {
            pool.submit(inheritable_thread_target(spark)(func), item): item
            for item in items
        }
        for future in as_completed(future_to_item):
            yield future_to_item.pop(future), future.result()
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in input order."""
    results = dict(
        map_as_completed(spark, lambda index: steps[index](), range(len(steps)))
    )
    return [results[index] for index in range(len(steps))]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Passing this explicitly to ``repartition`` prevents adaptive query execution from coalescing
    partitions that are small in bytes but expensive to process.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
