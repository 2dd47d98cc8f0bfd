"""Limit executor memory overhead from Arrow batches and Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 2**23


def set_default_arrow_batch_limit(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to :data:`MAX_BATCH_BYTES` unless a limit is already set.

    Multiple copies of a batch are held in memory during transfer to Python. The setting is not
    restored, because DataFrames are evaluated lazily, after the call that defines them returns.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(MAX_BATCH_BYTES))


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the operating system.

    Workers are reused, so in a long job each would otherwise retain its peak memory, even if idle.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def releasing_memory(
    work: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a partition function to call :func:`release_memory` after its last batch."""

    @wraps(work)
    def wrapper(batches: Iterator) -> Iterator:
        yield from work(batches)
        release_memory()

    return wrapper
