"""Read a landing folder as a stream and run streaming jobs on it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

Trigger = Mapping[str, object]

# Process all available data in micro-batches, then stop. To keep running instead, pass a trigger
# such as {"processingTime": "1 minute"}.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

FILES_PER_BATCH = 1_000


class StreamJob(Protocol):
    """A resumable streaming job that stores its checkpoints and output in one folder."""

    def start(
        self, df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> Sequence[StreamingQuery]:
        """Start or resume the job's streaming queries."""

    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the files arriving in a folder as a streaming DataFrame with a fixed schema."""
    return spark.readStream.load(
        folder, file_format, schema, maxFilesPerTrigger=files_per_batch
    )


def process_available(job: StreamJob, df: DataFrame) -> DataFrame:
    """Run a job on all data that has arrived since its last run and return its result."""
    queries = job.start(df)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return job.result()
