"""Tests for Arrow batch size limits and the memory-releasing UDF decorator."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from fieldgauge.llm import memory


def test_long_text_batches_respect_byte_limit(spark):
    @memory.releasing_memory
    def measure_batch_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.repeat(batch.nbytes, len(batch)) for batch in batches)

    session = spark.newSession()
    memory.set_default_arrow_batch_limit(session)
    texts = session.range(100, 300, numPartitions=1).selectExpr(
        "repeat(string(id), 40000) AS text"
    )
    batch_sizes = [
        row[0]
        for row in texts.select(
            arrow_udf(measure_batch_bytes, "long")("text")
        ).collect()
    ]
    assert len(batch_sizes) == 200 and max(batch_sizes) < 1.1 * memory.MAX_BATCH_BYTES


def test_preserves_existing_session_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(memory.BATCH_BYTES_CONFIG_KEY, "1000")
    memory.set_default_arrow_batch_limit(session)
    assert session.conf.get(memory.BATCH_BYTES_CONFIG_KEY) == "1000"
