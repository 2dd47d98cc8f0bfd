"""A stored table that a stream upserts into after every micro-batch."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from fieldgauge.functions.names import quote, exclude_names
from fieldgauge.session import temporary_settings
from fieldgauge.sources.parts import PARTS_PER_REWRITE, IncrementalTable
from fieldgauge.streaming.feeds import AVAILABLE_NOW_TRIGGER, Trigger

# Use the RocksDB state store with changelog checkpointing unless the session overrides it. State
# has one row per key, and high-cardinality keys such as words or ids outgrow the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class RunningTable(ABC):
    """Base class for streaming jobs whose result has one row per key.

    Each batch writes only its changed rows, and reads return the latest row per key. Every
    ``batches_per_rewrite`` batches, the table is compacted into a full snapshot, which bounds the
    merge cost on read. Writes are idempotent, so a batch replayed after a failure is stored once.
    """

    batches_per_rewrite = PARTS_PER_REWRITE

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], schema: str
    ) -> None:
        self.keys = list(keys)
        self._progress = f"{folder}/progress"
        self._table = IncrementalTable(
            spark, f"{folder}/table", schema, self._newest, self.batches_per_rewrite
        )

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the job's transformations to the input stream."""

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for the keys in an output micro-batch."""
        return batch_df

    def start(
        self, df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> list[StreamingQuery]:
        """Start the job, or resume it from its checkpoint."""
        writer = (
            self.transform(df)
            .writeStream.foreachBatch(self.store_batch)
            .trigger(**trigger)
        )
        spark = df.sparkSession
        settings = {
            key: spark.conf.get(key, value) for key, value in STATE_SETTINGS.items()
        }
        with temporary_settings(spark, settings):
            return [
                writer.start(outputMode="update", checkpointLocation=self._progress)
            ]

    def result(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self.stored_rows()

    def stored_rows(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key; ``only`` has one struct column of keys to filter by."""
        if only is None:
            return self._table.read()
        join_condition = struct(*map(quote, self.keys)) == col("_wanted")
        return self._table.read(
            lambda df: df.join(only.toDF("_wanted"), join_condition, "semi")
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write an output micro-batch unless it is already committed."""
        if not self._table.add(f"batch {batch_id}", self.changed_rows(batch_df)):
            # Force evaluation: the state store only advances if the whole batch is computed.
            batch_df.write.format("noop").mode("append").save()

    def _newest(self, history_df: DataFrame, _: int) -> DataFrame:
        keys = list(map(quote, self.keys))
        values = struct(
            *map(quote, exclude_names(history_df.columns, [*self.keys, "_part"]))
        )
        latest_df = history_df.groupBy(*keys).agg(max_by(values, "_part").alias("_row"))
        return latest_df.select(*keys, "_row.*")
