"""Ingest a stream of 'name age' lines into a typed Parquet dataset."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldgauge.operators.people import PEOPLE_LINE_FORMAT
from fieldgauge.streaming.feeds import AVAILABLE_NOW_TRIGGER, Trigger


@dataclass(frozen=True)
class PeopleLoader:
    """Appends valid records to ``<folder>/people`` and malformed lines to ``<folder>/quarantine``.

    Both are Spark file sinks, whose metadata logs guarantee exactly-once output across restarts.
    """

    spark: SparkSession
    folder: str

    def start(
        self, df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> list[StreamingQuery]:
        """Start or resume loading a stream with columns ``line_id``, ``file_name`` and ``line``."""
        outputs = {
            "people": PEOPLE_LINE_FORMAT.good_records(df).select(
                "line_id", "name", "age"
            ),
            "quarantine": PEOPLE_LINE_FORMAT.bad_lines(df).select(
                "line_id", "file_name", "line"
            ),
        }
        return [
            output_df.writeStream.trigger(**trigger).start(
                f"{self.folder}/{name}",
                "parquet",
                checkpointLocation=f"{self.folder}/progress/{name}",
            )
            for name, output_df in outputs.items()
        ]

    def result(self) -> DataFrame:
        """Return the loaded people records."""
        schema = "line_id bigint, name string, age int"
        return self.spark.read.load(f"{self.folder}/people", "parquet", schema)

    def quarantined(self) -> DataFrame:
        """Return the quarantined lines."""
        schema = "line_id bigint, file_name string, line string"
        return self.spark.read.load(f"{self.folder}/quarantine", "parquet", schema)
