"""Atomic, idempotent storage of Parquet parts for incremental jobs.

Each part is written to a unique path and committed by a marker file that references it. The
markers form a durable commit log, so output from failed attempts is never read. A folder supports
only one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fieldgauge.frames import create_local_dataframe
from fieldgauge.sources import filesystem

PARTS_PER_REWRITE = 50

_MARKER_SCHEMA = "name string, attempt string"


class PartFolder:
    """A folder of named parts that share a ``schema``, tracked in insertion order."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._attempts: dict[str, str] | None = None
        self._lock = threading.RLock()

    def names(self) -> list[str]:
        """List the names of the committed parts in storage, oldest first."""
        with self._lock:
            marker_folder = f"{self.folder}/finished"
            files = filesystem.list_names(self.spark, marker_folder)
            marker_count = sum(not file.startswith(".") for file in files)
            if not marker_count:
                self._attempts = {}
            elif marker_count != len(self._attempts or {}):
                self._attempts = dict(
                    self.spark.read.json(marker_folder, _MARKER_SCHEMA).collect()
                )
            return sorted(self._attempts, key=self._attempts.get)

    def add(self, name: str, df: DataFrame) -> bool:
        """Write a part unless its name is already committed; return whether it was written."""
        marker_path = (
            f"{self.folder}/finished/{hashlib.sha256(name.encode()).hexdigest()}"
        )
        if filesystem.exists(self.spark, marker_path):
            return False
        attempt_id = f"{len(self._known_attempts()):010d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self.folder}/parts/{attempt_id}")
        with self._lock:
            content = json.dumps({"name": name, "attempt": attempt_id})
            filesystem.create_file(self.spark, marker_path, content.encode())
            self._attempts[name] = attempt_id
        return True

    def read(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read the named parts, or all committed parts by default."""
        part_names = self.names() if names is None else names
        paths = [
            f"{self.folder}/parts/{self._known_attempts()[name]}" for name in part_names
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _known_attempts(self) -> dict[str, str]:
        """Return attempt ids by part name, loaded once and then updated by the single writer."""
        with self._lock:
            if self._attempts is None:
                self.names()
            return self._attempts


class IncrementalTable:
    """A merge-on-read table with one delta per delivery, so write cost scales with new data.

    ``combine`` merges parts into the current table. It receives their rows, with the part number
    in ``_part``, and the latest part number. Every ``parts_per_rewrite`` parts, the table is
    compacted into a full snapshot, which bounds the number of parts a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        combine: Callable[[DataFrame, int], DataFrame],
        parts_per_rewrite: int = PARTS_PER_REWRITE,
    ) -> None:
        self._parts = PartFolder(spark, folder, f"{schema}, _part bigint")
        self._combine = combine
        self._parts_per_rewrite = parts_per_rewrite

    def has(self, delivery_id: str) -> bool:
        """Return whether a delivery's changes have been committed."""
        return any(
            name.partition(" ")[2] == delivery_id for name in self._parts.names()
        )

    def add(self, delivery_id: str, changes_df: DataFrame) -> bool:
        """Write a delivery's changes unless already committed; return whether they were written."""
        if self.has(delivery_id):
            return False
        active_parts, latest_part = self._current()
        next_part = lit(latest_part + 1).cast("bigint")
        changes_df = changes_df.withColumn("_part", next_part)
        if (latest_part + 2) % self._parts_per_rewrite:
            return self._parts.add(f"changes {delivery_id}", changes_df)
        snapshot_df = self._combine(
            self._parts.read(active_parts).unionByName(changes_df), latest_part + 1
        )
        return self._parts.add(
            f"whole {delivery_id}", snapshot_df.withColumn("_part", next_part)
        )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the table, applying the optional ``key_filter`` before the parts are merged."""
        active_parts, latest_part = self._current()
        df = self._parts.read(active_parts)
        return self._combine(key_filter(df) if key_filter else df, latest_part)

    def _current(self) -> tuple[list[str], int]:
        names = self._parts.names()
        snapshot_indices = [
            i for i, name in enumerate(names) if name.startswith("whole ")
        ]
        return names[max(snapshot_indices, default=0) :], len(names) - 1
