"""Helpers for managed tables in the session's in-memory or Hive catalog."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.catalog import Column as CatalogColumn
from pyspark.sql.types import StructType

from fieldgauge.functions.names import quote
from fieldgauge.sources import filesystem

_HIVE_FORMATS = {"ParquetHiveSerDe": "parquet", "OrcSerde": "orc"}


@dataclass(frozen=True)
class Storage:
    """A table's file format, location and read options."""

    file_format: str
    location: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_columnar(self) -> bool:
        """Whether the format is columnar, so that scans read only the requested columns."""
        return self.file_format in ("parquet", "orc")


class UnknownTableError(LookupError):
    """Raised when a requested table does not exist."""


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quote(name)}"
    if location is None:
        spark.sql(statement)
    else:
        spark.sql(f"{statement} LOCATION :location", args={"location": location})


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted table names in a database, excluding temporary views."""
    tables = spark.sql(f"SHOW TABLES IN {quote(database)}").collect()
    return sorted(row.tableName for row in tables if not row.isTemporary)


@dataclass(frozen=True)
class ManagedTable:
    """A reference to a catalog table. Creating or replacing it also creates a missing database."""

    spark: SparkSession
    database: str
    name: str
    file_format: str = "parquet"

    @property
    def identifier(self) -> str:
        """The quoted, qualified table name, safe to use in SQL."""
        return quote(self.database, self.name)

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.identifier)

    def read(self) -> DataFrame:
        """Return the table as a DataFrame."""
        self._require()
        return self.spark.table(self.identifier)

    def columns(self) -> list[CatalogColumn]:
        """Return the table's column metadata, with partition columns last."""
        self._require()
        return self.spark.catalog.listColumns(self.identifier)

    def storage(self) -> Storage:
        """Return the table's storage metadata from the catalog."""
        (raw_json,) = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.identifier} AS JSON"
        ).first()
        details = json.loads(raw_json)
        if details.get("type") == "VIEW":
            return Storage("view")
        provider = details.get("provider", "").lower()
        serde = details.get("serde_library", "")
        if provider == "hive":
            provider = _HIVE_FORMATS.get(serde.rpartition(".")[2], provider)
        return Storage(
            provider, details.get("location"), details.get("storage_properties", {})
        )

    def refresh(self) -> None:
        """Invalidate cached file listings so that the next read sees external writes."""
        self.spark.catalog.refreshTable(self.identifier)

    def recreate(self, schema: StructType | str) -> None:
        """Drop the table if it exists and create an empty one with the given schema."""
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier}")
        self._prepare_place()
        self.spark.catalog.createTable(
            self.identifier, source=self.file_format, schema=struct
        )

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Create or overwrite the table with ``df`` and return the saved table."""
        self._prepare_place()
        df.write.saveAsTable(
            self.identifier, self.file_format, "overwrite", list(partition_by) or None
        )
        return self.spark.table(self.identifier)

    def append(self, df: DataFrame) -> None:
        """Append rows to the table, matching columns by name."""
        df.select(*map(quote, self.read().columns)).write.insertInto(self.identifier)

    def truncate(self) -> None:
        """Remove all rows and keep the schema."""
        catalog = self.spark.catalog
        # Uncache first, or a stale cache entry would still reference the deleted files.
        was_cached = catalog.isCached(self.identifier)
        if was_cached:
            catalog.uncacheTable(self.identifier)
        self.spark.sql(f"TRUNCATE TABLE {self.identifier}")
        if was_cached:
            catalog.cacheTable(self.identifier)

    @contextmanager
    def cached(self, lazy: bool = False) -> Iterator[None]:
        """Cache the table, eagerly or lazily, for the duration of the ``with`` block."""
        self.spark.sql(f"CACHE {'LAZY ' if lazy else ''}TABLE {self.identifier}")
        try:
            yield
        finally:
            self.spark.sql(f"UNCACHE TABLE IF EXISTS {self.identifier}")

    def _prepare_place(self) -> None:
        if not self.spark.catalog.databaseExists(quote(self.database)):
            create_database(self.spark, self.database)
        # An in-memory catalog loses its tables when the session ends, leaving orphaned folders.
        if (
            self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
            or self.exists()
        ):
            return
        database = self.spark.catalog.getDatabase(quote(self.database))
        folder = f"{unquote(database.locationUri)}/{self.name.lower()}"
        if filesystem.exists(self.spark, folder):
            filesystem.move(
                self.spark, folder, filesystem.new_history_path(self.spark, folder)
            )

    def _require(self) -> None:
        if not self.exists():
            raise UnknownTableError(f"table {self.database}.{self.name} does not exist")
