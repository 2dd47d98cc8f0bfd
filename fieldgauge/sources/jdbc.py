"""Read from relational databases over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col

FETCH_SIZE = 10_000


@dataclass(frozen=True)
class JdbcDatabase:
    """JDBC connection settings. Table and column names use the database's SQL dialect.

    ``connections`` limits how many tasks read a table concurrently.
    """

    url: str = field(repr=False)
    driver: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table, range-partitioned on the integer column ``split_by`` if given."""
        reader = self._reader(spark).option("dbtable", table)
        if split_by and self.connections > 1:
            bounds_sql = f"SELECT MIN({split_by}) AS low_key, MAX({split_by}) AS high_key FROM {table}"
            ((lower_bound, upper_bound),) = self.query(spark, bounds_sql).collect()
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=int(lower_bound),
                    upperBound=int(upper_bound),
                    numPartitions=self.connections,
                )
        return reader.load()

    def query(self, spark: SparkSession, statement: str) -> DataFrame:
        """Push a query down to the database, so that only its result is transferred."""
        return self._reader(spark).option("query", statement).load()

    def row_count(self, spark: SparkSession, table: str) -> DataFrame:
        """Count a table's rows in the database and return a single row with ``row_count``."""
        count_df = self.query(spark, f"SELECT COUNT(*) AS counted FROM {table}").toDF(
            "row_count"
        )
        return count_df.select(col("row_count").cast("bigint"))

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        properties = {
            "driver": self.driver,
            "user": self.user,
            "password": self.password,
        }
        configured = {
            key: value for key, value in properties.items() if value is not None
        }
        reader_options = {
            "url": self.url,
            "fetchsize": FETCH_SIZE,
            **configured,
            **self.options,
        }
        return spark.read.format("jdbc").options(**reader_options)
