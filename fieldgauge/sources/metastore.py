"""Read the five Hive metastore tables that describe databases, tables and columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fieldgauge.functions.text import is_one_of
from fieldgauge.parallelism import map_as_completed
from fieldgauge.sources.jdbc import JdbcDatabase

# Columns read from each metastore table. The first is the partition column for JDBC reads.
TABLE_SCHEMAS = {
    "dbs": "db_id bigint, name string",
    "tbls": "tbl_id bigint, db_id bigint, sd_id bigint, tbl_name string",
    "table_params": "tbl_id bigint, param_key string, param_value string",
    "sds": "sd_id bigint, cd_id bigint",
    "columns_v2": (
        "cd_id bigint, column_name string, comment string, type_name string, integer_idx int"
    ),
}

# Maps each table to the (join key, parent table) that links it back to a database.
_PARENT_JOIN_KEYS = {
    "table_params": ("tbl_id", "tbls"),
    "sds": ("sd_id", "tbls"),
    "columns_v2": ("cd_id", "sds"),
}


@dataclass(frozen=True)
class Metastore:
    """Hive metadata: databases, tables, table parameters, storage descriptors and column lists.

    A table references a storage descriptor, which references a column list that other tables may
    share. The five tables are rarely a consistent snapshot, so any foreign key may be dangling.
    """

    dbs: DataFrame
    tbls: DataFrame
    table_params: DataFrame
    sds: DataFrame
    columns_v2: DataFrame

    # Reads a table filtered by database ids. Set only if the source supports this pushdown.
    _read_part: Callable[[Sequence[int], str], DataFrame] | None = None

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> Metastore:
        """Read an export that contains ``<table>.<format>`` for each of the five tables."""

        def read_table(name: str) -> DataFrame:
            return spark.read.load(
                f"{folder}/{name}.{file_format}", file_format, TABLE_SCHEMAS[name]
            )

        return cls(**{name: read_table(name) for name in TABLE_SCHEMAS})

    @classmethod
    def from_jdbc(
        cls, spark: SparkSession, database: JdbcDatabase, identifier_quote: str = ""
    ) -> Metastore:
        """Read the live metastore database. PostgreSQL needs ``identifier_quote='"'``."""

        def quote_name(name: str) -> str:
            return f"{identifier_quote}{name.upper()}{identifier_quote}"

        def read_table(name: str) -> DataFrame:
            schema = StructType.fromDDL(TABLE_SCHEMAS[name])
            return database.read(
                spark, quote_name(name), quote_name(schema.names[0])
            ).to(schema)

        def build_from_clause(db_ids: Sequence[int], name: str) -> str:
            if name == "tbls":
                ids_sql = ", ".join(map(str, db_ids))
                return f"{quote_name(name)} WHERE {quote_name('db_id')} IN ({ids_sql})"
            join_key, parent = _PARENT_JOIN_KEYS[name]
            # Use a join because databases such as Derby re-evaluate nested IN subqueries per row.
            ids_sql = f"SELECT DISTINCT {quote_name(join_key)} AS wanted FROM {build_from_clause(db_ids, parent)}"
            return f"({ids_sql}) reached JOIN {quote_name(name)} ON {quote_name(join_key)} = reached.wanted"

        def read_filtered(db_ids: Sequence[int], name: str) -> DataFrame:
            statement = (
                f"SELECT {quote_name(name)}.* FROM {build_from_clause(db_ids, name)}"
            )
            return database.query(spark, statement).to(
                StructType.fromDDL(TABLE_SCHEMAS[name])
            )

        return cls(
            **dict(map_as_completed(spark, read_table, TABLE_SCHEMAS)),
            _read_part=read_filtered,
        )

    def narrowed_to(self, *databases: str) -> Metastore:
        """Return a metastore filtered to the given databases.

        Spark does not push joins down to a JDBC source, so a report on a few tables would fetch
        every column list. Instead, the joins run in the database, which returns only matching rows.
        """
        dbs = self.dbs.filter(is_one_of(col("name"), databases))
        db_ids = [row.db_id for row in dbs.collect()] if self._read_part else []
        if not db_ids:
            return replace(self, dbs=dbs)
        read_table = partial(self._read_part, db_ids)
        return Metastore(
            dbs,
            **dict(
                map_as_completed(
                    dbs.sparkSession, read_table, ["tbls", *_PARENT_JOIN_KEYS]
                )
            ),
        )
