"""Small helpers for composing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import StructType

Item = TypeVar("Item")


def chunks(items: Sequence[Item], size: int) -> list[Sequence[Item]]:
    """Split a sequence into consecutive chunks of at most ``size`` items."""
    return [items[start : start + size] for start in range(0, len(items), size)]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, pairwise to keep plan analysis cheap for many inputs."""
    level = list(dfs)
    if not level:
        raise ValueError("nothing to union")
    while len(level) > 1:
        level = [
            pair[0].unionByName(pair[1]) if len(pair) == 2 else pair[0]
            for pair in chunks(level, 2)
        ]
    return level[0]


def prepend_literal_columns(df: DataFrame, **literals: object) -> DataFrame:
    """Add literal columns before the existing columns of ``df``."""
    return df.select(*[lit(value).alias(name) for name, value in literals.items()], "*")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    row_list = list(rows)
    columns = {
        name: [row[index] for row in row_list]
        for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in an optimization barrier so that it is evaluated only once.

    Otherwise, the optimizer inlines an expensive expression into every downstream filter using it.
    """
    return explode(array(expr))


def join_skewed_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per ``key``, handling skewed join keys.

    Adaptive query execution splits a skewed partition only when both join sides come directly
    from a shuffle. An aggregate grouped by the join key is already partitioned and would skip
    its shuffle, so its key goes through an optimization barrier, costing one shuffle of ``agg_df``.
    """
    return df.join(agg_df.withColumn(key, evaluate_once(col(key))), key, how)
