"""Helpers for adding result columns to a document DataFrame with arbitrary other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_get,
    coalesce,
    col,
    expr,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fieldgauge.frames import (
    evaluate_once,
    join_skewed_aggregate,
    create_local_dataframe,
)
from fieldgauge.functions.names import top_level_column, generate_unique_column_name
from fieldgauge.llm.memory import release_memory
from fieldgauge.workspace import ScratchSpace

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum size of the Bloom filter sent to every task to prefilter texts.
BLOOM_FILTER_BYTES = 2**25

# A filter sized for this many keys takes 256 KiB. With fewer keys, false positives are rare.
BLOOM_FILTER_MIN_KEYS = 2**16

Derivation = Callable[[Column], Mapping[str, Column]]


def text_bytes(text_column: str) -> Column:
    """Return a text column as UTF-8, null as empty. ``bytes.split()`` gives exactly its words."""
    return coalesce(top_level_column(text_column).cast("binary"), lit(b""))


def document_key(id_column: str, text_column: str) -> Column:
    """Return a non-null key that sorts by id and distinguishes texts with the same id."""
    return F.struct(
        top_level_column(id_column).alias("id"),
        xxhash64(text_bytes(text_column)).alias("hash"),
    )


def select_keyed_texts(
    docs_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``key`` and its ``text`` as bytes."""
    return docs_df.select(
        document_key(id_column, text_column).alias("key"),
        text_bytes(text_column).alias("text"),
    )


def might_contain_key(key: Column, keys: DataFrame, num_keys: int) -> Column:
    """Test whether a key may be in the ``key`` column of ``keys``, without shuffling tested rows.

    Uses a single-hash Bloom filter sized for ``num_keys``. There are no false negatives, and the
    false positive rate is about one in thirty until the filter reaches its maximum size.
    """
    bitmap = np.zeros(min(num_keys // 2 + 1, BLOOM_FILTER_BYTES // 8), np.int64)

    def get_bit_position(value: Column) -> tuple[Column, Column]:
        key_hash = xxhash64(value)
        return pmod(shiftright(key_hash, 6), len(bitmap)).cast("int"), pmod(
            key_hash, 64
        ).cast("int")

    bitmasks = (
        keys.select(*get_bit_position(col("key"))).toDF("word", "bit").groupBy("word")
    )
    bitmasks = bitmasks.agg(expr("bit_or(shiftleft(1L, bit)) AS bits")).toArrow()
    bitmap[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    bloom_filter = create_local_dataframe(
        keys.sparkSession, [[bitmap]], "bits array<long>"
    ).scalar()
    word_index, bit_index = get_bit_position(key)
    return bit_get(get(bloom_filter, word_index), bit_index) == 1


def join_texts(
    keys_df: DataFrame, texts_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Join ``text`` onto rows with distinct keys, deduplicating repeated document rows.

    Usually few texts are needed, so a Bloom filter drops nearly all others before the shuffle.
    """
    keys_df, num_keys = scratch.store_counting(keys_df, lit(True))
    candidates_df = texts_df.where(
        might_contain_key(col("key"), keys_df, max(num_keys, BLOOM_FILTER_MIN_KEYS))
    )
    # Match the stored key's type so the join needs no cast and reuses the deduplication shuffle.
    candidates_df = candidates_df.withColumn(
        "key", col("key").cast(keys_df.schema["key"].dataType)
    )
    return candidates_df.dropDuplicates(["key"]).join(keys_df, "key")


def with_min_document_key(df: DataFrame, group: str) -> DataFrame:
    """Add ``first``, the minimum document ``key`` in each group."""
    return join_skewed_aggregate(
        df, df.groupBy(group).agg(F.min("key").alias("first")), group
    )


def values(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Yield an Arrow column's values lazily, to avoid holding a batch in memory twice."""
    return (value.as_py() for value in column)


def iter_batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*map(values, batch.columns))


def make_row_udf(function: Callable, result_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to each row."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        results = pa.array(list(map(function, *map(values, columns))), arrow_type)
        release_memory()
        return results

    return arrow_udf(apply_to_batch, spark_type)


def with_derived_columns(
    df: DataFrame, expression: Column, derive: Derivation
) -> DataFrame:
    """Evaluate an expression once per row and add the columns that ``derive`` builds from it."""
    temp_column = generate_unique_column_name(df, "held")
    return (
        df.withColumn(temp_column, evaluate_once(expression))
        .withColumns(derive(col(temp_column)))
        .drop(temp_column)
    )


def with_lookup_columns(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, derive: Derivation
) -> DataFrame:
    """Add columns from a left join to ``lookup_df``, which must have at most one row per ``key``.

    ``derive`` receives the other columns of ``lookup_df`` as a struct, null for unmatched rows.
    """
    key_column = generate_unique_column_name(df, "key")
    temp_column = generate_unique_column_name(df, "held")
    packed_df = lookup_df.select(
        col("key").alias(key_column),
        F.struct(*lookup_df.drop("key").columns).alias(temp_column),
    )
    joined_df = join_skewed_aggregate(
        df.withColumn(key_column, join_key), packed_df, key_column, "left"
    )
    return joined_df.withColumns(derive(col(temp_column))).drop(key_column, temp_column)


def fields(*names: str) -> Derivation:
    """Return a derivation that extracts the named struct fields as columns."""
    return lambda struct: {name: struct[name] for name in names}
