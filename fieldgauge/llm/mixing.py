"""Weighted source mixing with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled once per epoch, concatenated up to its target word count and
split into fixed-size blocks. Slot ``i`` of the mix is assigned to the source whose cumulative
weight interval contains the ``i``-th van der Corput point, and a source's ``n``-th slot gets its
``n``-th block. Any contiguous range of the mix therefore approximates the target proportions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    conv,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    lpad,
    regexp_count,
    reverse,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from fieldgauge.frames import join_skewed_aggregate
from fieldgauge.functions.names import (
    constant,
    top_level_column,
    generate_unique_column_name,
)
from fieldgauge.llm.documents import WORD_PATTERN, document_key
from fieldgauge.workspace import ScratchSpace

# Points are matched to sources with an equi-join on at most 2 ** GRID_BITS grid cells.
GRID_BITS = 14


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights to sources round-robin, in code point order with the null source last."""
    return constant(list(weights), "array<double>")[col("source_no") % len(weights)]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up weights by source name, using ``default`` for unlisted and null sources."""
    source_weight = try_element_at(
        constant(dict(weights), "map<string, double>"), col("source")
    )
    return coalesce(source_weight, lit(default))


@dataclass(frozen=True)
class MixPlan:
    """A source mixing plan built by :func:`mix_sources`."""

    _docs: DataFrame
    _key: Column
    _rows: DataFrame
    _pieces: DataFrame

    def pieces(self) -> DataFrame:
        """Return one row per document span; sort by ``slot`` and ``offset`` to get the mix order.

        The other columns are ``id``, ``source``, ``epoch``, ``first_word`` and ``n_words``.
        """
        columns = (
            "slot",
            "offset",
            "key.doc.id",
            "key.source",
            "epoch",
            "first_word",
            "n_words",
        )
        return self._pieces.select(*columns)

    def usage(self) -> DataFrame:
        """Return ``id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` per row."""
        sampled_word_counts = self._pieces.groupBy("key", "copy").agg(
            F.sum("n_words").alias("taken")
        )
        joined = self._rows.join(sampled_word_counts, ["key", "copy"], "left").fillna(
            0, "taken"
        )
        return joined.select(
            "key.doc.id", "key.source", "size", "source_size", "target", "taken"
        )

    def documents(self) -> DataFrame:
        """Return each input row once per occurrence in the mix, with ``slot`` and ``offset`` added.

        Texts are never truncated: the one occurrence per source that crosses the target is included
        if at least half of it fits. Rows with the same id, source and text are represented by an
        arbitrary one of them.
        """
        key_column = generate_unique_column_name(self._docs, "key")
        start_column = generate_unique_column_name(self._docs, "start")
        occurrences = self._pieces.filter("first_word = 0 AND 2 * used >= size").select(
            col("key").alias(key_column), struct("slot", "offset").alias(start_column)
        )
        unique_docs = self._docs.withColumn(key_column, self._key).dropDuplicates(
            [key_column]
        )
        position_columns = {
            "slot": col(start_column).slot,
            "offset": col(start_column).offset,
        }
        return (
            unique_docs.join(occurrences, key_column)
            .withColumns(position_columns)
            .drop(key_column, start_column)
        )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    source: str = "source",
    id_column: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, allocated to sources by ``weight``.

    ``weight`` is an expression over ``source``, ``source_no`` and ``source_size``. Each target is
    capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.
    Targets are rounded to whole words, and no document is sampled more than ``max_epochs`` times.
    Null is treated as its own source, duplicate rows count separately, and texts without words are
    never sampled. The plan is deterministic for the given rows and seed. Only the source table,
    with one row per source, is ever processed in a single task.
    """
    if budget < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "budget must not be negative; max_epochs and block_words must be positive"
        )
    source_name = top_level_column(source).cast("string")
    key = struct(
        document_key(id_column, text).alias("doc"), source_name.alias("source")
    )
    word_count = zeroifnull(
        regexp_count(top_level_column(text), lit(WORD_PATTERN))
    ).cast("long")
    with ScratchSpace(docs.sparkSession, "mix") as scratch:
        doc_sizes = scratch.store(
            docs.select(
                key.alias("key"),
                word_count.alias("size"),
                spark_partition_id().alias("part"),
            )
        )
        sources = scratch.store(
            _allocate_source_targets(doc_sizes, weight, budget, max_epochs, block_words)
        )
        numbered_docs = _with_exclusive_prefix_sum(
            doc_sizes, "copy", lit(1), "key", col("part"), ["size"]
        )
        docs_with_targets = scratch.keep(
            numbered_docs.join(
                sources, col("key.source").eqNullSafe(col("source"))
            ).drop("source")
        )
        blocks = _split_into_blocks(docs_with_targets, block_words, seed)
        pieces = scratch.keep(
            blocks.join(_build_schedule(sources), ["source_no", "block"])
        )
    return MixPlan(docs, key, docs_with_targets, pieces)


def _allocate_source_targets(
    doc_sizes: DataFrame,
    weight: Column,
    budget: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Allocate targets by water-filling, so that min(cap, level * weight) sums to the budget.

    Sources reach their caps in order of cap / weight. Each source yields a candidate level by
    assuming that only the preceding sources are capped. No candidate exceeds the true level, so
    the maximum is the solution.
    """
    source_sizes = doc_sizes.groupBy("key.source").agg(
        F.sum("size").alias("source_size")
    )
    name_window = Window.orderBy(asc_nulls_last("source"))
    sources = (
        source_sizes.withColumn("source_no", row_number().over(name_window) - 1)
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("cap", col("source_size") * max_epochs)
    )
    global_window = Window.partitionBy()
    cap_order_window = Window.orderBy(
        try_divide("cap", "weight").asc_nulls_last(), "source_no"
    )
    capped_words = F.sum("cap").over(cap_order_window) - col("cap")
    uncapped_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(cap_order_window)
        + col("weight")
    )
    level = try_divide(
        budget * F.sum("source_size").over(global_window) - capped_words,
        uncapped_weight,
    )
    uncapped_target = zeroifnull(F.max("level").over(global_window) * col("weight"))
    return (
        sources.withColumn("level", when(col("weight") > 0, level))
        .withColumn("target", least(col("cap").cast("double"), uncapped_target))
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", expr(f"(quota + {block_words - 1}) DIV {block_words}"))
        .withColumn("first_point", F.sum("blocks").over(name_window) - col("blocks"))
        .drop("weight", "cap", "level")
    )


def _build_schedule(sources: DataFrame) -> DataFrame:
    """Return ``slot``, ``source_no`` and ``block``, the rank of the slot within its source.

    The first 2 ** num_bits van der Corput points, scaled by 2 ** num_bits, form a bit-reversal
    permutation, so each source gets exactly one slot per block. Slots whose points fall beyond the
    last source's interval are unused.
    """
    total_blocks = sources.agg(F.sum("blocks")).first()[0] or 0
    num_bits = max(total_blocks - 1, 1).bit_length()
    shift = max(num_bits - GRID_BITS, 0)
    point = conv(reverse(lpad(F.bin("slot"), num_bits, "0")), 2, 10).cast("long")
    points = (
        sources.sparkSession.range(2**num_bits).toDF("slot").withColumn("point", point)
    )
    first_point = col("first_point")
    last_point = col("first_point") + col("blocks") - 1
    cells = sources.filter("blocks > 0").withColumn(
        "cell",
        explode(
            sequence(shiftright(first_point, shift), shiftright(last_point, shift))
        ),
    )
    slots = (
        points.withColumn("cell", shiftright("point", shift))
        .join(cells, "cell")
        .filter(col("point").between(first_point, last_point))
        .select("slot", "source_no", "blocks")
    )
    bucket = floor(col("slot") / 2**num_bits * sqrt("blocks"))
    return _with_exclusive_prefix_sum(
        slots, "block", lit(1), "source_no", bucket, ["slot"]
    ).drop("blocks")


def _split_into_blocks(
    docs_with_targets: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota and split them into blocks."""
    epochs = sequence(lit(0), expr("int((quota - 1) DIV source_size)"))
    occurrences = (
        docs_with_targets.filter("size > 0 AND quota > 0")
        .withColumn("epoch", explode(epochs))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "key", "copy") / 2.0**64 + 0.5)
    )
    bucket = floor((col("epoch") + col("draw")) * sqrt("blocks"))
    order_by = ["epoch", "draw", "key", "copy"]
    with_offsets = _with_exclusive_prefix_sum(
        occurrences, "start", col("size"), "source_no", bucket, order_by
    )
    spanned_blocks = expr(
        f"sequence(start DIV {block_words}, (start + used - 1) DIV {block_words})"
    )
    span_start = greatest("start", col("block") * block_words)
    span_end = least(col("start") + col("used"), (col("block") + 1) * block_words)
    return (
        with_offsets.filter("start < quota")
        .withColumn("used", least("size", col("quota") - col("start")))
        .withColumn("block", explode(spanned_blocks))
        .select(
            *("source_no", "block", "key", "copy", "epoch", "size", "used"),
            (span_start % block_words).alias("offset"),
            (span_start - col("start")).alias("first_word"),
            (span_end - span_start).alias("n_words"),
        )
    )


def _with_exclusive_prefix_sum(
    df: DataFrame,
    output_column: str,
    value: Column,
    group: str,
    bucket: Column,
    order_by: Sequence[str],
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` per group, ordered by ``bucket`` and ``order_by``.

    Sums in two stages, within buckets and then across them, so no task processes a whole group.
    """
    bucket_key = struct(col(group).alias("group"), bucket.alias("bucket"))
    df = df.withColumns({"section": bucket_key, "addend": value.cast("long")})
    bucket_totals = df.groupBy("section").agg(F.sum("addend").alias("addend"))
    group_window = Window.partitionBy("section.group").orderBy("section.bucket")
    bucket_offsets = bucket_totals.select(
        "section", (F.sum("addend").over(group_window) - col("addend")).alias("base")
    )
    bucket_window = (
        Window.partitionBy("section")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("base") + F.sum("addend").over(bucket_window) - col("addend")
    result = join_skewed_aggregate(df, bucket_offsets, "section").withColumn(
        output_column, prefix_sum
    )
    return result.drop("section", "addend", "base")
