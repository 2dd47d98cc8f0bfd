"""Exact top-k inner product search using distributed histogram selection.

Queries and corpus are partitioned into blocks, and each block pair is scored by a single task. The
full score matrix is never materialized. Each pass builds a 256-bin score histogram per query; the
merged histogram identifies the bin containing the k-th highest score, and the next pass subdivides
that bin until it covers a single value. A final pass filters by that threshold. Neither input is
broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from fieldgauge.functions.names import top_level_column
from fieldgauge.parallelism import get_shuffle_partitions
from fieldgauge.workspace import ScratchSpace

BIN_BITS = 8

# Number of queries a task scores per batch, which bounds the size of its score matrix.
_QUERY_BATCH_SIZE = 128


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component x to floor(scale * x); return null if any is null or non-finite."""
    all_finite = forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    skip_same_id: bool = True,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top k as ``query_id``, ``rank`` (1-based), ``match_id`` and ``score``.

    Both inputs have integer ids and integer vectors (see :func:`quantize`), so scores are exact on
    any machine. Shorter vectors are zero-padded, and ties are broken by ascending id. A query with
    fewer than k candidates returns all of them. Rows with a null id, vector or component are
    excluded. Neither queries nor candidates are deduplicated. Raises ValueError if the vector norms
    are large enough that a score could overflow 63 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with ScratchSpace(corpus.sparkSession, "top_k") as scratch:
        query_df, query_blocks, query_norm = _partition_into_blocks(
            queries, id_column, vector_column, block_rows, scratch
        )
        corpus_df, corpus_blocks, corpus_norm = _partition_into_blocks(
            corpus, id_column, vector_column, block_rows, scratch
        )
        # By Cauchy-Schwarz, every score fits in a signed integer of this many bits.
        bits = math.ceil(query_norm * corpus_norm * (1 + 1e-9)).bit_length() + 1
        if bits > 63:
            raise ValueError("scores may overflow; quantize with a smaller scale")
        scanner = _BlockPairScanner(
            corpus_df, query_blocks, corpus_blocks, bits, skip_same_id
        )

        # Invariant: [low, low + 2 ** bits) contains the k-th score and `needed` of the top k.
        min_score = lit(-(2 ** (bits - 1))).cast("long")
        query_df = query_df.withColumns({"low": min_score, "needed": lit(k)})
        while bits:
            bin_bits = max(bits - BIN_BITS, 0)
            query_df = scratch.store(
                _narrow_score_ranges(
                    query_df, scanner.histograms(query_df, bits, bin_bits)
                )
            )
            bits = bin_bits

        rank_window = Window.partitionBy("row").orderBy(desc("score"), "match_id")
        ranked_df = scanner.reaching(query_df).withColumn(
            "rank", row_number().over(rank_window)
        )
        top_k_df = ranked_df.filter(col("rank") <= k)
        return scratch.keep(top_k_df.select("query_id", "rank", "match_id", "score"))


def _partition_into_blocks(
    df: DataFrame,
    id_column: str,
    vector_column: str,
    block_rows: int,
    scratch: ScratchSpace,
) -> tuple[DataFrame, int, float]:
    """Return the valid rows with row and block ids, the number of blocks, and the maximum norm."""
    valid_df = scratch.store(
        df.select(
            top_level_column(id_column).cast("long"),
            top_level_column(vector_column).cast("array<long>"),
        )
        .toDF("id", "vector")
        .filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .withColumn("row", monotonically_increasing_id())
    )
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    row_count, max_norm = valid_df.agg(count("*"), F.max(norm)).first()
    num_blocks = max(1, math.ceil(row_count / block_rows))
    block_id = pmod(xxhash64("row"), lit(num_blocks)).cast("int")
    return valid_df.withColumn("block", block_id), num_blocks, max_norm or 0.0


def _narrow_score_ranges(query_df: DataFrame, histograms_df: DataFrame) -> DataFrame:
    """Narrow each query's score range to the lowest bin that contains a top-k score."""
    descending_window = Window.partitionBy("row").orderBy(desc("bin_low"))
    bins_df = histograms_df.groupBy("row", "needed", "bin_low").agg(
        F.sum("scores").alias("scores")
    )
    count_above = F.sum("scores").over(descending_window) - col("scores")
    ranges_df = (
        bins_df.withColumn("needed", col("needed") - count_above)
        .filter("needed > 0")
        .groupBy("row")
        .agg(F.min("bin_low").alias("low"), F.min("needed").alias("needed"))
    )
    return query_df.drop("low", "needed").join(ranges_df, "row")


class _BlockPairScanner:
    """Runs scoring passes over every (query block, corpus block) pair."""

    def __init__(
        self,
        corpus_df: DataFrame,
        query_blocks: int,
        corpus_blocks: int,
        bits: int,
        skip_same_id: bool,
    ) -> None:
        self._corpus = corpus_df.withColumnRenamed("block", "corpus_block").withColumn(
            "query_block", explode(sequence(lit(0), lit(query_blocks - 1)))
        )
        self._corpus_blocks = corpus_blocks
        # Matrix multiplication is much faster in float64 than int64, and is exact up to 53 bits.
        self._scoring = (np.float64 if bits <= 53 else np.int64, skip_same_id)

    def histograms(self, query_df: DataFrame, bits: int, bin_bits: int) -> DataFrame:
        """Count each query's in-range scores per block pair, in bins of width 2 ** bin_bits."""
        return self._over_tiles(
            query_df,
            lambda strip, ids, scores: _count_bins(strip, scores, bits, bin_bits),
            ("row", "needed", "bin_low", "scores"),
        )

    def reaching(self, query_df: DataFrame) -> DataFrame:
        """Return matches above each query's ``low`` threshold, plus enough ties to fill the top k."""
        return self._over_tiles(
            query_df, _select_matches_in_range, ("row", "query_id", "match_id", "score")
        )

    def _over_tiles(
        self,
        query_df: DataFrame,
        process_batch: Callable,
        output_columns: tuple[str, ...],
    ) -> DataFrame:
        scoring_args = self._scoring

        def process_block_pair(queries: pa.Table, corpus: pa.Table) -> pa.Table:
            batch_results = [
                process_batch(*batch)
                for batch in _score_query_batches(queries, corpus, *scoring_args)
            ]
            columns = np.hstack(
                [np.empty((len(output_columns), 0), np.int64), *batch_results]
            )
            return pa.table(list(columns), output_columns)

        replicated_query_df = query_df.withColumnRenamed(
            "block", "query_block"
        ).withColumn(
            "corpus_block", explode(sequence(lit(0), lit(self._corpus_blocks - 1)))
        )
        block_keys = ("query_block", "corpus_block")
        num_partitions = get_shuffle_partitions(query_df.sparkSession)
        left, right = (
            df.repartition(num_partitions, *block_keys).groupBy(*block_keys)
            for df in (replicated_query_df, self._corpus)
        )
        return left.cogroup(right).applyInArrow(
            process_block_pair, ", ".join(f"{n} long" for n in output_columns)
        )


def _score_query_batches(
    queries: pa.Table, corpus: pa.Table, dtype: type, skip_same_id: bool
) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]]:
    """Yield each query batch, the sorted corpus ids, and the scores as offsets from ``low``."""
    if not queries.num_rows or not corpus.num_rows:
        return
    corpus = corpus.sort_by("id")
    query_matrix = _to_matrix(queries["vector"], dtype)
    corpus_matrix = _to_matrix(corpus["vector"], dtype)
    shared_dims = min(query_matrix.shape[1], corpus_matrix.shape[1])
    ids = corpus["id"].to_numpy()
    columns = {
        name: queries[name].to_numpy() for name in ("row", "id", "low", "needed")
    }
    for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
        batch = {
            name: column[start : start + _QUERY_BATCH_SIZE]
            for name, column in columns.items()
        }
        excess = (
            query_matrix[start : start + _QUERY_BATCH_SIZE, :shared_dims]
            @ corpus_matrix[:, :shared_dims].T
        ).astype(np.int64)
        excess -= batch["low"][:, None]
        if skip_same_id:
            excess[batch["id"][:, None] == ids] = -1
        yield batch, ids, excess


def _to_matrix(vectors: pa.ChunkedArray, dtype: type) -> np.ndarray:
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def _count_bins(
    strip: dict, excess: np.ndarray, bits: int, bin_bits: int
) -> np.ndarray:
    num_bins = 2 ** (bits - bin_bits)
    # Reinterpreted as unsigned, scores below and above the range fall into one overflow bin.
    flat_indices = np.minimum(excess.view(np.uint64) >> bin_bits, num_bins).view(
        np.int64
    )
    flat_indices += np.arange(len(excess))[:, None] * (num_bins + 1)
    counts = np.bincount(flat_indices.ravel(), minlength=len(excess) * (num_bins + 1))
    counts = counts.reshape(-1, num_bins + 1)[:, :num_bins]
    # A bin with at least `needed` higher scores in this block pair cannot contain the k-th score.
    count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero(
        (counts > 0) & (count_above < strip["needed"][:, None])
    )
    bin_low = strip["low"][query_idx] + (bin_idx << bin_bits)
    return np.stack(
        [
            strip["row"][query_idx],
            strip["needed"][query_idx],
            bin_low,
            counts[query_idx, bin_idx],
        ]
    )


def _select_matches_in_range(
    strip: dict, ids: np.ndarray, excess: np.ndarray
) -> np.ndarray:
    query_idx, match_idx = np.nonzero(excess >= 0)
    is_tie = excess[query_idx, match_idx] == 0
    preceding_ties = np.cumsum(is_tie) - is_tie
    preceding_ties -= preceding_ties[np.searchsorted(query_idx, query_idx)]
    is_selected = ~is_tie | (preceding_ties < strip["needed"][query_idx])
    query_idx = query_idx[is_selected]
    match_idx = match_idx[is_selected]
    scores = excess[query_idx, match_idx] + strip["low"][query_idx]
    return np.stack(
        [strip["row"][query_idx], strip["id"][query_idx], ids[match_idx], scores]
    )
