"""Group similar sets by shared signatures without enumerating all pairs within a group.

Sets that share a signature are candidates. Signatures with the same minimum node id form one
*cell*, so two near-duplicates are compared once rather than once per signature. Cells are split
into chunks of bounded size, and a *tile* of two chunks is the unit of comparison in a task. Each
tile outputs only the merges it found.

1. Each chunk is compared with the next one in a ring. This takes linear time and is sufficient for
   all small cells and for a cluster of near-duplicates of any size.
2. In large cells that still span multiple groups, all chunk pairs are compared, except that the
   largest group is not compared with itself. No edge that would merge two groups is missed.

A set is fetched for a tile only if a bitmap filter of two to four bits per token shows that it may
have a match there (Sandes et al., "Bitmap Filter", 2020).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fieldgauge.frames import join_skewed_aggregate
from fieldgauge.llm.collisions import find_duplicate_hash_entries
from fieldgauge.llm.documents import iter_batch_rows
from fieldgauge.llm.memory import releasing_memory
from fieldgauge.operators.graphs import connected_components
from fieldgauge.parallelism import get_shuffle_partitions
from fieldgauge.workspace import ScratchSpace

SUMMARY_FIELDS = "size:long, digest:binary, bitmap:binary, signatures:array<long>"

# Target number of sets per chunk; a chunk holds fewer if they are larger than TYPICAL_TOKEN_COUNT.
CHUNK_SETS = 128
TYPICAL_TOKEN_COUNT = 4096

_OUTPUT_ROWS = 10_000


def to_exact_threshold(similarity: float) -> Fraction:
    """Convert a similarity threshold to a fraction so that pairs exactly at it still match."""
    if not 0 < similarity <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    return Fraction(similarity).limit_denominator(10**6)


def summarize_token_set(
    tokens: np.ndarray, signatures: np.ndarray
) -> tuple[int, bytes, bytes, np.ndarray]:
    """Return the :data:`SUMMARY_FIELDS` values for a sorted set of hashes."""
    return (
        len(tokens),
        xxhash.xxh3_128_digest(tokens),
        _build_parity_bitmap(tokens),
        signatures.view(np.int64),
    )


def _build_parity_bitmap(tokens: np.ndarray) -> bytes:
    num_bits = max(64, 1 << (2 * len(tokens)).bit_length())
    parities = (
        np.bincount(tokens.view(np.int64) & (num_bits - 1), minlength=num_bits).astype(
            np.uint8
        )
        & 1
    )
    return np.packbits(parities).tobytes()


def group_similar(
    summaries: DataFrame,
    add_tokens: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
    scratch: ScratchSpace,
) -> DataFrame:
    """Assign group ids to sets connected by candidate pairs of Jaccard similarity >= ``threshold``.

    ``summaries`` has the summary fields plus key columns identifying each set's source. Given a
    subset of its rows, ``add_tokens`` adds the sets as the binary column ``tokens``. The result has
    the key columns, ``size`` and ``group``. Empty sets get a null ``group``.
    """
    key_columns = summaries.drop("size", "digest", "bitmap", "signatures").columns
    summaries = scratch.store(
        summaries.withColumn("node", monotonically_increasing_id())
    )
    non_empty = summaries.filter("size > 0")
    distinct_sets = non_empty.groupBy("digest", "size", "bitmap").agg(
        F.min("node").alias("node")
    )
    distinct_sets = scratch.store(distinct_sets)
    # With up to three chunks, the ring pass already compares every pair of chunks.
    is_large_cell = col("chunks") > 3
    members, num_large_cell_rows = scratch.store_counting(
        _build_candidate_cells(summaries, distinct_sets, scratch), is_large_cell
    )

    def find_merges(tiles: DataFrame) -> DataFrame:
        candidates = _over_tiles(
            tiles, _filter_candidates, threshold, "tile", "node", "group"
        )
        # Join tile ids while rows are still narrow, so a fetched set is only shuffled to its tiles.
        candidates = candidates.groupBy("node", "group").agg(
            collect_list("tile").alias("tiles")
        )
        keyed_candidates = summaries.select("node", *key_columns).join(
            scratch.store(candidates), "node"
        )
        with_tokens = add_tokens(keyed_candidates).withColumn("tile", explode("tiles"))
        return connected_components(
            _over_tiles(with_tokens, _verify_candidates, threshold, "one", "other")
        )

    merges = [find_merges(_build_ring_tiles(_assign_groups(members, [])))]
    if num_large_cell_rows:
        tiles = _remaining_tiles(
            scratch.store(_assign_groups(members.filter(is_large_cell), merges))
        )
        tiles, num_remaining = scratch.store_counting(tiles, lit(True))
        if num_remaining:
            merges.append(find_merges(tiles))
    groups = _assign_groups(distinct_sets, merges).select("digest", "group")
    return summaries.join(groups, "digest", "left").select(
        *key_columns, "size", "group"
    )


def _assign_groups(nodes: DataFrame, merges: Sequence[DataFrame]) -> DataFrame:
    """Add ``group``, starting from the node id and applying each merge mapping in order."""
    nodes = nodes.withColumn("group", col("node"))
    for merge in merges:
        nodes = nodes.join(merge.toDF("group", "merged"), "group", "left")
        nodes = nodes.withColumn("group", coalesce("merged", "group")).drop("merged")
    return nodes


def _chunk_load_fraction() -> Column:
    """Return the fraction of a chunk's capacity that a set occupies."""
    return greatest(col("size") / TYPICAL_TOKEN_COUNT, lit(1.0)) / CHUNK_SETS


def _build_candidate_cells(
    summaries: DataFrame, distinct_sets: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the members and chunk count of each cell with more than one distinct set."""
    postings = scratch.store(
        find_duplicate_hash_entries(
            summaries.selectExpr("node", "signatures AS signature")
        )
    )
    signature_cells = postings.groupBy("signature").agg(F.min("node").alias("cell"))
    members = (
        postings.join(scratch.store(signature_cells), "signature")
        .select("cell", "node")
        .distinct()
    )
    members = scratch.store(members.join(distinct_sets.drop("digest"), "node"))
    cells = members.groupBy("cell").agg(ceil(F.sum(_chunk_load_fraction())), count("*"))
    return join_skewed_aggregate(
        members, cells.toDF("cell", "chunks", "n").filter("n > 1").drop("n"), "cell"
    )


def _build_ring_tiles(members: DataFrame) -> DataFrame:
    chunk_id = pmod(xxhash64("cell", "node"), "chunks")
    num_chunks = col("chunks")
    pair_ids = when(num_chunks <= 2, array(lit(0))).otherwise(
        array(chunk_id, (chunk_id + 1) % num_chunks)
    )
    paired = members.withColumn("pair", explode(pair_ids))
    return paired.withColumn("tile", xxhash64("cell", "pair"))


def _remaining_tiles(members: DataFrame) -> DataFrame:
    """Build the second-pass tiles.

    Each cell's largest group is chunked separately from the rest, and every chunk is paired with
    each chunk outside that group.
    """
    group_loads = members.groupBy("cell", "group").agg(
        F.sum(_chunk_load_fraction()).alias("load")
    )
    cells = group_loads.groupBy("cell").agg(
        F.max(struct("load", "group")).group.alias("main"),
        ceil(F.max("load")).alias("main_chunks"),
        ceil(F.sum("load") - F.max("load")).alias("rest_chunks"),
    )
    rest_chunks = col("rest_chunks")
    main_chunks = col("main_chunks")
    in_main = col("group") == col("main")
    node_hash = xxhash64("cell", "node")
    chunk_id = when(in_main, rest_chunks + pmod(node_hash, main_chunks)).otherwise(
        pmod(node_hash, rest_chunks)
    )
    other_chunk_ids = sequence(
        lit(0), when(in_main, rest_chunks).otherwise(rest_chunks + main_chunks) - 1
    )
    return (
        join_skewed_aggregate(members, cells.filter("rest_chunks > 0"), "cell")
        .withColumn("other", explode(other_chunk_ids))
        .withColumn(
            "tile",
            xxhash64("cell", least(chunk_id, "other"), greatest(chunk_id, "other")),
        )
    )


def _over_tiles(
    tiles: DataFrame, tile_func: Callable, threshold: Fraction, *names: str
) -> DataFrame:
    """Apply ``tile_func`` to each tile's columns. Tiles share Arrow batches as most are tiny."""

    @releasing_memory
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = []
        for _, rows in groupby(iter_batch_rows(batches), itemgetter(0)):
            output_rows += tile_func(threshold, *zip(*rows))
            if len(output_rows) >= _OUTPUT_ROWS:
                yield pa.record_batch(list(np.array(output_rows).T), names)
                output_rows = []
        if output_rows:
            yield pa.record_batch(list(np.array(output_rows).T), names)

    columns = ["tile", "node", "group", "size", "bitmap", "tokens"]
    return (
        tiles.select([name for name in columns if name in tiles.columns])
        .repartition(get_shuffle_partitions(tiles.sparkSession), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, ", ".join(f"`{name}` long" for name in names))
    )


def _meets_threshold(
    threshold: Fraction, sizes: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Check the Jaccard threshold, given each pair's total size and symmetric difference size."""
    return threshold.denominator * (sizes - distances) >= threshold.numerator * (
        sizes + distances
    )


def _compute_candidate_mask(
    threshold: Fraction, groups: tuple, sizes: tuple, bitmaps: tuple
) -> np.ndarray:
    """Return a mask of a tile's pairs that are in different groups and pass the bitmap filter.

    A shared token flips the same bit in both bitmaps, even after XOR-folding to a common width, so
    their Hamming distance is a lower bound on the size of the symmetric difference.
    """
    width = min(map(len, bitmaps)) // 8
    words = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(-1, width)
    row_counts = np.array([len(bitmap) // (8 * width) for bitmap in bitmaps])
    folded = np.bitwise_xor.reduceat(words, row_counts.cumsum() - row_counts)
    distances = np.array(
        [np.bitwise_count(folded ^ row).sum(axis=1) for row in folded], np.int64
    )
    size, group = np.array(sizes), np.array(groups)
    distances = np.maximum(distances, np.abs(size[:, None] - size))
    return _meets_threshold(threshold, size[:, None] + size, distances) & (
        group[:, None] != group
    )


def _filter_candidates(
    threshold: Fraction,
    tiles: tuple,
    nodes: tuple,
    groups: tuple,
    sizes: tuple,
    bitmaps: tuple,
) -> list[tuple[int, int, int]]:
    candidate_mask = _compute_candidate_mask(threshold, groups, sizes, bitmaps).any(
        axis=1
    )
    return [
        row
        for row, is_candidate in zip(zip(tiles, nodes, groups), candidate_mask)
        if is_candidate
    ]


def _verify_candidates(
    threshold: Fraction, tiles: tuple, nodes: tuple, groups: tuple, tokens: tuple
) -> list[tuple[int, int]]:
    """Verify candidates exactly and map each merged group to the smallest id in its component.

    Pairs that are already in the same component are skipped.
    """
    sets = [np.frombuffer(data, np.uint64) for data in tokens]
    sizes = tuple(map(len, sets))
    bitmaps = tuple(map(_build_parity_bitmap, sets))
    labels = np.array(groups)
    for i, candidate_mask in enumerate(
        _compute_candidate_mask(threshold, groups, sizes, bitmaps)
    ):
        candidates = candidate_mask[:i].nonzero()[0]
        while len(candidates := candidates[labels[candidates] != labels[i]]):
            j, candidates = candidates[0], candidates[1:]
            probed = sets[j].take(sets[j].searchsorted(sets[i]), mode="clip")
            total_size = sizes[i] + sizes[j]
            if _meets_threshold(
                threshold,
                total_size,
                total_size - 2 * np.count_nonzero(probed == sets[i]),
            ):
                low, high = sorted(labels[[i, j]])
                labels[labels == high] = low
    return list({pair for pair in zip(groups, labels.tolist()) if pair[0] != pair[1]})
