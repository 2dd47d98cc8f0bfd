"""Find duplicate hashes in a large dataset where most hashes are unique.

Shuffling a hash as its own row costs several times its eight bytes. Entries are therefore shuffled
in compressed blocks, one per hash bucket, and only those with a duplicate hash become rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from fieldgauge.llm.documents import iter_batch_rows
from fieldgauge.llm.hashing import find_run_starts, mix_hash_bits
from fieldgauge.llm.memory import releasing_memory
from fieldgauge.parallelism import get_shuffle_partitions

# Approximate number of entries packed at a time, and the approximate maximum per bucket.
BUCKET_ENTRIES = 2**19

_PACKED_BUCKET_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "settled": pa.bool_(), "entries": pa.binary()}
)


def find_duplicate_hash_entries(rows: DataFrame) -> DataFrame:
    """Explode arrays, keeping only entries whose hash occurs at least twice in the whole table.

    ``rows`` is read twice. Its columns are a row id, an array of hashes and any further arrays of
    the same length, all of longs. Null arrays count as empty. The result has the same column names.

    Among entries packed together, two per hash are enough for its bucket to detect the duplicate.
    The rest are known duplicates (``settled``) and are bucketed by row id to avoid hot-key skew.
    """
    column_names = rows.columns
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    total_entries = rows.agg(F.sum(array_size(column_names[1]))).first()[0] or 1
    num_buckets = num_partitions * math.ceil(
        total_entries / (num_partitions * BUCKET_ENTRIES)
    )

    @releasing_memory
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_buckets(entries, num_buckets) for entries in _flatten_batches(batches)
        )

    @releasing_memory
    def extract_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (_, is_known_duplicate), packed_rows in groupby(
            iter_batch_rows(batches), itemgetter(0, 1)
        ):
            blocks = (
                _decompress_entries(row[2], len(column_names)) for row in packed_rows
            )
            for entries in (
                blocks
                if is_known_duplicate
                else [_filter_duplicate_hashes(np.hstack(list(blocks)))]
            ):
                yield pa.record_batch(list(entries), column_names)

    return (
        rows.mapInArrow(pack_partition, "bucket long, settled boolean, entries binary")
        .repartitionById(num_partitions, (col("bucket") % num_partitions).cast("int"))
        .sortWithinPartitions("bucket", "settled")
        .mapInArrow(
            extract_duplicates, ", ".join(f"`{name}` long" for name in column_names)
        )
    )


def _flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield matrices of bounded size, with one row per field and one column per entry."""
    buffer, buffered_count = [], 0
    for batch in batches:
        row_ids, *list_columns = batch.columns
        fields = [
            row_ids.take(list_columns[0].value_parent_indices()),
            *(column.flatten() for column in list_columns),
        ]
        for start in range(0, len(fields[0]), BUCKET_ENTRIES):
            buffer.append(
                np.stack(
                    [field.slice(start, BUCKET_ENTRIES).to_numpy() for field in fields]
                )
            )
            buffered_count += buffer[-1].shape[1]
            if buffered_count >= BUCKET_ENTRIES:
                yield np.hstack(buffer)
                buffer, buffered_count = [], 0
    if buffer:
        yield np.hstack(buffer)


def _pack_buckets(entries: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    row_ids, hashes = entries[:2]
    order = hashes.argsort()
    sorted_hashes = hashes[order]
    is_known_duplicate = np.zeros(len(hashes), bool)
    is_known_duplicate[order[2:]] = sorted_hashes[2:] == sorted_hashes[:-2]
    bucket_hashes = mix_hash_bits(
        np.where(is_known_duplicate, row_ids, hashes).view(np.uint64)
    )
    block_keys = (bucket_hashes % num_buckets).astype(np.int64) * 2 + is_known_duplicate
    order = block_keys.argsort(kind="stable")
    block_starts = find_run_starts(block_keys[order])
    blocks = np.split(entries[:, order], block_starts[1:], axis=1)
    bucket_ids, duplicate_flags = np.divmod(block_keys[order[block_starts]], 2)
    return pa.record_batch(
        [bucket_ids, duplicate_flags == 1, list(map(_compress_entries, blocks))],
        schema=_PACKED_BUCKET_SCHEMA,
    )


def _filter_duplicate_hashes(entries: np.ndarray) -> np.ndarray:
    _, inverse_indices, counts = np.unique(
        entries[1], return_inverse=True, return_counts=True
    )
    return entries[:, counts[inverse_indices] > 1]


def _compress_entries(entries: np.ndarray) -> bytes:
    """Compress entries by byte plane, since the high bytes of row ids and positions rarely vary."""
    byte_planes = (
        np.ascontiguousarray(entries).view(np.uint8).reshape(len(entries), -1, 8)
    )
    return zstandard.compress(byte_planes.swapaxes(1, 2).tobytes(), 1)


def _decompress_entries(compressed_block: bytes, num_fields: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(compressed_block), np.uint8
    ).reshape(num_fields, 8, -1)
    return byte_planes.swapaxes(1, 2).copy().view(np.int64).reshape(num_fields, -1)
