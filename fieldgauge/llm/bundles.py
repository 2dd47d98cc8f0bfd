"""Read and write records in seekable Zstandard files on the executors.

A bundle is a sequence of independent frames, each containing whole records, followed by the seek
table of the Zstandard seekable format. Any Zstandard tool can decompress it; with the seek table,
reading one record decompresses only one frame. An index maps each record's id to its bundle, frame
and offset within the frame.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate, chain, groupby
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from fieldgauge.llm.documents import iter_batch_rows
from fieldgauge.parallelism import get_shuffle_partitions
from fieldgauge.sources import filesystem

INDEX_SCHEMA = "record_id string, bundle string, frame long, offset long, length long"

# The seek table: a skippable frame with each frame's compressed and raw size, and a footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"

# Consecutive frames assigned to one task, to amortize the cost of opening a bundle.
FRAMES_PER_READ = 4


def write_bundles(
    records_df: DataFrame,
    folder: str,
    suffix: str = ".zst",
    frame_bytes: int = 2**18,
    bundle_bytes: int = 2**30,
) -> DataFrame:
    """Write rows of ``record_id`` and ``record`` (binary) to a new folder and return its index.

    Frames roll over at ``frame_bytes`` uncompressed, and bundles at ``bundle_bytes`` compressed.
    Bundles go to ``folder/bundles``, which pyarrow must be able to open, and the index to
    ``folder/index``. Each task attempt uses unique file names, and Spark commits the index rows of
    only one attempt. The index is the source of truth, so orphaned files are never read.
    """
    spark = records_df.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, path = _resolve_filesystem(f"{folder}/bundles")
        frames = _group_into_frames(iter_batch_rows(batches), frame_bytes)
        for first_frame in frames:
            bundle_name = f"{uuid.uuid4().hex}{suffix}"
            arrow_fs.create_dir(path)
            with arrow_fs.open_output_stream(
                f"{path}/{bundle_name}", compression=None
            ) as file:
                yield from _write_bundle(
                    file, bundle_name, chain([first_frame], frames), bundle_bytes
                )

    index_df = records_df.select("record_id", "record").mapInArrow(
        write_partition, INDEX_SCHEMA
    )
    index_df.write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return an archive's index of record locations."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_bundles(index_df: DataFrame, folder: str) -> DataFrame:
    """Return the ``record`` for each given index row, reading only the frames needed."""
    spark = index_df.sparkSession
    folder = filesystem.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, path = _resolve_filesystem(f"{folder}/bundles")
        for bundle_name, index_entries in groupby(
            iter_batch_rows(batches), itemgetter(0)
        ):
            with arrow_fs.open_input_file(f"{path}/{bundle_name}") as file:
                yield from _read_bundle(file, index_entries)

    frame_group = floor(col("frame") / FRAMES_PER_READ)
    return (
        index_df.select("bundle", "frame", "offset", "length")
        .repartition(get_shuffle_partitions(spark), "bundle", frame_group)
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_partition, "record binary")
    )


def read_frame_offsets(file: pa.NativeFile) -> list[int]:
    """Read the seek table; return each frame's start offset and the last frame's end offset."""
    footer_bytes = struct.calcsize(_FOOTER_FORMAT)
    file.seek(-footer_bytes, os.SEEK_END)
    frame_count, flags, magic = struct.unpack(_FOOTER_FORMAT, file.read(footer_bytes))
    if magic != SEEKABLE_MAGIC or flags:
        raise ValueError("the bundle does not end in a seek table")
    table_bytes = frame_count * struct.calcsize(_ENTRY_FORMAT)
    file.seek(-footer_bytes - table_bytes, os.SEEK_END)
    entries = struct.iter_unpack(_ENTRY_FORMAT, file.read(table_bytes))
    return list(
        accumulate((compressed_size for compressed_size, _ in entries), initial=0)
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def _group_into_frames(
    rows: Iterator[tuple[str, bytes]], frame_bytes: int
) -> Iterator[list[tuple]]:
    frame, size = [], 0
    for row in rows:
        frame.append(row)
        size += len(row[1])
        if size >= frame_bytes:
            yield frame
            frame, size = [], 0
    if frame:
        yield frame


def _write_bundle(
    file: pa.NativeFile,
    bundle_name: str,
    frames: Iterator[list[tuple]],
    bundle_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write frames until the bundle is full, and yield their index rows."""
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    seek_table = []
    for frame_index, frame in enumerate(frames):
        record_ids, records = zip(*frame)
        lengths = [len(record) for record in records]
        compressed_size = file.write(compressor.compress(b"".join(records)))
        seek_table.append(struct.pack(_ENTRY_FORMAT, compressed_size, sum(lengths)))
        yield pa.record_batch(
            {
                "record_id": pa.array(record_ids, pa.string()),
                "bundle": [bundle_name] * len(record_ids),
                "frame": [frame_index] * len(record_ids),
                "offset": list(accumulate(lengths[:-1], initial=0)),
                "length": lengths,
            }
        )
        if file.tell() >= bundle_bytes:
            break
    payload = b"".join(seek_table) + struct.pack(
        _FOOTER_FORMAT, len(seek_table), 0, SEEKABLE_MAGIC
    )
    file.write(struct.pack(_HEADER_FORMAT, SKIPPABLE_MAGIC, len(payload)) + payload)


def _read_bundle(
    file: pa.NativeFile, index_entries: Iterator[tuple]
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()
    frame_offsets = read_frame_offsets(file)
    for frame_index, frame_entries in groupby(index_entries, itemgetter(1)):
        file.seek(frame_offsets[frame_index])
        payload = decompressor.decompress(
            file.read(frame_offsets[frame_index + 1] - frame_offsets[frame_index])
        )
        records = [
            payload[offset : offset + length] for _, _, offset, length in frame_entries
        ]
        yield pa.record_batch({"record": records})
