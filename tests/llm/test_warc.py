"""Tests for WARC bundles: exact round trips, the file format and single-record reads."""

import io
import struct
from collections import Counter

import pytest
import zstandard

from fieldgauge.llm.bundles import (
    SEEKABLE_MAGIC,
    SKIPPABLE_MAGIC,
    read_frame_offsets,
    read_index,
)
from fieldgauge.llm.warc import read_warc, resolve_revisits, write_warc
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import collect_sorted_rows, collect_row_counts

PAGE_SCHEMA = "page_id long, url string, html string"
AT_LIMIT, BELOW_LIMIT = "é" * 500, "x" * 999

# Synthetic test data: one URL attempts header injection, and one payload mimics a WARC record.
ROWS = [
    (1, "http://a.example/1", AT_LIMIT),
    (3, "http://a.example/é: 3", AT_LIMIT),
    (3, "http://a.example/é: 3", AT_LIMIT),
    (None, None, AT_LIMIT),
    (4, "http://b.example/\r\nWARC-Type: revisit", BELOW_LIMIT),
    (5, "", BELOW_LIMIT),
    (6, None, None),
    (7, "http://c.example/", ""),
    (8, "http://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"),
    (9, "http://e.example/", prose("long", 100_000)),
    *[
        (page_id, f"http://f.example/{page_id}", prose(page_id, 200))
        for page_id in range(10, 90)
    ],
]


@pytest.fixture(scope="module")
def archive(frame, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    pages = with_conflicting_columns(frame(PAGE_SCHEMA, ROWS)).coalesce(2)
    write_warc(pages, str(archive_dir), frame_bytes=4000, bundle_bytes=10_000)
    return archive_dir


def test_all_payloads_round_trip(spark, archive):
    records = resolve_revisits(read_warc(spark, str(archive)))
    assert collect_row_counts(records.select("page_id", "url", "payload")) == Counter(
        (page_id, url and url.replace("\r\n", "%0D%0A"), (html or "").encode())
        for page_id, url, html in ROWS
    )


def test_only_large_duplicate_payloads_become_revisit_records(spark, archive):
    revisits = read_warc(spark, str(archive)).filter("record_type = 'revisit'")
    assert collect_sorted_rows(
        revisits.select("page_id", "refers_to_page", "payload_bytes", "payload")
    ) == [
        (None, 3, 1000, None),
        (1, 3, 1000, None),
    ]


def test_bundles_are_valid_zstandard_with_warc_records_and_seek_table(archive):
    paths = list(archive.glob("bundles/*.warc.zst"))
    n_records = 0
    for path in paths:
        data = path.read_bytes()
        seek_table = data[read_frame_offsets(io.BytesIO(data))[-1] :]
        assert struct.unpack("<II", seek_table[:8]) == (
            SKIPPABLE_MAGIC,
            len(seek_table) - 8,
        )
        assert struct.unpack("<I", seek_table[-4:]) == (SEEKABLE_MAGIC,)
        remaining = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            content_length = int(header.rpartition(b"Content-Length: ")[2])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[content_length:][:4] == b"\r\n\r\n"
            )
            remaining = remaining[content_length + 4 :]
            n_records = n_records + 1
    assert len(paths) > 2 and n_records == len(ROWS)


def test_single_record_lookup_reads_only_its_frame(spark, frame, tmp_path):
    archive_dir = tmp_path / "archive"
    index = write_warc(
        frame(PAGE_SCHEMA, ROWS[10:]).coalesce(1), str(archive_dir), frame_bytes=4000
    )
    entry = index.filter("frame = 2 AND offset > 0").first()
    # Simulate corruption: zero out the earlier frames and add an orphan file from a failed task.
    path = archive_dir / "bundles" / entry.bundle
    data = path.read_bytes()
    frame_offset = read_frame_offsets(io.BytesIO(data))[2]
    path.write_bytes(bytes(frame_offset) + data[frame_offset:])
    (archive_dir / "bundles" / "lost.warc.zst").write_bytes(data[:100])
    requested_ids = frame("id string", [entry.record_id, "<urn:uuid:unknown>"])
    (record,) = read_warc(spark, str(archive_dir), requested_ids).collect()
    assert record.payload == prose(record.page_id, 200).encode()


def test_empty_table_and_existing_directory(spark, frame, tmp_path):
    archive_dir = str(tmp_path / "archive")
    write_warc(frame(PAGE_SCHEMA, []), archive_dir)
    assert (
        read_index(spark, archive_dir).count()
        == read_warc(spark, archive_dir).count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_warc(frame(PAGE_SCHEMA, []), archive_dir)
