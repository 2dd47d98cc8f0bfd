"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

Records are built and parsed in Spark SQL; :mod:`fieldgauge.llm.bundles` handles storage.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    sha2,
    str_to_map,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    when,
)

from fieldgauge.frames import evaluate_once, join_skewed_aggregate
from fieldgauge.functions.names import top_level_column
from fieldgauge.llm.bundles import read_bundles, read_index, write_bundles
from fieldgauge.llm.documents import text_bytes
from fieldgauge.workspace import ScratchSpace

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Placeholder for a null URL, since every record requires a target URI.
NO_URL = "about:invalid"

_LINE_END = "\r\n"
_BLOCK_END = b"\r\n\r\n"


def write_warc(
    pages_df: DataFrame,
    archive_dir: str,
    id_column: str = "page_id",
    url_column: str = "url",
    content_column: str = "html",
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    frame_bytes: int = 2**18,
    bundle_bytes: int = 2**30,
) -> DataFrame:
    """Write one WARC record per row to a new directory and return the archive index.

    The payload is the UTF-8 encoded content, or empty if the content is null. Identical payloads
    of at least ``min_revisit_bytes`` are deduplicated: the page with the largest integer id is
    stored as a response and the others as revisits of it, with null ids sorting lowest. Record ids
    are derived from the page id, URL and payload, so duplicate rows produce identical records.
    Line breaks in URLs are percent-encoded. Empty input produces an empty index and no bundles.
    """
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads_df = (
        pages_df.select(
            top_level_column(id_column).cast("long").alias("page_id"),
            top_level_column(url_column).cast("string").alias("url"),
            text_bytes(content_column).alias("payload"),
        )
        .withColumn("digest", sha1("payload"))
        .withColumn("record_id", _build_record_id())
    )
    originals_df = (
        payloads_df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max(struct("page_id", "record_id", "url")).alias("original"), count("*"))
        .toDF("digest", "original", "copies")
        .filter("copies > 1")
    )
    with ScratchSpace(pages_df.sparkSession, "warc") as scratch:
        joined_df = payloads_df.join(scratch.store(originals_df), "digest", "left")
        records_df = joined_df.select("record_id", _record(warc_date).alias("record"))
        return write_bundles(
            records_df, archive_dir, ".warc.zst", frame_bytes, bundle_bytes
        )


def read_warc(
    spark: SparkSession, archive_dir: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read an archive's records, optionally filtered by a single-column DataFrame of record ids.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``captured_at``, ``payload`` (null
    for revisits), ``payload_bytes`` and ``payload_digest`` as declared in the headers, and, for
    revisits, ``refers_to_record`` and ``refers_to_page``. Unknown ids are ignored.
    """
    index_df = read_index(spark, archive_dir)
    if record_ids is not None:
        index_df = index_df.join(record_ids.toDF("record_id"), "record_id", "semi")
    parsed_df = _parse_header_block(
        read_bundles(index_df, archive_dir).toDF("rest"), "warc"
    )
    parsed_df = _parse_header_block(parsed_df, "http")
    warc_headers = col("warc")
    content_length = col("http")["Content-Length"].cast("long")
    is_response = warc_headers["WARC-Type"] == "response"
    return parsed_df.select(
        warc_headers["WARC-Record-ID"].alias("record_id"),
        warc_headers["WARC-Type"].alias("record_type"),
        warc_headers["Page-ID"].cast("long").alias("page_id"),
        nullif(warc_headers["WARC-Target-URI"], lit(NO_URL)).alias("url"),
        warc_headers["WARC-Date"].cast("timestamp").alias("captured_at"),
        when(is_response, substring("rest", 1, content_length.cast("int"))).alias(
            "payload"
        ),
        content_length.alias("payload_bytes"),
        substring_index(warc_headers["WARC-Payload-Digest"], ":", -1).alias(
            "payload_digest"
        ),
        warc_headers["WARC-Refers-To"].alias("refers_to_record"),
        warc_headers["Refers-To-Page-ID"].cast("long").alias("refers_to_page"),
    )


def resolve_revisits(records_df: DataFrame, column: str = "payload") -> DataFrame:
    """Populate ``column`` in each revisit record from the response it references.

    The value is null if the referenced response is missing from the input.
    """
    responses_df = records_df.filter("record_type = 'response'")
    originals_df = responses_df.select(
        col("record_id").alias("refers_to_record"), column
    ).distinct()
    revisits_df = records_df.filter("record_type = 'revisit'").drop(column)
    return responses_df.unionByName(
        join_skewed_aggregate(revisits_df, originals_df, "refers_to_record", "left")
    )


def _build_record_id() -> Column:
    """Return a name-based UUID (version 8), enclosed in angle brackets as WARC requires."""
    hex_digest = sha2(to_json(struct("page_id", "url", "digest")), 256)
    return regexp_replace(
        hex_digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _record(warc_date: str) -> Column:
    original = col("original")
    payload = col("payload")
    is_revisit = original.isNotNull() & ~original.page_id.eqNullSafe(col("page_id"))
    http_headers = _build_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length(payload),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(payload)
    warc_headers = _build_header_block(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": lit(warc_date),
            "WARC-Target-URI": _escape_header_url(col("url")),
            "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, original.record_id),
            "WARC-Refers-To-Target-URI": when(
                is_revisit, _escape_header_url(original.url)
            ),
            "Page-ID": col("page_id"),
            "Refers-To-Page-ID": when(is_revisit, original.page_id),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": length(http_headers) + length(body),
        },
    )
    return concat(warc_headers, http_headers, body, lit(_BLOCK_END))


def _build_header_block(start_line: str, headers: dict[str, Column]) -> Column:
    """Serialize a header block to bytes, omitting headers with null values."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    ]
    header_text = concat_ws(_LINE_END, lit(start_line), *lines)
    return concat(header_text.cast("binary"), lit(_BLOCK_END))


def _escape_header_url(url: Column) -> Column:
    escaped = replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    return coalesce(make_valid_utf8(escaped), lit(NO_URL))


def _parse_header_block(df: DataFrame, output_column: str) -> DataFrame:
    """Parse the leading header block of ``rest`` into a map column and strip it from ``rest``."""
    header_text = substring_index(col("rest").cast("string"), _BLOCK_END.decode(), 1)
    body_start = octet_length(output_column) + len(_BLOCK_END) + 1
    headers = str_to_map(output_column, lit(_LINE_END), lit(": "))
    return df.withColumn(output_column, evaluate_once(header_text)).withColumns(
        {"rest": substr("rest", body_start), output_column: headers}
    )
