"""Queries that run the corpus operators with production settings on ``<table>.parquet`` inputs.

Each query takes ``(spark, folder)``. The tables in the folder are ``documents`` (doc_id, text,
lang, source, n_chars), ``labels`` (doc_id, quality), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding). Queries that can be expressed in SQL have a DuckDB equivalent in
``sql/<query>.sql``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha1,
    sha2,
    size,
    struct,
)

from fieldgauge.llm import bpe, warc
from fieldgauge.llm.jaccard_join import jaccard_components
from fieldgauge.llm.language_id import fit_language_model, identify_languages
from fieldgauge.llm.licenses import scan_licenses
from fieldgauge.llm.mixing import MixPlan, round_robin_weights, mix_sources
from fieldgauge.llm.quality_model import QualityModel, fit_quality_model, score_quality
from fieldgauge.llm.quality_rules import STATISTICS, apply_quality_rules
from fieldgauge.llm.substring_dedup import remove_repeated_text
from fieldgauge.llm.top_k import quantize, top_k_inner_products
from fieldgauge.llm.vocabulary import Vocabulary
from fieldgauge.plans.warehouse import read_table
from fieldgauge.workspace import materialize, new_folder

# Below 0.5 to favour recall: dropping a good document is worse than keeping a borderline one.
QUALITY_THRESHOLD = 0.3

RANK_FILE = "byte_bpe_50k.tiktoken"


def detect_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language, cosine similarity and low-confidence flag."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.filter(~held_out()))
    return identify_languages(docs, model).select(
        "doc_id",
        held_out(),
        col("nearest_language").alias("lang_pred"),
        col("cosine").alias("score"),
        "rejected",
    )


def archive_and_describe_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC, read them back, and return each page's payload size and digest."""
    archive_path = new_folder(spark, "warc")
    warc.write_warc(read_table(spark, folder, "pages"), archive_path)
    payload_summary = struct(
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    record_columns = (
        "record_id",
        "record_type",
        "page_id",
        "refers_to_record",
        "refers_to_page",
    )
    records = warc.read_warc(spark, archive_path).select(
        *record_columns, payload_summary.alias("found")
    )
    return warc.resolve_revisits(materialize(records, "warc_records"), "found").select(
        "page_id", "found.*", "record_type", col("refers_to_page").alias("refers_to")
    )


def evaluate_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document against the text statistics and per-source boilerplate rules."""
    evaluated_docs = apply_quality_rules(read_table(spark, folder, "documents"))
    return evaluated_docs.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    scored_docs = score_quality(
        read_table(spark, folder, "documents"), train_quality_classifier(spark, folder)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored_docs.select(
        "doc_id", held_out(), "score", predicted.alias("predicted")
    )


def find_license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses named or quoted in each document, with their locations."""
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id", "licenses", size("notices").alias("n_notices"), "notices"
    )


def find_nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 inner product matches for every 20th vector, quantizing vectors to 1/64."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    top_matches = top_k_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)
    return top_matches.withColumnRenamed("match_id", "vec_id")


def find_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose 3-word shingle sets have a Jaccard similarity of at least 0.9."""
    docs = read_table(spark, folder, "documents")
    components = jaccard_components(docs, threshold=0.9, shingle_words=3)
    return components.select("doc_id", "n_shingles", "component_id")


def deduplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove paragraphs and passages that already occur in an earlier document."""
    deduplicated_docs = remove_repeated_text(read_table(spark, folder, "documents"))
    return deduplicated_docs.select(
        "doc_id", col("clean_text").alias("text"), "n_removed_words", "removed"
    )


def compute_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    usage = plan_training_mix(read_table(spark, folder, "documents")).usage()
    return usage.selectExpr(
        "id AS doc_id", "size", "source_size", "target", "taken", "source"
    )


def compute_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and decoded bytes."""
    vocabulary = load_vocabulary()
    id_bytes_vocabulary = Vocabulary(
        [rank.to_bytes(4, "little") for rank in range(len(vocabulary.tokens))]
    )
    token_ids = col("token_ids")
    return bpe.encode(read_table(spark, folder, "documents"), vocabulary).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(bpe.decode(token_ids, id_bytes_vocabulary), 256).alias("ids_sha256"),
        sha2(bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def held_out() -> Column:
    """Flag the 20% of documents held out from all model training; null ids are always held out."""
    hash_bucket = crc32(col("doc_id").cast("string")) % 5
    return coalesce(hash_bucket == 0, lit(True)).alias("held_out")


def train_quality_classifier(spark: SparkSession, folder: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents that are not held out."""
    labels = read_table(spark, folder, "labels").filter(~held_out())
    return fit_quality_model(read_table(spark, folder, "documents"), labels)


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, with round-robin weights 3, 1, 2 and up to 2 epochs."""
    return mix_sources(docs, round_robin_weights([3, 1, 2]), budget=1.5, max_epochs=2)


def load_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the tokenizer's rank file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_rank_file(
        Path(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
