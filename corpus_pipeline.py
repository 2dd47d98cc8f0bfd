"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last return exactly the columns of
``documents``. Every stage handles empty input. Stages that send text to Python workers lower the
session's Arrow batch size, unless it is already configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, when

from fieldgauge.llm import bpe, queries
from fieldgauge.llm.jaccard_join import drop_near_duplicates
from fieldgauge.llm.memory import set_default_arrow_batch_limit
from fieldgauge.llm.quality_model import score_quality
from fieldgauge.llm.substring_dedup import remove_repeated_text
from fieldgauge.plans.warehouse import read_table
from fieldgauge.workspace import ScratchSpace

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Null text is scored as an empty string."""
    set_default_arrow_batch_limit(spark)
    scored_df = score_quality(docs, queries.train_quality_classifier(spark, sf_dir))
    return scored_df.filter(col("score") >= queries.QUALITY_THRESHOLD).select(COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping each group's lowest id."""
    set_default_arrow_batch_limit(spark)
    return drop_near_duplicates(docs.select(COLUMNS), threshold=0.8, shingle_words=5)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings seen in earlier documents, and drop any documents this leaves empty."""
    set_default_arrow_batch_limit(spark)
    is_modified = col("n_removed_words") > 0
    clean_text = col("clean_text")
    length = when(is_modified, F.length(clean_text)).otherwise(col("n_chars"))
    deduped_df = remove_repeated_text(docs).filter(~is_modified | (clean_text != ""))
    return deduped_df.withColumns({"text": clean_text, "n_chars": length}).select(
        COLUMNS
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and order documents according to the training mix, dropping those with no words."""
    mixed_df = queries.plan_training_mix(docs.select(COLUMNS)).documents()
    return mixed_df.orderBy("slot", "offset").select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and flag whether it round-trips, treating null as empty."""
    set_default_arrow_batch_limit(spark)
    vocabulary = queries.load_vocabulary()
    decoded = bpe.decode(col("token_ids"), vocabulary).cast("string")
    return bpe.encode(docs, vocabulary).select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (decoded == coalesce("text", lit(""))).alias("round_trips"),
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_text),
    ("source_mixing", mix_to_weights),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = PIPELINE_STAGES
    with ScratchSpace(spark, "corpus") as scratch:
        for _, stage in preprocessing_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return scratch.keep(final_stage(spark, docs, sf_dir))
