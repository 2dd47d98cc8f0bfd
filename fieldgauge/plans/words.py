"""Word counts and tokenization for landing zone text, product tags and claim narratives."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldgauge.jobs.counting import count_words
from fieldgauge.jobs.merging import merge_word_counts
from fieldgauge.operators import by_sql, sketches, words
from fieldgauge.plans.warehouse import split_by_arrival_time, read_table, get_table_path
from fieldgauge.workspace import new_folder


def word_count_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in ``word_lines`` and write the result as Parquet."""
    output_path = new_folder(spark, "word_counts")
    return count_words(
        spark, get_table_path(folder, "word_lines"), output_path, "parquet"
    )


def word_count_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in the product tags, a lookup list small enough to collect to the driver."""
    tag_rows = read_table(spark, folder, "policy_type").select("tag_list").collect()
    return words.count_words_in_texts(spark, [row.tag_list for row in tag_rows])


def word_count_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Store word counts through February, then incrementally merge in the remaining lines."""
    lines_df = read_table(spark, folder, "word_lines")
    initial_df, incremental_df = split_by_arrival_time(
        lines_df, "arrived_at", ["2025-03-01"]
    )
    counts_path = new_folder(spark, "word_counts")
    merge_word_counts(initial_df, "until February", counts_path)
    return merge_word_counts(incremental_df, "from March", counts_path)


def top_words_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent words per day."""
    day = col("arrived_at").cast("date").alias("day")
    return words.get_top_words(read_table(spark, folder, "word_lines"), "line", day)


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate counts of the words that make up at least 0.1% of all occurrences."""
    words_df = words.words_of(read_table(spark, folder, "word_lines"), "line")
    return sketches.find_frequent_values(words_df, "word", Fraction(1, 1000))


def line_to_words(
    spark: SparkSession, folder: str, separator: str = r"[,; \t\n]+"
) -> DataFrame:
    """Split each claim narrative on a regular expression and return one row per word."""
    return by_sql.explode_words(
        read_table(spark, folder, "claims"), "claim_id", "narrative", separator
    )
