"""Count words and values in folders of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldgauge.frames import create_local_dataframe
from fieldgauge.functions.measures import checked_int
from fieldgauge.operators.values import count_first_column_values
from fieldgauge.operators.words import word_counts
from fieldgauge.sources.files import read_files, read_if_exists, replace_files


def count_words(
    spark: SparkSession,
    source: str,
    target: str,
    file_format: str,
    delimiter: str = ",",
) -> DataFrame:
    """Count the words in the first column of ``source``, overwrite ``target``, and return it.

    The output uses the input's format: '(word,count)' lines for text, returned as ``line``, and
    otherwise the columns ``word`` and a 32-bit ``count``.
    """
    lines_df = read_files(spark, source, file_format)
    counts_df = word_counts(lines_df, lines_df.columns[0], delimiter)
    if file_format == "text":
        output_df = counts_df.selectExpr("concat('(', word, ',', count, ')') AS line")
    else:
        output_df = counts_df.withColumn("count", checked_int(col("count")))
    return replace_files(output_df, target, file_format)


def count_values(spark: SparkSession, source: str, file_format: str) -> DataFrame:
    """Return value counts for the first column of ``source``, or no rows if the path is missing."""
    df = read_if_exists(spark, source, file_format)
    return count_first_column_values(
        create_local_dataframe(spark, [], "value string") if df is None else df
    )
