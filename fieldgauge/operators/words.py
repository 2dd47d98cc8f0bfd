"""Word counts over delimited text, tokenized by :func:`fieldgauge.functions.text.split_words`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count_if,
    desc,
    explode,
    posexplode,
    row_number,
    size,
)

from fieldgauge.frames import create_local_dataframe
from fieldgauge.functions.names import top_level_column
from fieldgauge.functions.text import split_words


def words_of(df: DataFrame, column: str, delimiter: str = ",") -> DataFrame:
    """Cast a column to string and explode it into one ``word`` row per occurrence."""
    text = top_level_column(column).cast("string")
    return df.select(explode(split_words(text, delimiter)).alias("word"))


def word_counts(df: DataFrame, column: str, delimiter: str = ",") -> DataFrame:
    """Return ``word`` and ``count`` for batch or streaming input, using map-side aggregation."""
    return words_of(df, column, delimiter).groupBy("word").count()


def count_words_in_texts(
    spark: SparkSession, texts: Iterable[str | None], delimiter: str = ","
) -> DataFrame:
    """Count the words in an in-memory collection of strings."""
    lines_df = create_local_dataframe(spark, ([text] for text in texts), "line string")
    return word_counts(lines_df, "line", delimiter)


def get_top_words(
    df: DataFrame, column: str, group: Column, limit: int = 10
) -> DataFrame:
    """Return each group's most frequent words and the number of lines containing each word.

    Ties are broken by word. Each line is exploded into its words followed by its distinct words,
    so one aggregation with a map-side combine computes both counts without shuffling line IDs.
    The rank limit is pushed down to each task before the final ranking.
    """
    tokenized_df = df.select(
        group, split_words(top_level_column(column)).alias("words")
    )
    group_key = top_level_column(tokenized_df.columns[0])
    exploded_df = tokenized_df.withColumn("word_num", size("words")).select(
        group_key,
        "word_num",
        posexplode(concat("words", array_distinct("words"))).alias("position", "word"),
    )
    is_occurrence = col("position") < col("word_num")
    counts_df = exploded_df.groupBy(group_key, "word").agg(
        count_if(is_occurrence).alias("count"),
        count_if(~is_occurrence).alias("line_num"),
    )
    rank = row_number().over(
        Window.partitionBy(group_key).orderBy(desc("count"), "word")
    )
    return counts_df.select(
        group_key, rank.alias("rank"), "word", "count", "line_num"
    ).filter(col("rank") <= limit)
