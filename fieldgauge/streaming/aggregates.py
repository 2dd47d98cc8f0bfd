"""Running aggregations over streams.

These jobs use no watermark: late rows are always counted, so results never depend on micro-batch
boundaries. The trade-off is that state, one small row per key, is never evicted.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count_if,
    flatten,
    get,
    hour,
    lit,
    make_dt_interval,
    nanvl,
    row_number,
    sort_array,
    struct,
    when,
)

from fieldgauge.functions.names import quote, top_level_column, exclude_names
from fieldgauge.jobs.gates import MIN_ROWS
from fieldgauge.operators.fill import fill_counts, with_fill_rate
from fieldgauge.operators.words import word_counts
from fieldgauge.streaming.running_table import RunningTable


class RunningFillReport(RunningTable):
    """Per-column fill counts by ``group``, cast to string; nulls form their own group."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        group: str,
        exclude: Collection[str] = (),
    ) -> None:
        counts_schema = (
            "column_name string, total_num bigint, unempty_num bigint, fill_rate double"
        )
        super().__init__(
            spark,
            folder,
            [group, "column_name"],
            f"{quote(group)} string, {counts_schema}",
        )
        self.group, self.exclude = group, exclude

    def transform(self, df: DataFrame) -> DataFrame:
        columns = exclude_names(df.columns, [self.group, *self.exclude])
        df = df.withColumn(self.group, top_level_column(self.group).cast("string"))
        return with_fill_rate(fill_counts(df, columns, [self.group]))


class RunningWordCount(RunningTable):
    """Running counts of the comma-separated words in a text column."""

    def __init__(self, spark: SparkSession, folder: str, column: str = "line") -> None:
        super().__init__(spark, folder, ["word"], "word string, count bigint")
        self.column = column

    def transform(self, df: DataFrame) -> DataFrame:
        return word_counts(df, self.column)


class HourlyScores(RunningTable):
    """On-time and late row counts and the mean on-time score, per clock hour of ``scored_at``.

    Rows are deduplicated by ``score_id``. Lateness is based on ``arrived_at``, not processing time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after: timedelta = timedelta(hours=24),
    ) -> None:
        schema = "hour_start timestamp_ntz, row_num bigint, late_num bigint, avg_score double"
        super().__init__(spark, folder, ["hour_start"], schema)
        self.late_after = late_after

    def transform(self, df: DataFrame) -> DataFrame:
        scored_at = col("scored_at")
        is_late = col("late")
        # Avoid date_trunc: it uses the session time zone and would shift hours in a DST gap.
        midnight = scored_at.cast("date").cast("timestamp_ntz")
        scores_df = df.filter(scored_at.isNotNull()).select(
            "score_id",
            (midnight + make_dt_interval(hours=hour(scored_at))).alias("hour_start"),
            (col("arrived_at") > scored_at + lit(self.late_after)).alias("late"),
            nanvl("score", lit(None)).alias("score"),
        )
        return (
            scores_df.dropDuplicates(["score_id"])
            .groupBy("hour_start")
            .agg(
                count_if(~is_late).alias("row_num"),
                count_if(is_late).alias("late_num"),
                avg(when(~is_late, col("score"))).alias("avg_score"),
            )
        )


class PartitionReadiness(RunningTable):
    """Row count per combination of ``keys``, cast to string, and when it reached ``min_rows``.

    ``ready_at`` is the ``min_rows``-th earliest load time. Only that many timestamps are kept per
    key, and each task applies this limit before the shuffle, so hot keys add no extra cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Collection[str],
        loaded_at: str = "loaded_at",
        min_rows: int = MIN_ROWS,
    ) -> None:
        key_schema = ", ".join(f"{quote(key)} string" for key in keys)
        schema = f"{key_schema}, row_count bigint, earliest array<timestamp_ntz>"
        super().__init__(spark, folder, list(keys), schema)
        self.loaded_at = loaded_at
        self.min_rows = min_rows

    def transform(self, df: DataFrame) -> DataFrame:
        key = struct(
            *[top_level_column(name).cast("string").alias(name) for name in self.keys]
        )
        load_time = top_level_column(self.loaded_at).cast("timestamp_ntz")
        return df.select(key.alias("key"), load_time.alias("time"))

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("key").orderBy(asc_nulls_last("time"))
        )
        earliest_df = batch_df.withColumn("place", rank).filter(
            col("place") <= self.min_rows
        )
        times_df = earliest_df.selectExpr("key", "0L", "array(time)")
        counts_df = batch_df.groupBy("key").count().selectExpr("key", "count", "NULL")
        stored_df = self.stored_rows(only=counts_df.select("key"))
        stored_df = stored_df.select(
            struct(*map(quote, self.keys)), "row_count", "earliest"
        )
        union_df = (
            times_df.union(counts_df)
            .union(stored_df)
            .toDF("key", "row_count", "earliest")
        )
        earliest = F.slice(
            sort_array(flatten(collect_list("earliest"))), 1, self.min_rows
        )
        merged_df = union_df.groupBy("key").agg(
            F.sum("row_count").alias("row_count"), earliest.alias("earliest")
        )
        return merged_df.select("key.*", "row_count", "earliest")

    def result(self) -> DataFrame:
        return self.stored_rows().select(
            *map(quote, self.keys),
            "row_count",
            (col("row_count") >= self.min_rows).alias("ready"),
            get("earliest", self.min_rows - 1).alias("ready_at"),
        )
