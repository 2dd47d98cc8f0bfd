"""Late-arriving data metrics per partition, used to decide how long a quality gate should wait."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, datediff, regexp_replace, when

from fieldgauge.functions.measures import meets_min_ratio, sum_or_zero
from fieldgauge.functions.names import top_level_column


def summarize_late_arrivals(
    df: DataFrame,
    partition_column: str,
    loaded_at_column: str,
    min_ratio: Fraction = Fraction(99, 100),
) -> DataFrame:
    """Return the row count, late row count and arrival delays for each yyyyMMdd partition.

    A row is late if it was loaded after its partition date. ``settled_after`` is the number of days
    until ``min_ratio`` of the rows had arrived, and ``complete_after`` until all had. Both are null
    if the partition value is not a valid date. The running total is computed over pre-aggregated
    daily counts rather than the input rows.
    """
    partition_key = top_level_column(partition_column)
    delay = col("delay")
    daily_counts_df = df.groupBy(
        partition_key,
        top_level_column(loaded_at_column).cast("date").alias("loaded_on"),
    ).count()
    iso_date = regexp_replace(partition_key, r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")
    partition_date = when(iso_date != partition_key, iso_date.try_cast("date"))
    partition_window = Window.partitionBy(partition_key)
    running_total = F.sum("count").over(
        partition_window.orderBy(asc_nulls_last("loaded_on"))
    )
    progress_df = daily_counts_df.withColumns(
        {
            "delay": datediff("loaded_on", partition_date),
            "settled": meets_min_ratio(
                running_total, F.sum("count").over(partition_window), min_ratio
            ),
        }
    )
    return progress_df.groupBy(partition_key).agg(
        F.sum("count").alias("total_num"),
        sum_or_zero(when(delay > 0, col("count"))).alias("late_num"),
        F.min(when(col("settled"), delay)).alias("settled_after"),
        F.max(delay).alias("complete_after"),
    )
