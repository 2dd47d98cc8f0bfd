"""Analyses of the people files and user score feed in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldgauge.frames import prepend_literal_columns
from fieldgauge.functions.aggregates import Aggregate
from fieldgauge.jobs.merging import merge_people
from fieldgauge.operators import by_sql, packed_fields, people
from fieldgauge.plans.warehouse import split_by_arrival_time, read_table
from fieldgauge.workspace import new_folder

FINITE_COUNT = Aggregate(
    arguments="x double",
    state="n bigint",
    returns="bigint",
    start="n = 0;",
    update="if (Double.isFinite(x)) n += 1;",
    merge="n += other_n;",
    finish="return n;",
)

# The min and max are excluded from the running sum rather than subtracted afterwards, because
# adding a large outlier would destroy the floating-point precision of the other values.
TRIMMED_MEAN = Aggregate(
    arguments="x double",
    state="n bigint, low double, high double, middle double",
    returns="double",
    start="n = 0; low = 0; high = 0; middle = 0;",
    update="""
        if (Double.isFinite(x)) {
          if (n > 1) middle += Math.max(low, Math.min(high, x));
          if (n == 0 || x < low) low = x;
          if (n == 0 || x > high) high = x;
          n += 1;
        }
    """,
    merge="""
        for (int i = 0; i < Math.min(other_n, 2L); i++) {
          double x = i == 0 ? other_low : other_high;
          if (n + i > 1) middle += Math.max(low, Math.min(high, x));
          if (n + i == 0 || x < low) low = x;
          if (n + i == 0 || x > high) high = x;
        }
        n += other_n;
        middle += other_middle;
    """,
    finish="return n < 3 ? Double.NaN : middle / (n - 2);",
)


def suffix_names(spark: SparkSession, folder: str, suffix: str = "_tag") -> DataFrame:
    """Append a suffix to the name in every score row."""
    return by_sql.append_name_suffix(read_table(spark, folder, "user_scores"), suffix)


def row_count_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Count score rows per name."""
    return by_sql.count_rows_per_name(read_table(spark, folder, "user_scores"))


def mean_score_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean score per name."""
    return by_sql.mean_score_per_name(read_table(spark, folder, "user_scores"))


def caller_defined_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and trimmed mean of finite scores per name, overall and on empty input."""
    scores_df = read_table(spark, folder, "user_scores")
    aggregates = {"score_num": FINITE_COUNT, "trimmed_mean": TRIMMED_MEAN}

    def aggregate_scores(level: str, df: DataFrame, *group_by: str) -> DataFrame:
        return prepend_literal_columns(
            by_sql.apply_aggregates(df, aggregates, "score", group_by), level=level
        )

    totals_df = aggregate_scores("all", scores_df).union(
        aggregate_scores("none", scores_df.filter("false"))
    )
    return aggregate_scores("name", scores_df, "name").unionByName(
        totals_df, allowMissingColumns=True
    )


def pairs_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each score's attributes into one row per 'key:value' pair."""
    return by_sql.explode_pairs(
        read_table(spark, folder, "user_scores"), "score_id", "attrs"
    )


def attribute_key_saturation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fill rate of each key in the score attributes."""
    return packed_fields.profile_attributes(
        read_table(spark, folder, "user_scores"), "attrs"
    )


def json_field_saturation(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fill rate and value types of each field in the raw JSON lines."""
    return packed_fields.profile_json_fields(
        read_table(spark, folder, "people_json"), "line"
    )


def people_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines that a load would reject, by file and rejection reason."""
    return people.count_rejects(read_table(spark, folder, "people_lines"))


def people_score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize people and their mean score per uppercase name."""
    valid_df = people.PEOPLE_LINE_FORMAT.good_records(
        read_table(spark, folder, "people_lines")
    )
    return people.summarize_scores(valid_df, read_table(spark, folder, "user_scores"))


def people_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert three monthly batches of JSON lines and return the latest record per name."""
    lines_df = read_table(spark, folder, "people_json")
    january_df, february_df, remaining_df = split_by_arrival_time(
        lines_df, "arrived_at", ["2025-02-01", "2025-03-01"]
    )
    output_paths = new_folder(spark, "people"), new_folder(spark, "people_quarantine")
    merge_people(january_df, "until January", *output_paths)
    merge_people(february_df, "February", *output_paths)
    return merge_people(remaining_df, "from March", *output_paths)
