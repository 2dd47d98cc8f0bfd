"""Parse and summarize raw people data: 'name age ...' lines, JSON lines and a score feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    isnan,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from fieldgauge.frames import evaluate_once
from fieldgauge.functions.json_objects import (
    find_member,
    member_int,
    member_string,
    with_json_members,
)
from fieldgauge.functions.names import quote
from fieldgauge.functions.text import (
    is_integer_string,
    parse_strict_timestamp,
    upper_case,
)
from fieldgauge.operators.delimited import LineFormat

# 'name age', followed by any extra fields. The name may be empty.
PEOPLE_LINE_FORMAT = LineFormat(
    StructType().add("name", "string").add("age", "integer")
)


def count_rejects(lines: DataFrame) -> DataFrame:
    """Count each file's valid lines and rejects by reason, given file_name, line_id and line."""
    age = col("age")
    validation_status = (
        when(age.isNull() | (age == ""), "no_age")
        .when(~is_integer_string(age), "bad_age")
        .when(age.try_cast("int").isNull(), "overflow")
        .otherwise("good")
    )
    statuses = ("good", "no_age", "bad_age", "overflow")
    return (
        lines.withColumn("age", get(PEOPLE_LINE_FORMAT.fields(col("line")), 1))
        .withColumn("verdict", validation_status)
        .groupBy("file_name")
        .agg(
            count("*").alias("line_num"),
            *[
                count_if(col("verdict") == status).alias(f"{status}_num")
                for status in statuses
            ],
            F.min(when(col("verdict") != "good", col("line_id"))).alias(
                "first_bad_line_id"
            ),
        )
    )


def parse_json_people(lines: DataFrame) -> DataFrame:
    """Parse JSON lines, adding ``name``, ``age``, ``updated_at`` and ``is_record`` columns.

    A valid record needs a non-empty string name and a valid yyyy-MM-dd HH:mm:ss timestamp. An age
    that is not a JSON integer becomes null and does not invalidate the record.
    """
    members = {
        key: find_member(col("members"), key) for key in ("name", "age", "timestamp")
    }
    record = struct(
        member_string(members["name"]).alias("name"),
        member_int(members["age"]).alias("age"),
        parse_strict_timestamp(member_string(members["timestamp"])).alias("updated_at"),
    )
    return (
        with_json_members(lines, "members", col("line"))
        .withColumn("record", record)
        .withColumn("record", evaluate_once(col("record")))
        .select(*map(quote, lines.columns), "record.*")
        .withColumn(
            "is_record", expr("coalesce(name <> '' AND updated_at IS NOT NULL, false)")
        )
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record per name by ``updated_at``, breaking ties by highest ``line_id``."""
    latest = F.max(struct("updated_at", "line_id", "age")).alias("latest")
    return (
        records.groupBy("name")
        .agg(latest)
        .select("name", "latest.age", "latest.updated_at", "latest.line_id")
    )


def summarize_scores(people: DataFrame, scores: DataFrame) -> DataFrame:
    """Count people per upper-cased name, with the count and mean of that name's valid scores.

    Rows with the same ``score_id`` are assumed to be exact duplicates and count once. Both sides
    are pre-aggregated to one row per name, so a common name causes neither join fan-out nor skew.
    """
    name_upper = coalesce(upper_case("name"), lit("")).alias("name_upper")
    person_counts = people.groupBy(name_upper).agg(count("*").alias("person_num"))
    score_stats = (
        scores.filter(col("score").isNotNull() & ~isnan("score"))
        .select("score_id", "name", "score")
        .distinct()
        .groupBy(name_upper)
        .agg(count("*").alias("score_num"), avg("score").alias("avg_score"))
    )
    return person_counts.join(score_stats, "name_upper", "left").fillna(
        0, ["score_num"]
    )
