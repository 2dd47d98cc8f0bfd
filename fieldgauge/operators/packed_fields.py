"""Fill rates of fields embedded in a string column, as JSON or as 'key:value' pairs.

Fields are discovered from the data and represented as rows rather than columns, so there is no
limit on their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    posexplode,
    size,
    split,
    split_part,
    struct,
    substring_index,
    transform,
    when,
)

from fieldgauge.functions.json_objects import (
    deduplicate_members,
    member_key,
    member_kind,
    with_json_members,
)
from fieldgauge.functions.names import top_level_column

JSON_KINDS = ("array", "boolean", "null", "number", "object", "string")


def profile_json_fields(lines: DataFrame, column: str) -> DataFrame:
    """Report the frequency and value types of each top-level key in lines that are JSON objects.

    ``total_num`` counts the objects, ``present_num`` those with the key, and ``unempty_num`` those
    in which its value is not JSON null.
    """
    objects = with_json_members(lines, "_members", top_level_column(column))
    # Append a null sentinel to each object; its group counts the objects without a second parse.
    members_with_sentinel = concat(
        deduplicate_members(col("_members")), array(lit(None))
    )
    members = objects.select(explode(members_with_sentinel).alias("member"))
    member = col("member")
    kind_counts = members.groupBy(
        member_key(member).alias("field_name"), member_kind(member).alias("kind")
    ).count()
    observed_kinds = [when(bool_or(col("kind") == kind), kind) for kind in JSON_KINDS]
    # Both branches filter inside an aggregate. A WHERE predicate would be pushed below the
    # shuffle and prevent exchange reuse.
    total_objects = kind_counts.selectExpr(
        "sum(count) FILTER (WHERE field_name IS NULL)"
    ).scalar()
    return (
        kind_counts.groupBy("field_name")
        .agg(
            expr("sum(count) FILTER (WHERE field_name IS NOT NULL) AS present_num"),
            expr("sum(if(kind = 'null', 0, count)) AS unempty_num"),
            concat_ws(",", *observed_kinds).alias("kinds"),
        )
        .filter(col("present_num").isNotNull())
        .select(
            "field_name",
            total_objects.alias("total_num"),
            "present_num",
            "unempty_num",
            "kinds",
        )
    )


def profile_attributes(table: DataFrame, column: str) -> DataFrame:
    """Report presence, fill rate and distinct count for each key of a 'key:value;key:value' column.

    Entries without a key are ignored, as is anything after a second colon. A row that repeats a
    key counts once. Keys are deduplicated within the row to avoid shuffling a row ID.
    """

    def parse_pair(entry: Column) -> Column:
        value = split_part(entry, lit(":"), lit(2))
        return struct(substring_index(entry, ":", 1).alias("key"), value.alias("value"))

    parsed = table.select(
        transform(split(top_level_column(column), ";"), parse_pair).alias("pairs")
    )
    parsed = parsed.withColumn(
        "filled", F.filter("pairs", lambda pair: pair.value != "")
    )
    # Build three key arrays, with one element per value, per filled key and per present key.
    parsed = parsed.select(
        col("filled.key").alias("value_keys"),
        col("filled.value").alias("values"),
        array_distinct("filled.key").alias("filled_keys"),
        array_distinct("pairs.key").alias("present_keys"),
    )
    exploded = parsed.select(
        "values",
        (size("values") + size("filled_keys")).alias("present_from"),
        posexplode(concat("value_keys", "filled_keys", "present_keys")).alias(
            "at", "attr_key"
        ),
    )
    is_present = col("at") >= col("present_from")
    value_counts = (
        exploded.filter(col("attr_key") != "")
        .groupBy("attr_key", get("values", "at").alias("value"))
        .agg(
            count_if(is_present).alias("present"), count_if(~is_present).alias("others")
        )
    )
    filled_row_count = when(col("value").isNull(), col("others"))
    key_stats = value_counts.groupBy("attr_key").agg(
        F.sum("present").alias("present_num"),
        F.sum(filled_row_count).alias("unempty_num"),
        count("value").alias("distinct_num"),
    )
    total_rows = table.agg(count("*")).scalar().alias("total_num")
    return key_stats.select(
        "attr_key", total_rows, "present_num", "unempty_num", "distinct_num"
    ).withColumn("fill_rate", col("unempty_num") / col("total_num"))
