"""Strict parsing of JSON Lines data with one object per line.

Spark's parser is lenient: it accepts single quotes, NaN and trailing content after the first value.
Profiling must treat such lines as malformed, or it would report data that other parsers reject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    concat,
    explode,
    from_json,
    get,
    instr,
    json_array_length,
    left,
    length,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    size,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DataType, MapType, StringType, StructType

STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG = "s"


def with_json_object(
    df: DataFrame, output_col: str, line: Column, schema: DataType
) -> DataFrame:
    """Parse ``line`` into a struct or map column; null unless it is exactly one JSON object.

    To detect trailing content, the line is parsed wrapped in braces and, if anything could follow
    its object, also wrapped in brackets. Trailing content can close at most one of the two.
    Only syntax errors make a line malformed: values that do not match their field type are ignored.
    """

    def parse_envelope(object_schema: DataType) -> Column:
        return from_json(
            concat(lit('{"object":'), line, lit("}")),
            StructType().add("object", object_schema).add("error", StringType()),
            {**STRICT_OPTIONS, "columnNameOfCorruptRecord": "error"},
        )

    def unwrap_if_valid(envelope: Column) -> Column:
        # With an empty schema, only a syntax error marks the record as corrupt.
        well_formed = (
            envelope.error.isNull() | parse_envelope(StructType()).error.isNull()
        )
        return when(well_formed, envelope.object)

    is_flat = line.startswith("{") & (instr(line, "}") == length(line))
    json_array = concat(lit("["), line, lit("]"))
    is_single_value = is_flat | (json_array_length(json_array) == 1)
    envelopes = array(when(is_single_value, parse_envelope(schema)))
    return df.withColumn(output_col, explode(transform(envelopes, unwrap_if_valid)))


def with_json_members(df: DataFrame, output_col: str, line: Column) -> DataFrame:
    """Add an array column of the JSON object's top-level members; null for a malformed line.

    Access members with the ``member_*`` functions. Every string is tagged before parsing, because
    the string "48" and the number 48 would otherwise be indistinguishable once read as strings.
    """
    tagged = regexp_replace(line, _STRING_TOKEN, f'"{_STRING_TAG}$1"')
    map_type = MapType(StringType(), StringType())
    parsed_df = with_json_object(
        df.withColumn(output_col, tagged), output_col, col(output_col), map_type
    )
    return parsed_df.withColumn(output_col, reverse(map_entries(output_col)))


def find_member(members: Column, key: str) -> Column:
    """Return the member with the given key (the last one if duplicated), or null if absent."""
    return get(
        members, (array_position(members.key, _STRING_TAG + key) - 1).cast("int")
    )


def deduplicate_members(members: Column) -> Column:
    """Deduplicate members by key, keeping the last occurrence in the JSON object."""
    keys = members.key
    deduped = F.filter(
        members, lambda item, index: array_position(keys, item.key) == index + 1
    )
    return when(size(array_distinct(keys)) == size(keys), members).otherwise(deduped)


def member_key(member: Column) -> Column:
    """Return a member's key."""
    return substr(member.key, lit(2))


def member_kind(member: Column) -> Column:
    """Return the JSON type of a member's value: array, boolean, null, number, object or string."""
    first_char = left(member.value, lit(1))
    return (
        when(first_char.isNull(), "null")
        .when(first_char == _STRING_TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def member_string(member: Column) -> Column:
    """Return a member's value if it is a JSON string, else null."""
    return when(member.value.startswith(_STRING_TAG), substr(member.value, lit(2)))


def member_int(member: Column) -> Column:
    """Return a member's value if it is a 32-bit integer (no fraction or exponent), else null."""
    return when(member.value.rlike(r"\A-?[0-9]++\z"), member.value.try_cast("int"))
