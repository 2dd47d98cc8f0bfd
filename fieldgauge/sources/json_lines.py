"""Read JSON Lines files with an unknown schema."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    ltrim,
    map_filter,
    schema_of_variant_agg,
    to_variant_object,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from fieldgauge.functions.json_objects import with_json_object
from fieldgauge.session import create_isolated_session

MALFORMED_COLUMN = "malformed_line"

_PERMISSIVE_KEY_SETTINGS = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def infer_schema(
    spark: SparkSession, path: str, only: Collection[str] | None = None
) -> StructType:
    """Infer the schema in a single full scan, optionally limited to the fields in ``only``.

    Fractional numbers become doubles; mixed-type and all-null fields become strings. Spark's JSON
    reader fails on duplicate keys and keys that differ only in case, so this merges the schemas
    of parsed variants instead, in an isolated session that allows both.
    """
    lines = create_isolated_session(spark, _PERMISSIVE_KEY_SETTINGS).read.text(
        path, recursiveFileLookup=True
    )
    object_lines = lines.filter(ltrim("value", lit(" \t")).startswith("{"))
    parsed = try_parse_json("value")
    if only is not None:
        field_map = parsed.cast("map<string, variant>")
        parsed = to_variant_object(
            map_filter(field_map, lambda key, _: key.isin(*only))
        )
    (variant_schema,) = object_lines.agg(schema_of_variant_agg(parsed)).first()
    if variant_schema == "VOID":
        return StructType()
    ddl = re.sub(
        "(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT< ", variant_schema
    )
    return _normalize_type(DataType.fromDDL(ddl))


def _normalize_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _normalize_type(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_normalize_type(data_type.elementType))
    if isinstance(data_type, DecimalType) and data_type.scale:
        return DoubleType()
    return StringType() if isinstance(data_type, (VariantType, NullType)) else data_type


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    text_fields: Collection[str] = (),
    only: Collection[str] | None = None,
) -> DataFrame:
    """Return one row per line, with a typed column per field and ``malformed_line``.

    If a line is not exactly one JSON object, ``malformed_line`` holds its raw text and all other
    columns are null. Without a ``schema``, an extra scan infers one for all fields or those in
    ``only``; other fields are never converted. ``text_fields`` are always included and read as
    strings, with non-string values serialized as compact JSON. Duplicate keys use the last value.
    Column names are case-insensitive, so when keys differ only in case, all but one get a numeric
    suffix.
    """
    base_schema = infer_schema(spark, path, only) if schema is None else schema
    record_schema = StructType(
        [StructField(name, StringType()) for name in text_fields]
        + [field for field in base_schema if field.name not in text_fields]
    )
    lines = spark.read.text(path, recursiveFileLookup=True)
    parsed_df = with_json_object(lines, "record", col("value"), record_schema)
    return parsed_df.select(
        col("record")
        .cast(_disambiguate_field_names(record_schema, [MALFORMED_COLUMN]))
        .alias("record"),
        when(col("record").isNull(), col("value")).alias(MALFORMED_COLUMN),
    ).select("record.*", MALFORMED_COLUMN)


def _disambiguate_field_names(
    data_type: DataType, reserved: Iterable[str] = ()
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_disambiguate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    used_names = set(reserved)
    renamed_schema = StructType()
    for field in data_type:
        name, suffix = field.name, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{field.name}_{suffix}"
        used_names.add(name.lower())
        renamed_schema.add(name, _disambiguate_field_names(field.dataType))
    return renamed_schema
