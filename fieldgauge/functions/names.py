"""Column naming and selection helpers. Profiled tables may have arbitrary column names."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, lit
from pyspark.sql.types import DataType


def quote(*parts: str) -> str:
    """Quote a SQL identifier, or each part of a qualified identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def top_level_column(name: str) -> Column:
    """Return the top-level column with the given name, even if the name contains dots."""
    return col(quote(name))


def generate_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it matches no column of ``df`` (case-insensitive)."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def constant(value: list | dict, data_type: str) -> Column:
    """Build an array or map from one JSON literal; ``F.lit`` would make a JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def name_array(names: Iterable[str]) -> Column:
    """Return the names as a constant array."""
    return constant(list(names), "array<string>")


def for_each_column(template: str, names: Iterable[str]) -> Column:
    """Build an array by applying a SQL template to each column, substituted for ``{0}``.

    Parsing a single expression is much faster than building hundreds of Column objects.
    """
    return expr(f"array({', '.join(template.format(quote(name)) for name in names)})")


def exclude_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the names that are not in ``excluded`` (case-insensitive)."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def get_columns_by_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the top-level columns that have one of the types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]
