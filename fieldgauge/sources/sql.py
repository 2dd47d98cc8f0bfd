"""Run parameterized SQL statements."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fieldgauge.functions.names import quote
from fieldgauge.workspace import unique_name


def run_sql(
    spark: SparkSession,
    statement: str,
    *,
    views: Mapping[str, DataFrame] | None = None,
    names: Mapping[str, str | tuple[str, ...]] | None = None,
    values: Mapping[str, object] | None = None,
    preview_rows: int = 0,
) -> DataFrame:
    """Run a SQL statement with bound parameters, propagating any errors.

    Reference ``values`` as ``:key``, and ``names`` and ``views`` as ``IDENTIFIER(:key)``.
    ``names`` are column or table names, with tuples for qualified names. ``views`` are DataFrames,
    registered as uniquely named temporary views while the statement is analysed. Parameters are
    never interpolated, which prevents SQL injection. ``preview_rows`` prints that many result rows.
    """
    params = dict(values or {})
    for key, name in (names or {}).items():
        params[key] = quote(name) if isinstance(name, str) else quote(*name)
    view_names = {key: unique_name(key) for key in views or {}}
    try:
        for key, name in view_names.items():
            views[key].createTempView(name)
        result = spark.sql(statement, args={**params, **view_names})
    finally:
        for name in view_names.values():
            spark.catalog.dropTempView(name)
    if preview_rows:
        result.show(preview_rows, truncate=False)
    return result
