"""Shared test helpers."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fieldgauge import workspace
from fieldgauge.frames import create_local_dataframe
from fieldgauge.sources.metastore import TABLE_SCHEMAS, Metastore

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, nulls first."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect a DataFrame and count the occurrences of each row."""
    return Counter(map(tuple, df.collect()))


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan as text."""
    df.collect()
    plan_text = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(r"(?m)^([ :]*)\+- == Initial Plan ==\n(?:\1   .*\n?)*", "", plan_text)


def collect_plan_metrics(
    job: Callable[[], DataFrame], operator_pattern: str, metric_name: str
) -> list[int]:
    """Run a job and collect a metric from matching operators in its intermediate and final plans."""
    metric_values = []
    original_stored = workspace._stored

    def walk_plan(plan) -> Iterator:
        yield plan
        if plan.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(plan.executedPlan())
        elif plan.nodeName().endswith("QueryStage"):
            yield from walk_plan(plan.plan())
        for index in range(plan.children().size()):
            yield from walk_plan(plan.children().apply(index))

    def record_metrics(df: DataFrame) -> DataFrame:
        df.collect()
        for node in walk_plan(df._jdf.queryExecution().executedPlan()):
            if re.fullmatch(operator_pattern, node.nodeName()):
                metric_values.append(node.metrics().apply(metric_name).value())
        return df

    with patch.object(
        workspace,
        "_stored",
        lambda df, folder: original_stored(record_metrics(df), folder),
    ):
        record_metrics(job())
    return metric_values


def read_rows_per_file(folder: Path) -> list[list[dict]]:
    """Return the rows of each Parquet file in a folder, preserving their stored order."""
    return [
        pq.read_table(path).to_pylist()
        for path in sorted(folder.glob("part-*.parquet"))
    ]


def build_metastore(spark: SparkSession, **rows_by_table: list[tuple]) -> Metastore:
    """Build a metastore from the given rows; omitted tables are empty."""
    return Metastore(
        **{
            name: create_local_dataframe(
                spark, rows_by_table.get(name, []), TABLE_SCHEMAS[name]
            )
            for name in TABLE_SCHEMAS
        }
    )


def open_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in a folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> None:
    """Assert that a DataFrame's column names, types and rows match a DuckDB query result."""
    with open_duckdb(folder) as connection:
        cursor = connection.execute(query)
        columns = [(name, str(dtype)) for name, dtype, *_ in cursor.description]
        expected = sorted(cursor.fetchall(), key=_row_sort_key)
    assert df.dtypes == [
        (name, _DUCKDB_TYPES.get(dtype, dtype.lower())) for name, dtype in columns
    ]
    actual = collect_sorted_rows(df)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(expected)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _row_sort_key(row: tuple) -> tuple:
    def value_sort_key(value: object) -> tuple:
        if value is None:
            return (0, 0)
        return (2, 0) if isinstance(value, float) and math.isnan(value) else (1, value)

    return tuple(map(value_sort_key, row))
