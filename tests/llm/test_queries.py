"""Tests for corpus queries that have a SQL equivalent, checked against DuckDB."""

import pytest

from fieldgauge.llm import queries
from fieldgauge.plans import load_reference_sql
from tests.support import assert_matches_sql

REFERENCE_SQL = load_reference_sql("fieldgauge.llm")


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir), REFERENCE_SQL[name], data_dir
    )
