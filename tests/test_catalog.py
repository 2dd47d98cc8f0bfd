"""Tests for metadata extraction and catalog audits, using a small metastore with dirty data."""

import pytest
from pyspark.sql.functions import lower, upper

from fieldgauge.jobs.catalog import publish_data_dictionary
from fieldgauge.operators import drift, metadata
from fieldgauge.session import temporary_settings
from fieldgauge.sources.metastore import Metastore
from tests.support import build_metastore, collect_sorted_rows, read_rows_per_file


@pytest.fixture(scope="module")
def metastore(spark):
    table_names = [
        "maß",
        "MASS",
        "temp",
        "template",
        "TEMP_x",
        "select_sql_temp_table_1",
    ]
    return build_metastore(
        spark,
        dbs=[(1, "shop"), (2, "Shop"), (3, "void")],
        tbls=[
            *[
                (tbl_id, 1, 10 if tbl_id == 1 else 20, name)
                for tbl_id, name in enumerate(table_names, 1)
            ],
            (7, 1, 20, "bare"),
            (8, 1, None, "view"),
            (9, 1, 30, "hollow"),
            (10, 99, 20, "temp_lost"),
            (11, 2, 20, "other"),
        ],
        table_params=[
            (1, "comment", "weights"),
            (1, "numRows", "12"),
            (2, "comment", "bulk"),
            (2, "owner", None),
            *[(tbl_id, "comment", " ") for tbl_id in (3, 4, 6, 8, 9, 10, 11)],
            (5, "numRows", "0"),
        ],
        sds=[(10, 100), (20, 200), (30, None)],
        columns_v2=[
            (100, "ID", "b", "INT", 1),
            (100, "id", "a", "bigint", 0),
            (200, "id", None, None, 5),
            (300, "unused", "x", "int", 0),
        ],
    )


def test_column_metadata(metastore):
    assert collect_sorted_rows(
        metadata.get_column_metadata(metastore, "shop").drop("database_name")
    ) == [
        ("MASS", "bulk", "id", None, 5, 1),
        ("TEMP_x", None, "id", None, 5, 1),
        ("maß", "weights", "ID", "b", 1, 1),
        ("maß", "weights", "id", "a", 0, 1),
        ("temp", " ", "id", None, 5, 1),
    ]


def test_tables_with_identical_names_are_merged(spark):
    metastore = build_metastore(
        spark,
        dbs=[(1, "d"), (2, "d")],
        tbls=[(1, 1, 1, "t"), (2, 2, 2, "t")],
        table_params=[(1, "comment", "b"), (2, "comment", "a")],
        sds=[(1, 1), (2, 2)],
        columns_v2=[(1, "id", "x", "int", 0), (2, "id", "y", "int", 1)],
    )
    assert collect_sorted_rows(metadata.get_column_metadata(metastore)) == [
        ("d", "t", "a", "id", "x", 0, 2)
    ]
    assert collect_sorted_rows(metadata.get_top_ranked_metadata(metastore)) == [
        ("d", "t", "a", "id", "y")
    ]


def test_case_folding_merges_names_differing_only_in_case(metastore):
    merged_df = metadata.get_column_metadata(metastore, "shop", upper).filter(
        "table_name = 'MASS'"
    )
    assert collect_sorted_rows(merged_df) == [("shop", "MASS", "bulk", "ID", "a", 0, 3)]


def test_ranked_metadata_puts_null_parameters_first(metastore):
    ranked_df = metadata.get_top_ranked_metadata(metastore, "shop", lower).filter(
        "table_name LIKE 'ma%'"
    )
    assert collect_sorted_rows(ranked_df) == [
        ("shop", "mass", None, "id", None),
        ("shop", "maß", "12", "id", "b"),
    ]


def test_prefiltering_by_database_preserves_results(metastore):
    for database in ("shop", "Shop"):
        prefiltered_df = metadata.get_column_metadata(metastore.narrowed_to(database))
        assert collect_sorted_rows(prefiltered_df) == collect_sorted_rows(
            metadata.get_column_metadata(metastore, database)
        )


def test_list_table_names(metastore):
    assert metadata.list_table_names(metastore, "shop") == [
        "mass",
        "maß",
        "temp",
        "temp_x",
    ]
    assert metadata.list_table_names(metastore, "Shop") == ["other"]
    assert metadata.list_table_names(metastore, "void") == []


def test_data_dictionary_is_sorted_across_files(spark, data_dir, tmp_path):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        publish_data_dictionary(
            Metastore.from_folder(spark, data_dir), str(tmp_path / "out")
        )
    rows_per_file = read_rows_per_file(tmp_path / "out")
    sort_keys = [
        (row["table_name"], row["field_sort"]) for rows in rows_per_file for row in rows
    ]
    assert len(rows_per_file) > 1
    assert sort_keys == sorted(sort_keys)


def test_schema_drift_and_rename_candidates(spark, frame):
    metastore = build_metastore(
        spark,
        dbs=[(1, "shop")],
        tbls=[(1, 1, 1, "Orders")],
        sds=[(1, 1)],
        columns_v2=[
            (1, "AT", None, "TIMESTAMP", 0),
            (1, "id", None, None, 1),
            (1, "colour", None, "string", 2),
        ],
    )
    orders_df = frame(
        "at timestamp_ntz, id int, Color string", [(None, 1, "red"), (None, 2, None)]
    )
    tables = {
        ("shop", "orders"): orders_df,
        ("shop", "new"): frame("x array<timestamp_ntz>", []),
    }
    assert collect_sorted_rows(
        drift.detect_schema_drift(metastore, tables).drop("database_name")
    ) == [
        ("new", "x", None, "array<timestamp>", "data_only"),
        ("orders", "at", "timestamp", "timestamp", "same"),
        ("orders", "color", None, "string", "data_only"),
        ("orders", "colour", "string", None, "catalog_only"),
        ("orders", "id", None, "int", "type_differs"),
    ]
    candidates_df = drift.find_rename_candidates(metastore, tables)
    assert collect_sorted_rows(candidates_df) == [
        ("shop", "orders", "colour", "color", 1, 2, 1)
    ]
