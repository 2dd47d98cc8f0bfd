"""Tests for file sources, managed tables, JDBC and the shared folder."""

from contextlib import closing
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from fieldgauge.jobs.catalog import list_columns
from fieldgauge.operators.metadata import list_table_names
from fieldgauge.sources import filesystem
from fieldgauge.sources.files import (
    append_files,
    read_files,
    read_if_exists,
    replace_files,
)
from fieldgauge.sources.jdbc import JdbcDatabase
from fieldgauge.sources.metastore import Metastore
from fieldgauge.sources.parts import PartFolder
from fieldgauge.sources.sql import run_sql
from fieldgauge.sources.tables import ManagedTable, UnknownTableError, create_database
from fieldgauge.workspace import (
    ScratchSpace,
    new_database,
    new_folder,
    get_shared_folder,
    unique_name,
)
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("file_format", ["parquet", "orc", "text"])
def test_append_adds_rows_and_replace_archives_previous_data(
    spark, frame, tmp_path, file_format
):
    folder = str(tmp_path / "out")
    for _ in range(2):
        append_files(frame("value string", ["old"]), folder, file_format)
    assert collect_sorted_rows(read_files(spark, folder, file_format)) == [
        ("old",),
        ("old",),
    ]
    assert collect_sorted_rows(
        replace_files(frame("value string", ["new"]), folder, file_format)
    ) == [("new",)]
    (archive_path,) = (tmp_path / "_out.history").iterdir()
    assert read_files(spark, str(archive_path), file_format).count() == 2


def test_failed_replace_preserves_existing_data(spark, tmp_path):
    folder = str(tmp_path / "out")
    stored_df = replace_files(spark.range(2), folder, "parquet")
    with pytest.raises(Exception, match="lost disk"):
        replace_files(
            stored_df.filter("raise_error('lost disk') IS NULL"), folder, "parquet"
        )
    assert collect_sorted_rows(
        replace_files(stored_df.filter("id > 0"), folder, "parquet")
    ) == [(1,)]


def test_read_if_exists_returns_none_for_missing_or_empty_paths(spark, tmp_path):
    assert read_if_exists(spark, str(tmp_path / "missing"), "orc") is None
    assert read_if_exists(spark, str(tmp_path / "*.orc"), "orc") is None
    assert read_if_exists(spark, str(tmp_path), "orc") is None


def test_part_is_committed_only_after_marker_is_written(
    spark, frame, tmp_path, monkeypatch
):
    parts = PartFolder(spark, str(tmp_path), "n int")
    assert parts.read().isEmpty()
    assert parts.add("z/1+é", frame("n int", [1]))

    def fail_marker_write(*_):
        raise OSError("stopped before the marker")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "create_file", fail_marker_write)
        parts.add("a", frame("n int", [99]))
    assert parts.add("a", frame("n int", [2]))
    assert not parts.add("a", frame("n int", [3]))
    assert parts.names() == ["z/1+é", "a"]
    assert (
        collect_sorted_rows(parts.read()),
        collect_sorted_rows(parts.read(["a"])),
    ) == ([(1,), (2,)], [(2,)])


def test_adding_parts_lists_markers_only_once(spark, frame, tmp_path, monkeypatch):
    parts = PartFolder(spark, str(tmp_path), "n int")
    parts.add("first", frame("n int", [1]))
    with monkeypatch.context() as patch:
        patch.delattr(filesystem, "list_names")
        parts.add("second", frame("n int", [2]))
    assert PartFolder(spark, str(tmp_path), "n int").names() == ["first", "second"]


def test_managed_table_appends_by_name_and_truncates(spark, frame):
    table = ManagedTable(spark, new_database(spark, "tables"), "pairs", "orc")
    table.recreate("a int, b int")
    table.append(frame("b int, a int", [(2, 1)]))
    assert collect_sorted_rows(table.read()) == [(1, 2)]
    table.truncate()
    assert (table.read().columns, table.read().count()) == (["a", "b"], 0)


def test_replace_handles_orphaned_table_location(spark, tmp_path):
    for row_count in (2, 3):
        database = unique_name("same_place")
        create_database(spark, database, str(tmp_path / "two words"))
        assert (
            ManagedTable(spark, database, "report")
            .replace(spark.range(row_count))
            .count()
            == row_count
        )


def test_list_columns(spark, frame):
    database = new_database(spark, "tables")
    df = frame("day string, HF string, id int", [("d", "am", 1)])
    ManagedTable(spark, database, "loads").replace(df, ["day"])
    assert collect_sorted_rows(
        list_columns(spark, database, ["loads"], exclude=["hf"])
    ) == [
        ("loads", "HF", 0, False, False),
        ("loads", "day", 2, True, False),
        ("loads", "id", 1, False, True),
    ]
    with pytest.raises(UnknownTableError, match="nowhere"):
        list_columns(spark, database, ["nowhere"])


def test_run_sql_binds_qualified_names_and_drops_temp_views(spark, frame):
    database = new_database(spark, "tables")
    ManagedTable(spark, database, "numbers").replace(spark.range(5))
    initial_view_count = spark.sql("SHOW VIEWS").count()
    result_df = run_sql(
        spark,
        "SELECT id FROM IDENTIFIER(:numbers) JOIN IDENTIFIER(:wanted) USING (id) WHERE id > :low",
        names={"numbers": (database, "numbers")},
        views={"wanted": frame("id int", [1, 3, 7])},
        values={"low": 1},
    )
    assert collect_sorted_rows(result_df) == [(3,)]
    with pytest.raises(AnalysisException):
        run_sql(
            spark, "SELECT absent FROM IDENTIFIER(:rows)", views={"rows": result_df}
        )
    assert spark.sql("SHOW VIEWS").count() == initial_view_count


@pytest.fixture(scope="module")
def database(spark):
    """Yield an in-memory Derby database in the test JVM, using dummy credentials."""
    url = f"jdbc:derby:memory:{unique_name('metastore')};create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        url, "tester", "made-up"
    )
    for statement in (
        "CREATE TABLE DBS (DB_ID BIGINT, NAME VARCHAR(128), OWNER_NAME VARCHAR(128))",
        "CREATE TABLE TBLS (TBL_ID DECIMAL(19), DB_ID BIGINT, SD_ID BIGINT, TBL_NAME VARCHAR(128))",
        "CREATE TABLE TABLE_PARAMS (TBL_ID BIGINT, PARAM_KEY VARCHAR(256), PARAM_VALUE CLOB)",
        "CREATE TABLE SDS (SD_ID BIGINT, CD_ID BIGINT)",
        "CREATE TABLE COLUMNS_V2 (CD_ID BIGINT, COMMENT VARCHAR(256), COLUMN_NAME VARCHAR(128), "
        "TYPE_NAME CLOB, INTEGER_IDX INT)",
        "CREATE TABLE VACANT (ID INT)",
        "INSERT INTO DBS VALUES (1, 'ods', NULL), (2, 'ods ', NULL)",
        "INSERT INTO TBLS VALUES (1, 1, 1, '表 A'), (50, 1, NULL, 'temp_v'), (99, 2, 1, 'padded')",
        f"INSERT INTO TABLE_PARAMS VALUES (1, 'comment', '{'é' * 5000}'), (1, 'numRows', NULL)",
        "INSERT INTO SDS VALUES (1, 1)",
        "INSERT INTO COLUMNS_V2 VALUES (1, '', 'a', 'int', 0), (1, NULL, 'b', 'int', 1)",
    ):
        connection.createStatement().execute(statement)
    yield JdbcDatabase(
        url, "org.apache.derby.jdbc.EmbeddedDriver", "tester", "made-up", 3
    )
    connection.close()


def test_filtering_large_metastore_avoids_per_column_lookups(spark):
    url = f"jdbc:derby:memory:{unique_name('metastore')};create=true"
    driver = "org.apache.derby.jdbc.EmbeddedDriver"
    # Database 1 has the upper half of the IDs. The last ID is duplicated in every table but DBS.
    ids_df = spark.range(40_000).union(spark.range(39_999, 40_000)).coalesce(1)
    tables = {
        "DBS": spark.range(2).selectExpr("id DB_ID", "concat('db', id) NAME"),
        "TBLS": ids_df.selectExpr(
            "id TBL_ID", "id div 20000 DB_ID", "id SD_ID", "'t' TBL_NAME"
        ),
        "TABLE_PARAMS": ids_df.selectExpr(
            "id TBL_ID", "'k' PARAM_KEY", "'v' PARAM_VALUE"
        ),
        "SDS": ids_df.selectExpr("id SD_ID", "nullif(id, 20000) CD_ID"),
        "COLUMNS_V2": ids_df.selectExpr(
            "id CD_ID",
            "'a' COLUMN_NAME",
            "'' COMMENT",
            "'int' TYPE_NAME",
            "0 INTEGER_IDX",
        ),
    }
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        for name, df in tables.items():
            type_options = (
                {"createTableColumnTypes": "NAME VARCHAR(128)"} if name == "DBS" else {}
            )
            df.write.jdbc(url, name, properties={"driver": driver, **type_options})
            index_ddl = f"CREATE INDEX {name}_KEY ON {name} ({df.columns[0]})"
            connection.createStatement().execute(index_ddl)
    db_with_timeout = JdbcDatabase(url, driver, options={"queryTimeout": "15"})
    columns_df = (
        Metastore.from_jdbc(spark, db_with_timeout).narrowed_to("db1").columns_v2
    )
    assert collect_sorted_rows(columns_df.select("cd_id")) == [
        (key,) for key in (*range(20_001, 40_000), 39_999)
    ]


def test_scratch_space_deletes_intermediate_data_and_keeps_results(spark):
    with ScratchSpace(spark, "test") as scratch:
        intermediate_df = scratch.store(spark.range(3))
        result_df = scratch.keep(intermediate_df.filter("id > 0"))
    assert collect_sorted_rows(result_df) == [(1,), (2,)]
    assert not any(
        filesystem.exists(spark, file) for file in intermediate_df.inputFiles()
    )


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    assert new_folder(spark, "x").startswith(
        "file:" + spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
