"""Tests for Spark session configuration."""

import pytest
from pyspark.errors import AnalysisException

from fieldgauge.session import create_isolated_session, temporary_settings
from fieldgauge.workspace import SHARED_FOLDER_SETTING


def test_isolated_session_inherits_modifiable_settings(spark, tmp_path):
    parent_session = spark.newSession()
    with temporary_settings(
        parent_session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        parent_session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    parent_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    parent_session.conf.set("reader.option", "kept")

    isolated_session = create_isolated_session(
        parent_session, {"spark.sql.caseSensitive": "true"}
    )
    assert isolated_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert isolated_session.conf.get("reader.option") == "kept"
    assert isolated_session.conf.get("spark.sql.caseSensitive") == "true"
    assert parent_session.conf.get("spark.sql.caseSensitive") == "false"
    with pytest.raises(AnalysisException, match="CANNOT_MODIFY_CONFIG"):
        create_isolated_session(parent_session, {SHARED_FOLDER_SETTING: str(tmp_path)})
