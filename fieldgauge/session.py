"""Session and config helpers. The library works with any SparkSession and leaves it unchanged."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    enable_hive: bool = False,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, deferring to ``spark-submit`` for unspecified settings."""
    builder = SparkSession.builder.appName("fieldgauge").config(
        map=dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    if enable_hive:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the config of ``spark`` plus overrides, leaving ``spark`` unchanged.

    A builder can set application-level configs on a running session. Spark does not allow copying
    those to another session, so the new session keeps the application's startup values for them.
    """
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        try:
            isolated_session.conf.set(key, value)
        except AnalysisException as error:
            if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    for key, value in settings.items():
        isolated_session.conf.set(key, value)
    return isolated_session


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
