"""Scratch space on the cluster's shared storage.

Intermediate results are written to the shared folder rather than cached on executors, so losing an
executor only affects its running tasks. Temporary data goes into a :class:`ScratchSpace` and is
deleted with it. Final results may still be read lazily after a job returns, so their cleanup is
left to the folder's retention policy.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from fieldgauge.session import temporary_settings
from fieldgauge.sources import filesystem
from fieldgauge.sources.tables import create_database

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder; only local sessions fall back to a temporary one."""
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if configured_folder:
        return filesystem.qualify_path(spark, configured_folder)
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="fieldgauge-")


def unique_name(label: str) -> str:
    """Return a unique identifier prefixed with ``label``."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/fieldgauge/{unique_name(label)}"


def new_database(spark: SparkSession, label: str) -> str:
    """Create an empty database located in the shared folder and return its name."""
    name = unique_name(f"fieldgauge_{label}")
    create_database(spark, name, location=new_folder(spark, label))
    return name


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared folder and return a DataFrame that reads them back.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    return _stored(rows, new_folder(rows.sparkSession, label))


def materialize_and_count(
    rows: DataFrame, label: str, condition: Column
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count rows matching ``condition`` in the same pass."""
    observation = Observation()
    stored_df = materialize(
        rows.observe(observation, count_if(condition).alias("rows")), label
    )
    return stored_df, observation.get["rows"]


class ScratchSpace:
    """Context manager for a multi-step job's intermediate tables, which are deleted on exit.

    Each step's shuffle files are released as soon as its table is written, so peak disk usage
    depends on the largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._label = label
        self._folder = new_folder(spark, f"{label}_steps")

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, hadoop_path = filesystem.get_filesystem_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a temporary table that is deleted when the context exits."""
        with temporary_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            return _stored(rows, f"{self._folder}/{unique_name('step')}")

    def store_counting(
        self, rows: DataFrame, condition: Column
    ) -> tuple[DataFrame, int]:
        """Like :meth:`store`, but also count rows matching ``condition`` in the same pass."""
        observation = Observation()
        stored_df = self.store(
            rows.observe(observation, count_if(condition).alias("rows"))
        )
        return stored_df, observation.get["rows"]

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a table that is retained after the context exits."""
        with temporary_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            return materialize(rows, self._label)


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
