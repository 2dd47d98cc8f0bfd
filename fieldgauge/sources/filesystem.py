"""File utilities that work with any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, without relative segments or a trailing slash."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists or, if it is a glob, has any matches."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) or bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM: one Py4J call per path would take seconds for a large listing.
    jvm = spark._jvm
    paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file atomically via a temporary file; fail if the path exists."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    fs, hadoop_path = get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    move(spark, temp_path, path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def get_history_folder(spark: SparkSession, folder: str) -> str:
    """Return ``_<name>.history``, the hidden sibling that archives a folder's old versions."""
    parent, _, name = qualify_path(spark, folder).rpartition("/")
    return f"{parent}/_{name}.history"


def new_history_path(spark: SparkSession, folder: str) -> str:
    """Return a unique, timestamped path under the folder's history folder."""
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return f"{get_history_folder(spark, folder)}/{version}"


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a path that does not exist yet."""
    fs, source_path = get_filesystem_and_path(spark, source)
    _, target_path = get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")
