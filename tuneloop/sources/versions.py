"""Versioned tables on a plain file system.

A table is a folder of versions, ``v=<sortable stamp>-<id>``. A writer fills a
new version and Spark marks it complete with ``_SUCCESS``; readers take the
newest complete version. A reader therefore never sees a half-written table,
and a plan may read one version while writing the next.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def new_version_path(root: str) -> str:
    """A fresh version folder under ``root``; stamps sort in creation order."""
    stamp = f"{time.time_ns():020d}"
    return f"{root.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version of the table at ``root``, or None."""
    fs, jpath, jvm = _fs(spark, root)
    if not fs.exists(jpath):
        return None
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                names.append(name)
    if not names:
        return None
    return f"{root.rstrip('/')}/{max(names)}"


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root`` and return its path."""
    path = new_version_path(root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest complete version at ``root``, or an empty table of ``schema``."""
    path = latest_version(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """The sub-folders of ``path`` (none when it does not exist)."""
    fs, jpath, _ = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().toString() for st in fs.listStatus(jpath) if st.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """The names of the files directly in ``path`` (none when it does not exist)."""
    fs, jpath, _ = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isFile())
