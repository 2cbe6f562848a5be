"""Versioned Parquet tables: every write goes to a new ``v=<n>`` folder.

Parquet has no in-place update, so a job that changes a table (subscriptions
after reply commands, a stream's upserted result) writes a complete new
version next to the old ones and readers pick the highest finished version.
A job never overwrites the version it is reading.  Folder listing goes
through the Hadoop FileSystem of the session, so the same code works on
HDFS, object stores and local disks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def finished(spark: SparkSession, path: str) -> bool:
    """A folder written completely by a Spark job (it holds ``_SUCCESS``)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the finished versions below ``folder``, ascending."""
    if not exists(spark, folder):
        return []
    fs, p = _fs(spark, folder)
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            if finished(spark, status.getPath().toString()):
                found.append(int(name[2:]))
    return sorted(found)


def version_path(folder: str, number: int) -> str:
    return f"{folder.rstrip('/')}/v={number}"


def latest(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    found = [v for v in versions(spark, folder) if before is None or v < before]
    return found[-1] if found else None


def write_version(df: DataFrame, folder: str, number: int) -> str:
    """Write ``df`` as version ``number``.  Rewriting the same number (a
    retried batch) replaces only that version's own folder."""
    path = version_path(folder, number)
    df.write.mode("overwrite").parquet(path)
    return path


def read_latest(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The highest finished version, or an empty table with ``schema``."""
    number = latest(spark, folder)
    if number is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(folder, number))
