"""Shared pieces of the streaming jobs.

Sources are folders of landed Parquet files read with a declared schema.
Sinks are ``foreachBatch`` functions that write each micro-batch to a folder
named after the batch id.  A batch that Spark replays after a failure finds
its folder either finished (and skips it) or unfinished (and rewrites it), so
every batch lands exactly once.  Progress and any aggregation state live in
the query's checkpoint folder, which must be on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from briefkit import schemas
from briefkit.sources import versions
from briefkit.sources.tables import table_path


def landed_stream(spark: SparkSession, folder: str, schema: T.StructType, file_name: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """Stream of the Parquet files landing in ``folder``; ``file_name``
    restricts it to files of that name (a table stored as one file)."""
    reader = spark.readStream.schema(schema)
    if file_name is not None:
        reader = reader.option("pathGlobFilter", file_name)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def landed_table(spark: SparkSession, tables: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of one table of a tables folder: every file of the folder
    ``<name>.parquet``, and those that land there later, or the one file of that name."""
    path = table_path(tables, name)
    if versions.is_folder(spark, path):
        return landed_stream(spark, path, schemas.TABLES[name], files_per_batch=files_per_batch)
    return landed_stream(spark, tables, schemas.TABLES[name], f"{name}.parquet", files_per_batch)


def batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch={batch_id}"


def batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the finished ``batch=<id>`` folders below ``folder``, ascending."""
    if not versions.exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch=") and name[6:].isdigit():
            if versions.finished(spark, status.getPath().toString()):
                found.append(int(name[6:]))
    return sorted(found)


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` unless an earlier attempt finished it."""
    if versions.finished(df.sparkSession, path):
        return
    df.write.mode("overwrite").parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All finished batch folders below ``folder`` (an empty table if none)."""
    if not versions.exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())
