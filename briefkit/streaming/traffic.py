"""Daily traffic metrics kept current from a stream of event files.

Each micro-batch is reduced to daily partials (``operators.traffic``:
counts per shard date and group, distinct users per date and country) and
stored under its batch id.  The result is the roll-up of all stored
partials, so late rows for an old shard date update that date, nothing is
dropped, and a replayed batch replaces only its own partials.  Partials are
far smaller than the events, and the roll-up is one aggregation over them.

So that a long-running stream does not re-read every batch folder, the
partials are compacted once enough batches have gathered: the merged
partials up to batch B are written as ``out/compacted/v=B``, and readers
take that version plus the batches after B.  Nothing is deleted; folders
already merged are simply no longer read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from briefkit import config
from briefkit.operators import traffic as tr
from briefkit.sources import versions
from briefkit.streaming.common import batch_folder, batch_ids, landed_table, run_to_end, write_once

PARTIALS = T.StructType([
    T.StructField("event_date", T.DateType()), T.StructField("metric", T.StringType()),
    T.StructField("k1", T.StringType()), T.StructField("k2", T.StringType()),
    T.StructField("user", T.StringType()), T.StructField("n", T.LongType())])


def daily_metrics_from_partials(partials: DataFrame) -> DataFrame:
    """``(event_date, metric, label, value)``; a user may appear in several
    batches' partials, so users are counted distinct here."""
    return (tr.with_label(partials).groupBy("event_date", "metric", "label")
            .agg(F.sum("n").alias("rows"), F.count_distinct("user").alias("users"))
            .select("event_date", "metric", "label",
                    F.when(F.col("metric") == F.lit(tr.COUNTRIES), F.col("users"))
                    .otherwise(F.col("rows")).cast("long").alias("value")))


COMPACT_AFTER = 16


def current_partials(spark: SparkSession, out: str) -> tuple[DataFrame, list[int]]:
    """All partials so far: the latest compacted version and the batches
    after it.  Also returns the ids of those uncompacted batches."""
    compacted_dir, partial_dir = f"{out}/compacted", f"{out}/partials"
    upto = versions.latest(spark, compacted_dir)
    pending = [b for b in batch_ids(spark, partial_dir) if upto is None or b > upto]
    paths = ([versions.version_path(compacted_dir, upto)] if upto is not None else []) + \
        [batch_folder(partial_dir, b) for b in pending]
    if not paths:
        return spark.createDataFrame([], PARTIALS), pending
    return spark.read.schema(PARTIALS).parquet(*paths).select(*PARTIALS.fieldNames()), pending


def compact(partials: DataFrame, out: str, upto: int) -> None:
    """Merge partials (counts summed, one row per user and day for the
    countries metric) into ``out/compacted/v=<upto>``."""
    merged = (partials.groupBy("event_date", "metric", "k1", "k2", "user")
              .agg(F.sum("n").alias("n")).select(*PARTIALS.fieldNames()))
    versions.write_version(merged, f"{out}/compacted", upto)


def run_traffic_metrics(events: DataFrame, out: str, checkpoint: str,
                        compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Consume every available event file, then return the current daily
    metrics, also written as a new version of ``out/result``."""
    spark = events.sparkSession
    partial_dir = f"{out}/partials"

    def store(batch: DataFrame, batch_id: int) -> None:
        write_once(tr.daily_partials(batch), batch_folder(partial_dir, batch_id))

    query = (events.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)
    partials, pending = current_partials(spark, out)
    if len(pending) >= compact_after:
        compact(partials, out, pending[-1])
        partials, pending = current_partials(spark, out)
    result = daily_metrics_from_partials(partials)
    folder = f"{out}/result"
    number = (versions.latest(spark, folder) or 0) + 1
    versions.write_version(result, folder, number)
    return spark.read.parquet(versions.version_path(folder, number))


def stream_traffic_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """The stream over the landed ``web_events`` of a tables folder, with
    its checkpoint and output kept per input folder in the shared folder."""
    base = config.job_dir(spark, "stream_traffic_metrics", config.input_tag(tables))
    events = landed_table(spark, tables, "web_events")
    return run_traffic_metrics(events, f"{base}/out", f"{base}/checkpoint")
