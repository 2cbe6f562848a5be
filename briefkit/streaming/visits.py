"""Visits to the site as events arrive, closed after half an hour without one.

Events come in any order, days late or with a clock ahead of time, and none may be
lost.  So visits are kept as a table by start day, and a batch reads and writes
only the days around its own events: what it brings extends a visit, joins two,
or begins one.  A small list names the current files of each day.

``out/visits`` holds all visits so far, ``out/published/batch=<n>`` those that were
over for the first time or changed afterwards (``withdrawn`` ones have become part
of an earlier visit), and ``out/late/batch=<n>`` how many events came after their
visit was published.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from briefkit import config
from briefkit.functions.columns import utc_date
from briefkit.sources import versions
from briefkit.streaming.common import batch_folder, landed_table, run_to_end

IDLE = timedelta(minutes=30)
_SLOT_MICROS = 60_000_000  # events of one visitor within a minute belong together anyway

VISITS = T.StructType([
    T.StructField("user_pseudo_id", T.StringType()), T.StructField("started_at", T.TimestampType()), T.StructField("ended_at", T.TimestampType()),
    T.StructField("events", T.LongType()), T.StructField("page_views", T.LongType())])
_HELD = T.StructType([*VISITS, T.StructField("published", T.BooleanType())])
_DAYS = T.StructType([T.StructField("day", T.DateType()), T.StructField("batch", T.LongType()), T.StructField("last_us", T.LongType()),
                      T.StructField("waiting", T.LongType()), T.StructField("now_us", T.LongType())])


def visit_parts(events: DataFrame) -> DataFrame:
    """Events folded into one row per visitor and minute, so a crawler is reduced before anything moves."""
    at = F.col("event_timestamp")
    return (events.where("user_pseudo_id is not null and event_timestamp is not null")
            .groupBy("user_pseudo_id", F.floor(F.unix_micros(at) / F.lit(_SLOT_MICROS)).alias("_slot"))
            .agg(F.min(at).alias("started_at"), F.max(at).alias("ended_at"), F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("event_name") == "page_view", F.lit(1))).alias("page_views")).drop("_slot"))


def join_visits(parts: DataFrame, idle: timedelta = IDLE) -> DataFrame:
    """Parts of visits joined where less than ``idle`` lies between them.  ``published``
    marks parts that were published as visits; their starts come back as ``known``,
    the other parts' events as ``new_events``."""
    start, end = F.unix_micros("started_at"), F.unix_micros("ended_at")
    order = Window.partitionBy("user_pseudo_id").orderBy("started_at", "ended_at")
    before = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(before.isNull() | (start - before >= idle // timedelta(microseconds=1)), 1).otherwise(0)
    numbered = parts.withColumn("_begins", begins).withColumn("_visit", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("user_pseudo_id", "_visit")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("events").alias("events"),
                 F.sum("page_views").alias("page_views"), F.sum(F.when(F.col("fresh"), F.col("events")).otherwise(0)).alias("new_events"),
                 F.collect_list(F.when(F.col("published"), F.col("started_at"))).alias("known")).drop("_visit"))


def _micros(value: datetime) -> int:
    return (value - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def _read_days(spark: SparkSession, out: str, days: list) -> DataFrame:
    paths = [f"{batch_folder(f'{out}/visits', row.batch)}/day={row.day.isoformat()}" for row in days]
    return spark.read.schema(_HELD).parquet(*paths) if paths else spark.createDataFrame([], _HELD)


def _days(spark: SparkSession, out: str, before: int | None = None) -> list:
    """The current files: one row per day with visits."""
    number = versions.latest(spark, f"{out}/days", before)
    return [] if number is None else spark.read.schema(_DAYS).parquet(versions.version_path(f"{out}/days", number)).collect()


def run_web_sessions(events: DataFrame, out: str, checkpoint: str, idle: timedelta = IDLE) -> DataFrame:
    """Consume every available event; return all visits so far, open ones included."""
    spark = events.sparkSession
    idle_us = idle // timedelta(microseconds=1)

    def update(batch: DataFrame, batch_id: int) -> None:
        if versions.finished(spark, versions.version_path(f"{out}/days", batch_id)):
            return
        arrived = batch_folder(f"{out}/arrived", batch_id)
        visit_parts(batch).write.mode("overwrite").parquet(arrived)
        parts = spark.read.schema(VISITS).parquet(arrived)
        touched = (parts.groupBy(utc_date(F.col("started_at")).alias("day"))
                   .agg(F.min(F.unix_micros("started_at")).alias("low"), F.max(F.unix_micros("ended_at")).alias("high")).collect())
        if not touched:
            return
        days = _days(spark, out, before=batch_id)
        now = max([row.high for row in touched] + [row.now_us for row in days])

        def concerned(row) -> bool:
            begin = _micros(datetime.combine(row.day, time(), timezone.utc))
            return row.waiting > 0 or any(one.low - idle_us < row.last_us and one.high + idle_us > begin for one in touched)

        loaded = [row for row in days if concerned(row)]
        both = (_read_days(spark, out, loaded).withColumn("fresh", F.lit(False))
                .unionByName(parts.withColumn("published", F.lit(False)).withColumn("fresh", F.lit(True))))
        over = F.unix_micros("ended_at") + F.lit(idle_us) <= F.lit(now)
        joined = join_visits(both, idle).withColumn("over", over)
        target = batch_folder(f"{out}/visits", batch_id)
        # A published visit that grows again until now stays published: its changes follow at once.
        held = joined.withColumn("published", F.col("over") | (F.size("known") > 0)).withColumn("day", utc_date(F.col("started_at")))
        held.write.mode("overwrite").partitionBy("day").parquet(target)
        held = spark.read.schema(T.StructType([*_HELD, T.StructField("new_events", T.LongType()),
                                               T.StructField("known", T.ArrayType(T.TimestampType())), T.StructField("day", T.DateType())])).parquet(target)

        changed = held.where(F.col("published") & ((F.size("known") != 1) | (F.col("new_events") > 0)))
        gone = (changed.select("user_pseudo_id", "started_at", F.explode("known").alias("was")).where("was <> started_at")
                .select("user_pseudo_id", F.col("was").alias("started_at"), F.lit(True).alias("withdrawn")))
        (changed.select(*VISITS.names, F.lit(False).alias("withdrawn")).unionByName(gone, allowMissingColumns=True)
         .write.mode("overwrite").parquet(batch_folder(f"{out}/published", batch_id)))
        (held.where(F.size("known") > 0).agg(F.coalesce(F.sum("new_events"), F.lit(0)).alias("late_events"))
         .write.mode("overwrite").parquet(batch_folder(f"{out}/late", batch_id)))

        current = held.groupBy("day").agg(F.max(F.unix_micros("ended_at")).alias("last_us"), F.count(F.when(~F.col("published"), F.lit(1))).alias("waiting"))
        rest = spark.createDataFrame([row for row in days if row not in loaded], _DAYS).withColumn("now_us", F.lit(now))
        versions.write_version(current.select("day", F.lit(batch_id).cast("bigint").alias("batch"), "last_us", "waiting", F.lit(now).alias("now_us"))
                               .unionByName(rest).coalesce(1), f"{out}/days", batch_id)

    run_to_end(events.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _read_days(spark, out, _days(spark, out)).select(*VISITS.names)


def stream_web_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Visits over all landed events; a later call goes on with what landed since."""
    base = config.job_dir(spark, "stream_web_sessions", config.input_tag(tables))
    return run_web_sessions(landed_table(spark, tables, "web_events"), f"{base}/out", f"{base}/checkpoint")
