"""Event shards: reading a date range and landing events partitioned by date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from briefkit import schemas
from briefkit.functions.columns import lit_date

EVENT_COLUMNS = [f.name for f in schemas.WEB_EVENTS.fields]


def scan_events(spark: SparkSession, path: str, start: date, end: date) -> DataFrame:
    """Events whose shard date lies in [start, end], read with the declared
    schema.  On a table partitioned by ``event_date`` the range prunes whole
    folders; on plain files it is pushed to the Parquet row-group filter."""
    events = spark.read.schema(schemas.WEB_EVENTS).parquet(path)
    return events.where(F.col("event_date").between(lit_date(start), lit_date(end)))


def load_event_shards(events: DataFrame, target: str, dates: list[date] | None = None) -> DataFrame:
    """Write ``events`` (those of ``dates`` when given) below ``target`` as one
    folder per ``event_date`` and return the loaded dates read back.

    The given dates are replaced as a whole, also one that has no rows any
    more; other dates stay as they were.  Without ``dates`` the table is
    replaced.  Rows are rebalanced by date first, so a date is written by as
    many tasks as its size asks for and not by every task.
    """
    spark = events.sparkSession
    rows = events if dates is None else events.where(
        F.col("event_date").isin([lit_date(d) for d in dates]))
    (rows.select(*EVENT_COLUMNS).hint("rebalance", "event_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if dates is None else "dynamic")
     .partitionBy("event_date").parquet(target))
    if dates is not None:
        present = {row[0] for row in rows.select("event_date").distinct().collect()}
        nothing = spark.createDataFrame([], T.StructType([f for f in schemas.WEB_EVENTS.fields if f.name != "event_date"]))
        for day in set(dates) - present:
            nothing.write.mode("overwrite").parquet(f"{target.rstrip('/')}/event_date={day.isoformat()}")
    loaded = spark.read.schema(schemas.WEB_EVENTS).parquet(target)
    if dates is not None:
        loaded = loaded.where(F.col("event_date").isin([lit_date(d) for d in dates]))
    return loaded.select(*EVENT_COLUMNS)
