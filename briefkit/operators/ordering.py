"""Numbering rows in a global order without moving them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from briefkit.config import run_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "position", position_type: str = "int") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``.

    The rows are range-partitioned, sorted and written once with the number of
    their partition and their index in it.  The counts of the earlier
    partitions (one small row per partition, broadcast) come from the same
    written rows, so rows and counts agree however Spark lays out partitions,
    and no task ever holds more than one range.
    """
    spark = df.sparkSession
    rows = (df.repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("_row", F.monotonically_increasing_id()))
    path = run_dir(spark, "ordering")
    rows.write.parquet(path)
    tagged = (spark.read.schema(rows.schema).parquet(path)
              .withColumn("_part", F.shiftright(F.col("_row"), _ROW_BITS))
              .withColumn("_index", F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_index") + F.lit(1)).cast(position_type))
            .drop("_row", "_part", "_index", "_offset"))
