"""How many tasks a step is spread over."""

from __future__ import annotations

from pyspark.sql import DataFrame


def tasks_for(rows: DataFrame, rows_per_task: int) -> int:
    """A number of tasks that grows with ``rows``, so that the memory of one task doesn't.

    For ``repartition`` before steps that need much more memory than their input takes in
    the shuffle: Spark sizes shuffled partitions by their compressed bytes alone.
    """
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // rows_per_task + 1)
