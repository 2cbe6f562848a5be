"""Handing stored briefs to a mail sender, each exactly once.

A sender is any callable ``sender(key, brief) -> bool``.  ``brief`` is a dict of
the stored columns; a false answer or an exception means that the sender refused it.
Accepted briefs are recorded batch by batch as soon as the sender has taken them.  A later run, or a
task repeated after a lost worker, reads the record and sends the rest only.

Between the sender's answer and its record a worker can still be lost.  The
brief is then handed over again under the same ``key``, by which the sender
recognises what it has already taken.
"""

from __future__ import annotations

import hashlib
import json
import sys
from collections.abc import Callable, Iterator
from datetime import date

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from briefkit.sources import versions
from briefkit.sources.files import read_small, write_small

Sender = Callable[[str, dict], bool]
RECORD = T.StructType([T.StructField("subscription_id", T.LongType()), T.StructField("report_date", T.DateType()),
                       T.StructField("recipients", T.ArrayType(T.StringType())), T.StructField("edition", T.LongType())])
_BATCH = 500


def accept_all(key: str, brief: dict) -> bool:
    """A sender for dry runs: takes every brief and mails nothing."""
    return True


def delivery_key(report_date: date, subscription_id: int) -> str:
    return f"{report_date.isoformat()}/{subscription_id}"


def sending_record(spark: SparkSession, record: str, report_date: date) -> DataFrame:
    """Briefs of ``report_date`` that a sender accepted, with their recipients
    and, where the briefs had one, the ``edition`` that was sent."""
    folder = f"{record}/{report_date.isoformat()}"
    if not versions.exists(spark, folder):
        return spark.createDataFrame([], RECORD)
    # The name filter passes over files that a lost worker was still writing.
    rows = spark.read.schema(RECORD).option("pathGlobFilter", "*.json").json(folder)
    # Two attempts of one task can both have recorded a brief.
    return rows.dropDuplicates(["subscription_id", "report_date"])


def _taken(sender: Sender, key: str, brief: dict) -> bool:
    try:
        return bool(sender(key, brief))
    except Exception:
        return False


def waiting(briefs: DataFrame, record: str, report_date: date) -> DataFrame:
    """``briefs`` of ``report_date`` with an address that the record does not hold."""
    return (briefs.where(F.exists("recipients", lambda address: address.isNotNull()))
            .join(sending_record(briefs.sparkSession, record, report_date), "subscription_id", "left_anti"))


def send_briefs(briefs: DataFrame, sender: Sender, record: str, report_date: date) -> DataFrame:
    """Hand over the ``briefs`` of ``report_date`` that the record does not hold
    and that have an address, and return the date's record."""
    spark = briefs.sparkSession
    folder = f"{record}/{report_date.isoformat()}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _BATCH):
                rows = whole.slice(at, _BATCH).to_pylist()
                name = hashlib.sha1(repr([row["subscription_id"] for row in rows]).encode()).hexdigest()
                path = f"{folder}/{name}.json"
                before = (read_small(path) or b"").decode().splitlines()
                done = {json.loads(line)["subscription_id"] for line in before}
                taken = [row for row in rows if row["subscription_id"] not in done
                         and _taken(sender, delivery_key(report_date, row["subscription_id"]), row)]
                lines = [json.dumps({"subscription_id": row["subscription_id"], "report_date": report_date.isoformat(),
                                     "recipients": row["recipients"], "edition": row.get("edition")}) for row in taken]
                if lines:
                    write_small(path, "\n".join([*before, *lines]).encode())
                yield pa.RecordBatch.from_pydict({"sent": pa.array([len(taken)], pa.int64())})

    # Sorted, so a repeated task forms the same batches and finds what the first attempt recorded.
    waiting(briefs, record, report_date).sortWithinPartitions("subscription_id").mapInArrow(run, "sent bigint").agg(F.sum("sent")).collect()
    return sending_record(spark, record, report_date)


# Python workers may not have this package installed; ship these functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
