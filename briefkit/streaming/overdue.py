"""Articles that the summary model has not answered in time, as a running list.

Articles and replies arrive as two streams in any order.  Spark's state store keeps
one small record per article: when its answer is due, how often the model was asked by
then and when it first answered.  No watermark is set, so a late row still counts.

A batch writes the articles that it changed to ``out/changes/batch=<n>``, split by due
day.  An article becomes overdue as time passes, without a row of its own, so each
batch also looks at the articles that came due since the batch before; these lie in
the folders of those days.  ``out/warnings/batch=<n>`` holds what is newly overdue, and
as ``withdrawn`` what a late row took off the list.
"""

from __future__ import annotations

import sys
from collections import Counter
from datetime import timedelta

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from briefkit import config
from briefkit.functions.columns import MICROS_PER_DAY
from briefkit.sources import versions
from briefkit.streaming.common import batch_folder, landed_table, run_to_end

ANSWER_TIME = timedelta(hours=24)

_STATE = "due_us bigint, attempts bigint, first_answer_us bigint, early_us array<bigint>, early_counts array<bigint>"
_CHANGE = "article_id bigint, due_us bigint, attempts bigint, answered boolean, now_us bigint"
_NOW = T.StructType([T.StructField("now_us", T.LongType())])


def arrivals(articles: DataFrame, replies: DataFrame, answer_time: timedelta = ANSWER_TIME) -> DataFrame:
    """Both streams as rows of one shape: ``due_us`` is set for articles, ``asked_us`` for attempts."""
    none = F.lit(None).cast("bigint")
    fetched, asked = F.unix_micros("fetched_at"), F.unix_micros("requested_at")
    due = fetched + F.lit(answer_time // timedelta(microseconds=1))
    return (articles.select("article_id", due.alias("due_us"), none.alias("asked_us"), F.lit(False).alias("answers"), fetched.alias("now_us"))
            .unionByName(replies.select("article_id", none.alias("due_us"), asked.alias("asked_us"),
                                        F.col("reply").isNotNull().alias("answers"), asked.alias("now_us"))))


def _update_article(key, chunks, state):
    """Add an article's new rows to its record.  Attempts that come before their article
    are remembered by time until its due time is known; after that only counts are kept."""
    due, attempts, first_answer, early_us, early_counts = state.get if state.exists else (None, 0, None, [], [])
    early = Counter(dict(zip(early_us, early_counts)))
    now = None
    for rows in chunks:
        known = rows["due_us"].dropna()
        if due is None and len(known):
            due = int(known.min())
        asked = rows["asked_us"].dropna().astype("int64")
        if due is None:
            early.update(asked.value_counts().to_dict())
        else:
            attempts += int((asked <= due).sum())
        answers = rows.loc[rows["answers"], "asked_us"].dropna()
        if len(answers):
            first_answer = min(int(answers.min()), first_answer if first_answer is not None else int(answers.min()))
        latest = rows["now_us"].max()
        now = int(latest) if now is None else max(now, int(latest))
    if due is not None and early:
        attempts += sum(count for at, count in early.items() if at <= due)
        early.clear()
    state.update((due, attempts, first_answer, [int(at) for at in early], [int(count) for count in early.values()]))
    answered = due is not None and first_answer is not None and first_answer <= due
    yield pd.DataFrame({"article_id": pd.Series([key[0]], dtype="Int64"), "due_us": pd.Series([due], dtype="Int64"),
                        "attempts": [attempts], "answered": [answered], "now_us": [now]})


def _changes(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType([*T.StructType.fromDDL(_CHANGE), T.StructField("batch", T.LongType()), T.StructField("due_day", T.LongType())])
    return spark.read.schema(schema).parquet(f"{out}/changes")


def _current(changes: DataFrame) -> DataFrame:
    """The last record of each article."""
    last = F.max(F.struct("batch", "due_us", "attempts", "answered")).alias("last")
    return changes.where("due_us is not null").groupBy("article_id").agg(last).select("article_id", "last.*")


def _now(spark: SparkSession, out: str, before: int | None = None) -> int | None:
    number = versions.latest(spark, f"{out}/now", before)
    return None if number is None else spark.read.schema(_NOW).parquet(versions.version_path(f"{out}/now", number)).first().now_us


def run_overdue_replies(articles: DataFrame, replies: DataFrame, out: str, checkpoint: str, answer_time: timedelta = ANSWER_TIME) -> DataFrame:
    """Consume every available article and reply; return the articles that are overdue now.

    Rows without an article id or time are left out.  An article that arrives twice
    keeps the due time it had first.
    """
    spark = articles.sparkSession
    changed = (arrivals(articles, replies, answer_time).where("article_id is not null and now_us is not null").groupBy("article_id")
               .applyInPandasWithState(_update_article, _CHANGE, _STATE, "update", "NoTimeout"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        if versions.finished(spark, versions.version_path(f"{out}/now", batch_id)):
            return
        target = batch_folder(f"{out}/changes", batch_id)
        (batch.withColumn("due_day", F.floor(F.col("due_us") / F.lit(MICROS_PER_DAY)))
         .write.mode("overwrite").partitionBy("due_day").parquet(target))
        held = _changes(spark, out).where(F.col("batch") <= batch_id)
        new = held.where(F.col("batch") == batch_id)
        latest = new.agg(F.max("now_us")).first()[0]
        before = _now(spark, out, before=batch_id)
        if latest is None and before is None:
            return
        now = max(at for at in (latest, before) if at is not None)
        since = now if before is None else before
        came_due = held.where(F.col("due_day").between(since // MICROS_PER_DAY, now // MICROS_PER_DAY) & (F.col("due_us") >= since))
        concerned = _current(came_due.unionByName(new)).where(F.col("due_us") < now)
        # An article that was answered before it came due was never on the list.
        (concerned.where(~F.col("answered") | (F.col("due_us") < since))
         .select("article_id", F.timestamp_micros("due_us").alias("due_at"), "attempts", F.col("answered").alias("withdrawn"))
         .write.mode("overwrite").parquet(batch_folder(f"{out}/warnings", batch_id)))
        versions.write_version(spark.createDataFrame([(now,)], _NOW), f"{out}/now", batch_id)

    run_to_end(changed.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    now = _now(spark, out)
    if now is None:
        return spark.createDataFrame([], "article_id bigint, due_at timestamp, attempts bigint")
    return (_current(_changes(spark, out)).where((F.col("due_us") < now) & ~F.col("answered"))
            .select("article_id", F.timestamp_micros("due_us").alias("due_at"), "attempts"))


def stream_overdue_replies(spark: SparkSession, tables: str) -> DataFrame:
    """Overdue articles after all landed rows; a later call goes on with what landed since."""
    base = config.job_dir(spark, "stream_overdue_replies", config.input_tag(tables))
    return run_overdue_replies(landed_table(spark, tables, "articles"), landed_table(spark, tables, "article_replies"),
                               f"{base}/out", f"{base}/checkpoint")

# Tasks get this code with the job, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
