"""Streaming jobs over landed news data.

* ``run_scan_articles``: flattens search responses as they land; article rows
  and the quarantine of unreadable responses are written per batch id.
* ``run_article_dedup``: keeps the newest article per URL key.  The winner
  per key is Spark's own streaming aggregation state (a minimum over the
  newest-first key), so a late, older copy never wins; each batch's changed
  keys are upserted into a new version of the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from briefkit import config
from briefkit.functions.columns import url_key
from briefkit.sources import responses as rs
from briefkit.sources import versions
from briefkit.streaming.common import batch_folder, landed_table, read_batches, run_to_end, write_once

SCANNED = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("source_name", T.StringType()), T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("published_at", T.TimestampType()),
    T.StructField("content", T.StringType())])

QUARANTINE = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("reason", T.StringType()), T.StructField("code", T.StringType()),
    T.StructField("message", T.StringType())])

DEDUPED = T.StructType([
    T.StructField("url_key", T.StringType()), T.StructField("article_id", T.LongType()),
    T.StructField("url", T.StringType()), T.StructField("published_at", T.TimestampType())])


def run_scan_articles(responses: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Land every available response file; return all article rows so far.
    Unreadable or failed responses go to ``out/quarantine``."""
    spark = responses.sparkSession

    def store(batch: DataFrame, batch_id: int) -> None:
        parsed = rs.parse_payloads(batch).persist()
        write_once(rs.response_articles(parsed), batch_folder(f"{out}/articles", batch_id))
        write_once(rs.bad_responses(parsed), batch_folder(f"{out}/quarantine", batch_id))
        parsed.unpersist()

    query = (responses.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)
    return read_batches(spark, f"{out}/articles", SCANNED)


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/quarantine", QUARANTINE)


def run_article_dedup(articles: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Consume every available article file; return the newest article per
    URL key over everything consumed so far."""
    spark = articles.sparkSession
    newest = F.coalesce(-F.unix_micros(F.col("published_at")), F.lit(2**63 - 1))
    winners = (articles.withColumn("url_key", url_key(F.col("url")))
               .groupBy("url_key")
               .agg(F.min(F.struct(newest.alias("o"), F.col("article_id").alias("i"),
                                   F.struct("article_id", "url", "published_at").alias("row"))).alias("best")))
    result_dir = f"{out}/result"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if versions.finished(spark, versions.version_path(result_dir, batch_id)):
            return
        changed = batch.select("url_key", "best.row.*")
        previous = versions.latest(spark, result_dir, before=batch_id)
        if previous is not None:
            held = spark.read.schema(DEDUPED).parquet(versions.version_path(result_dir, previous))
            changed = held.join(changed.select("url_key"), "url_key", "left_anti").unionByName(changed)
        versions.write_version(changed.select(*DEDUPED.fieldNames()), result_dir, batch_id)

    query = (winners.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    return versions.read_latest(spark, result_dir, DEDUPED)


def stream_scan_articles(spark: SparkSession, tables: str) -> DataFrame:
    base = config.job_dir(spark, "stream_scan_articles", config.input_tag(tables))
    responses = landed_table(spark, tables, "news_responses")
    return run_scan_articles(responses, f"{base}/out", f"{base}/checkpoint")


def stream_article_dedup(spark: SparkSession, tables: str) -> DataFrame:
    base = config.job_dir(spark, "stream_article_dedup", config.input_tag(tables))
    articles = landed_table(spark, tables, "articles")
    return run_article_dedup(articles, f"{base}/out", f"{base}/checkpoint")
