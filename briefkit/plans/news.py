"""News reports over ``articles``, ``topic_terms``, ``outlet_domains``,
``article_replies`` and ``news_responses`` of a tables folder."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briefkit import config
from briefkit.functions.columns import is_not_relevant, lit_instant, strip_ws, utc_date
from briefkit.operators import articles as ops
from briefkit.operators import digest as dg
from briefkit.operators import bursts, inference, intake, relevance, stories
from briefkit.operators import replies as rp
from briefkit.sources import responses as rs
from briefkit.sources.tables import read_table

REPORT_TIME = datetime(2024, 6, 30, 12, 0, tzinfo=timezone.utc)
DIGEST_FIRST = date(2024, 4, 2)
SPAN_FIRST = date(2024, 4, 1)
SPAN_LAST = date(2024, 6, 30)
PREFILTER_SPLIT = datetime(2024, 6, 1, tzinfo=timezone.utc)


def _t(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


def scan_articles(spark: SparkSession, tables: str) -> DataFrame:
    return rs.scan_articles(_t(spark, tables, "news_responses"))


def bad_responses(spark: SparkSession, tables: str) -> DataFrame:
    return rs.bad_responses(rs.parse_payloads(_t(spark, tables, "news_responses")))


def match_keywords(spark: SparkSession, tables: str) -> DataFrame:
    return ops.match_keywords(_t(spark, tables, "articles"), _t(spark, tables, "topic_terms"))


def filter_domains(spark: SparkSession, tables: str) -> DataFrame:
    return ops.filter_domains(_t(spark, tables, "articles"), _t(spark, tables, "outlet_domains"))


def filter_recent_articles(spark: SparkSession, tables: str, as_of_ts: datetime = REPORT_TIME,
                           hours: int = 24, language: str = "en") -> DataFrame:
    recent = ops.filter_recent_articles(_t(spark, tables, "articles"), as_of_ts, hours, language)
    return recent.select("article_id", "published_at")


def newest_articles(spark: SparkSession, tables: str, as_of_ts: datetime = REPORT_TIME,
                    limit: int | None = 40, hours: int = 24) -> DataFrame:
    """Candidates (recent, from an outlet, on a topic) newest first, cut to
    ``limit`` before any deduplication, as the search returns them."""
    candidates = dg.news_candidates(_t(spark, tables, "articles"), _t(spark, tables, "topic_terms"),
                                    _t(spark, tables, "outlet_domains"),
                                    as_of_ts - timedelta(hours=hours), as_of_ts)
    return ops.newest_articles(candidates, limit).select("rank", "article_id", "url", "published_at")


def dedup_articles(spark: SparkSession, tables: str) -> DataFrame:
    return ops.dedup_articles(_t(spark, tables, "articles").select("article_id", "url", "published_at")).select(
        "url_key", "article_id", "url", "published_at")


def article_prompts(spark: SparkSession, tables: str) -> DataFrame:
    return ops.article_prompts(_t(spark, tables, "articles"))


def summarise_articles(spark: SparkSession, tables: str,
                       model: inference.Model = inference.offline_summary_model,
                       max_tokens: int = 100) -> DataFrame:
    """Model reply per article prompt, stored as received (see inference)."""
    prompts = ops.article_prompts(_t(spark, tables, "articles"))
    return inference.summarise_articles(prompts, model, config.job_dir(spark, "model_replies"), max_tokens)


def latest_replies(spark: SparkSession, tables: str) -> DataFrame:
    return rp.latest_replies(_t(spark, tables, "article_replies"))


def filter_relevant(spark: SparkSession, tables: str, exact: bool = False) -> DataFrame:
    return rp.filter_relevant(_t(spark, tables, "article_replies"), exact)


def failed_summaries(spark: SparkSession, tables: str) -> DataFrame:
    return rp.failed_summaries(_t(spark, tables, "articles"), _t(spark, tables, "article_replies"))


def build_digest(spark: SparkSession, tables: str, first: date = SPAN_FIRST,
                 last: date = SPAN_LAST) -> DataFrame:
    return dg.build_digest(_t(spark, tables, "articles"), _t(spark, tables, "article_replies"), first, last)


def news_digest(spark: SparkSession, tables: str, as_of_ts: datetime = REPORT_TIME,
                limit: int | None = 40) -> DataFrame:
    """The news section: one row (items, digest)."""
    return dg.news_digest(_t(spark, tables, "articles"), _t(spark, tables, "topic_terms"),
                          _t(spark, tables, "outlet_domains"), _t(spark, tables, "article_replies"),
                          as_of_ts, limit)


def news_digest_by_day(spark: SparkSession, tables: str, first: date = DIGEST_FIRST,
                       last: date = SPAN_LAST) -> DataFrame:
    return dg.news_digest_by_day(_t(spark, tables, "articles"), _t(spark, tables, "topic_terms"),
                                 _t(spark, tables, "outlet_domains"), _t(spark, tables, "article_replies"),
                                 first, last)


def daily_news_run(spark: SparkSession, tables: str, as_of_ts: datetime = REPORT_TIME,
                   model: inference.Model = inference.offline_summary_model, limit: int | None = 40,
                   store: str | None = None, articles: DataFrame | None = None) -> DataFrame:
    """The articles of one report with their replies; the model is asked about
    those without a usable one.  Its replies are kept, so a later run asks only
    about new articles and about failed calls.  ``digest_of_run`` makes the text.
    ``articles`` takes the place of the landed table, for instance with added rows."""
    articles = _t(spark, tables, "articles") if articles is None else articles
    chosen = (dg.digest_articles(articles.where(F.col("fetched_at") <= lit_instant(as_of_ts)),
                                 _t(spark, tables, "topic_terms"), _t(spark, tables, "outlet_domains"), as_of_ts, limit))
    path = config.run_dir(spark, "daily_news_run")
    chosen.write.parquet(path)
    chosen = spark.read.schema(chosen.schema).parquet(path)
    replies = _t(spark, tables, "article_replies").where(F.col("requested_at") <= lit_instant(as_of_ts))
    held = rp.latest_replies(replies.join(chosen.select("article_id"), "article_id", "left_semi"))
    both = chosen.join(held.select("article_id", F.col("reply").alias("held")), "article_id", "left")
    missing = ops.article_prompts(both.where(F.col("held").isNull()))
    new = inference.summarise_articles(missing, model, store or config.job_dir(spark, "model_replies"))
    answered = ops.newest_articles(both, limit).join(new.select("article_id", "reply"), "article_id", "left")
    reply = strip_ws(F.coalesce("held", "reply"))
    return answered.select(
        "rank", "article_id", "url", F.col("held").isNull().alias("asked"), reply.alias("reply"),
        (reply.isNotNull() & ~F.coalesce(is_not_relevant(reply), F.lit(True))).alias("relevant"), "title", "published_at")


def news_run(spark: SparkSession, tables: str, as_of_ts: datetime = REPORT_TIME, digests: str | None = None) -> DataFrame:
    """The day's articles with their replies, after the model was asked where needed.
    The digest of the relevant ones is stored below ``digests``, in a folder per report date."""
    digests = digests or config.job_dir(spark, "news_digests", config.input_tag(tables))
    path = config.run_dir(spark, "daily_news_run")
    run = daily_news_run(spark, tables, as_of_ts)
    run.write.parquet(path)
    run = spark.read.schema(run.schema).parquet(path)
    dg.digest_of_run(run).write.mode("overwrite").parquet(f"{digests}/{as_of_ts.date().isoformat()}")
    return run.drop("title", "published_at")


def term_mentions_daily(spark: SparkSession, tables: str) -> DataFrame:
    return ops.term_mentions_daily(_t(spark, tables, "articles"), _t(spark, tables, "topic_terms"))


def term_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """Periods in which the news suddenly takes up a watched topic."""
    return bursts.term_bursts(_t(spark, tables, "articles"), _t(spark, tables, "topic_terms"))


def outlet_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Articles per outlet entry and UTC day, with how many got a reply and
    how many were judged relevant by the reply in force."""
    articles = _t(spark, tables, "articles")
    outlets = ops.filter_domains(articles, _t(spark, tables, "outlet_domains"), utc_date(F.col("published_at")).alias("day"))
    latest = rp.latest_replies(_t(spark, tables, "article_replies")).select("article_id", "relevant")
    return (outlets.join(latest, "article_id", "left")
            .groupBy("domain", "day")
            .agg(F.count(F.lit(1)).alias("articles"), F.count("relevant").alias("replied"),
                 F.count(F.when(F.col("relevant"), F.lit(1))).alias("relevant")))


def syndicated_titles(spark: SparkSession, tables: str) -> DataFrame:
    return ops.syndicated_titles(_t(spark, tables, "articles"))


def story_clusters(spark: SparkSession, tables: str, threshold: float = 0.5) -> DataFrame:
    """Copies of one story across outlets, grouped, so that each story is read once."""
    return stories.story_clusters(_t(spark, tables, "articles"), threshold)


def refresh_articles(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Articles of landed responses that the articles table lacked.  Runs that
    share a ``store`` add each article once; without one, this is a first run."""
    return intake.refresh_articles(_t(spark, tables, "news_responses"), _t(spark, tables, "articles"),
                                   store or config.run_dir(spark, "articles"))


def relevance_prefilter(spark: SparkSession, tables: str) -> DataFrame:
    """Relevance score per article from a model fitted on past verdicts."""
    return relevance.relevance_prefilter(_t(spark, tables, "articles"), _t(spark, tables, "article_replies"))


def prefilter_cutoff(spark: SparkSession, tables: str, split: datetime = PREFILTER_SPLIT, max_loss: float = 0.05,
                     store: str | None = None) -> DataFrame:
    """Scores of later articles under a model of earlier verdicts, and the cut-off that spares the most model calls."""
    return relevance.prefilter_cutoff(_t(spark, tables, "judged_articles"), split, max_loss,
                                      store or config.run_dir(spark, "prefilter"))
