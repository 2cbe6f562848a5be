"""The brief: cadence, news and traffic combined per due subscription."""

from __future__ import annotations

from datetime import date, datetime, time, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from briefkit import config
from briefkit.functions.cadence import calendar, is_due
from briefkit.functions.columns import lit_date, lit_instant
from briefkit.operators import briefs as br
from briefkit.operators import cadence as cd
from briefkit.operators import digest as dg
from briefkit.operators import inference, intake, sending
from briefkit.plans.cadence import apply_reply_commands_to
from briefkit.plans.news import daily_news_run
from briefkit.sources import versions
from briefkit.sources.tables import read_table

REPORT_DATE = date(2024, 6, 30)
BACKFILL_FIRST = date(2024, 4, 7)
NEWS_TIME = time(12)
DELIVERY_TIME = datetime(2024, 6, 30, 12, tzinfo=timezone.utc)
DELIVERED = ["subscription_id", "report_date", "recipients", "items", "news", "traffic"]


def _t(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


def _news(spark: SparkSession, tables: str, report_date: date) -> DataFrame:
    as_of_ts = datetime.combine(report_date, NEWS_TIME, tzinfo=timezone.utc)
    digest = dg.news_digest(_t(spark, tables, "articles"), _t(spark, tables, "topic_terms"),
                            _t(spark, tables, "outlet_domains"), _t(spark, tables, "article_replies"), as_of_ts)
    return digest.select(lit_date(report_date).alias("report_date"), "items", "digest")


def _due_now(current: DataFrame, report_date: date) -> DataFrame:
    """Subscriptions due on ``report_date``.  The date column comes from the
    calendar generator rather than a literal, so the later join with the
    sections stays an equi-join instead of being constant-folded away."""
    return (current.where(is_due(F.col("effective"), lit_date(report_date)))
            .select("subscription_id", F.explode(calendar(report_date, report_date)).alias("report_date"),
                    "effective", "recipients"))


def assemble_briefs(spark: SparkSession, tables: str, report_date: date = REPORT_DATE,
                    model: inference.Model = inference.offline_narrative_model) -> DataFrame:
    """Briefs of one report date for the subscriptions due then, after the
    unread reply commands are applied (nothing is written)."""
    current = cd.apply_commands(_t(spark, tables, "messages"), _t(spark, tables, "allowed_senders"),
                                _t(spark, tables, "subscriptions"))
    traffic = br.traffic_section(spark, tables, report_date, report_date, model)
    return br.assemble_briefs(_due_now(current, report_date), _news(spark, tables, report_date),
                              traffic)


def write_briefs(spark: SparkSession, tables: str, report_date: date = REPORT_DATE,
                 outbox: str | None = None) -> DataFrame:
    """Assemble and store one report date's briefs in the outbox."""
    outbox = outbox or config.job_dir(spark, "outbox", config.input_tag(tables))
    current = cd.apply_commands(_t(spark, tables, "messages"), _t(spark, tables, "allowed_senders"),
                                _t(spark, tables, "subscriptions"))
    due = _due_now(current, report_date)
    sections = None if due.isEmpty() else br.brief_sections(
        _news(spark, tables, report_date), br.traffic_section(spark, tables, report_date, report_date))
    return br.write_briefs(due, sections, outbox, report_date, report_date)


def daily_brief_run(spark: SparkSession, tables: str, report_date: date = REPORT_DATE,
                    state: str | None = None, outbox: str | None = None,
                    model: inference.Model = inference.offline_narrative_model,
                    summary_model: inference.Model = inference.offline_summary_model) -> DataFrame:
    """The whole daily run: apply the unread reply commands (keeping them and
    marking the messages consumed), find the due subscriptions, ask the model
    about new articles, build the sections, assemble and store.  When nobody is
    due, no section is built and no model is called."""
    state = state or config.job_dir(spark, "daily_brief_run", config.input_tag(tables))
    outbox = outbox or f"{state}/outbox"
    due = _due_now(apply_reply_commands_to(spark, tables, f"{state}/cadence"), report_date)
    if due.isEmpty():
        return br.write_briefs(due, None, outbox, report_date, report_date)
    articles = daily_news_run(spark, tables, datetime.combine(report_date, NEWS_TIME, tzinfo=timezone.utc), summary_model)
    news = dg.digest_of_run(articles).select(lit_date(report_date).alias("report_date"), "items", "digest")
    traffic = br.traffic_section(spark, tables, report_date, report_date, model)
    return br.write_briefs(due, br.brief_sections(news, traffic), outbox, report_date, report_date)


def send_outbox(spark: SparkSession, tables: str, report_date: date = REPORT_DATE, sender: sending.Sender = sending.accept_all,
                outbox: str | None = None, record: str | None = None) -> DataFrame:
    """Store the briefs of a report date and hand each to ``sender`` once.

    Returns the sending record of that date.  The record lies apart from the
    outbox, so briefs that are rebuilt are not sent again."""
    record = record or config.job_dir(spark, "sending_record", config.input_tag(tables))
    return sending.send_briefs(write_briefs(spark, tables, report_date, outbox), sender, record, report_date).drop("edition")


EDITION = T.StructType([T.StructField("items", T.IntegerType()), T.StructField("news", T.StringType()), T.StructField("traffic", T.StringType())])


def deliver_daily_brief(spark: SparkSession, tables: str, as_of_ts: datetime = DELIVERY_TIME,
                        model: inference.Model = inference.one_word_model, sender: sending.Sender = sending.accept_all,
                        state: str | None = None) -> DataFrame:
    """From landed responses, reply mail and events to sent briefs, in one run.

    Reply commands are applied, the articles of landed responses are added, the
    model is asked about the day's articles without a reply, and the sections are
    built and stored once.  ``sender`` gets each due brief from what was stored.

    Each set of sections is an edition, and the sending record names the edition
    of every brief.  So the result shows accepted briefs as they were sent, and a
    run after a stop, or with more subscribers, builds an edition only for those
    who still wait.  When nobody does, no section is built and no model is called.

    Returns ``(subscription_id, report_date, recipients, items, news, traffic)`` of all
    briefs of the date that were accepted; where the events cannot be read,
    ``traffic`` is an error banner.
    """
    report_date = as_of_ts.astimezone(timezone.utc).date()
    state = state or config.job_dir(spark, "deliver_daily_brief", config.input_tag(tables))
    record, editions = f"{state}/sent", f"{state}/editions/{report_date.isoformat()}"
    due = _due_now(apply_reply_commands_to(spark, tables, f"{state}/cadence"), report_date)
    if not sending.waiting(due, record, report_date).isEmpty():
        articles = _t(spark, tables, "articles")
        intake.refresh_articles(_t(spark, tables, "news_responses").where(F.col("fetched_at") <= lit_instant(as_of_ts)), articles, f"{state}/articles")
        run = daily_news_run(spark, tables, as_of_ts, model, store=f"{state}/model_replies",
                             articles=intake.current_articles(articles, f"{state}/articles"))
        news = dg.digest_of_run(run).select(lit_date(report_date).alias("report_date"), "items", "digest")
        traffic = br.traffic_section(spark, tables, report_date, report_date, model)
        briefs = br.write_briefs(due, br.brief_sections(news, traffic), f"{state}/outbox", report_date, report_date)
        number = (versions.latest(spark, editions) or 0) + 1
        sections = br.read_sections(spark, f"{state}/outbox", report_date, report_date)
        versions.write_version(sections.select(F.col("news_items").alias("items"), F.col("news_digest").alias("news"),
                                               F.coalesce("comparison_text", "traffic_error").alias("traffic")), editions, number)
        sending.send_briefs(briefs.withColumn("edition", F.lit(number).cast("bigint")), sender, record, report_date)
    sent = sending.sending_record(spark, record, report_date)
    stored = [spark.createDataFrame([], T.StructType([*EDITION, T.StructField("edition", T.LongType())]))]
    for number in versions.versions(spark, editions):
        one = spark.read.schema(EDITION).parquet(versions.version_path(editions, number))
        stored.append(one.withColumn("edition", F.lit(number).cast("bigint")))
    return sent.join(reduce(DataFrame.unionByName, stored), "edition").select(*DELIVERED)


def brief_backfill(spark: SparkSession, tables: str, first: date = BACKFILL_FIRST, last: date = REPORT_DATE,
                   outbox: str | None = None,
                   model: inference.Model = inference.offline_narrative_model) -> DataFrame:
    """Rebuild the outbox for report dates first..last: each date uses the
    frequency in force on that day (replayed from the reply history), the
    traffic windows of that day, and the news and replies known at its report
    time.  One plan for all dates.  Returns the addressed rows; ``read_outbox``
    joins the sections."""
    outbox = outbox or config.job_dir(spark, "backfill_outbox", config.input_tag(tables))
    subscriptions = _t(spark, tables, "subscriptions")
    history = cd.frequency_history(_t(spark, tables, "messages"), _t(spark, tables, "allowed_senders"),
                                   subscriptions, first, last)
    due = (history.where(F.col("due")).select("subscription_id", "report_date", "effective")
           .join(subscriptions.select("subscription_id", "recipients"), "subscription_id", "left"))
    traffic = br.traffic_section(spark, tables, first, last, model)
    news = dg.news_digest_by_day(_t(spark, tables, "articles"), _t(spark, tables, "topic_terms"), _t(spark, tables, "outlet_domains"),
                                 _t(spark, tables, "article_replies"), first, last, NEWS_TIME, as_known=True)
    br.write_briefs(due, br.brief_sections(news, traffic), outbox, first, last)
    return br.read_recipients(spark, outbox, first, last)


def traffic_section(spark: SparkSession, tables: str, report_date: date = REPORT_DATE,
                    model: inference.Model = inference.offline_narrative_model) -> DataFrame:
    return br.traffic_section(spark, tables, report_date, report_date, model)
