"""The news digest: relevant articles as one HTML text per report."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from briefkit.functions.columns import MICROS_PER_DAY, html_escape, utc_date
from briefkit.operators import articles as ops
from briefkit.operators.replies import latest_replies

NO_NEWS = "No relevant news articles today."
# The article fields a digest needs; narrowing to them early keeps the other
# columns out of the scan and out of every shuffle.
DIGEST_FIELDS = ("article_id", "title", "url", "published_at")


def digest_item(title: Column, summary: Column, url: Column) -> Column:
    """``<b>title</b><br>summary<br><a href='url'>url</a><br><br>``, escaped."""
    link = html_escape(url)
    return F.concat(F.lit("<b>"), html_escape(title), F.lit("</b><br>"), html_escape(summary),
                    F.lit("<br><a href='"), link, F.lit("'>"), link, F.lit("</a><br><br>"))


def assemble(items: DataFrame, by=(), groups: DataFrame | None = None) -> DataFrame:
    """``(*by, items, digest)``: items concatenated newest first (ties by
    article_id).  ``groups`` lists every group to report, so a group without
    items gets 0 and the no-news sentence."""
    def joined(*order: Column) -> Column:
        rows = F.collect_list(F.struct(*[part.alias(f"o{n}") for n, part in enumerate(order)], F.col("item").alias("item")))
        return F.array_join(F.transform(F.array_sort(rows), lambda row: row["item"]), "")

    # Minutes are joined first, so a busy day's items are put together by many tasks.
    minute = F.floor(F.unix_micros("published_at") / F.lit(60_000_000)).alias("_minute")
    parts = (items.groupBy(*by, minute).agg(F.count(F.lit(1)).alias("items"),
                                            joined(-F.unix_micros("published_at"), F.col("article_id")).alias("item")))
    agg = parts.groupBy(*by).agg(F.sum("items").cast("int").alias("items"), joined(-F.col("_minute")).alias("digest"))
    if groups is not None:
        agg = groups.join(agg, list(by), "left")
    count = F.coalesce(F.col("items"), F.lit(0))
    return agg.select(*by, count.alias("items"),
                      F.when(count == F.lit(0), F.lit(NO_NEWS)).otherwise(F.col("digest")).alias("digest"))


def relevant_items(candidates: DataFrame, replies: DataFrame, by=()) -> DataFrame:
    """Digest items of the candidates whose reply in force is relevant.  Only
    the candidates' replies are aggregated."""
    wanted = candidates.select(F.struct(*candidates.columns).alias("article"), "article_id")
    theirs = replies.join(wanted, "article_id")
    if "known_until" in candidates.columns:
        theirs = theirs.where(F.unix_micros("requested_at") <= F.col("article.known_until"))
    latest = latest_replies(theirs, "article").where(F.col("relevant"))
    return (latest.select("reply", "article.*")
            .select(*by, "article_id", "published_at",
                    digest_item(F.col("title"), F.col("reply"), F.col("url")).alias("item")))


def news_candidates(articles: DataFrame, terms: DataFrame, domains: DataFrame,
                    start: datetime, end: datetime, language: str = "en") -> DataFrame:
    """Articles in the language published in [start, end], from an outlet,
    on a watched topic.  The cheap filters run first (time and language reach
    the Parquet scan), so phrase matching only sees the survivors."""
    recent = ops.filter_recent_articles(articles, end, (end - start) / timedelta(hours=1), language)
    return ops.on_topic(recent, terms, domains)


def digest_articles(articles: DataFrame, terms: DataFrame, domains: DataFrame, as_of_ts: datetime,
                    limit: int | None = 40, hours: int = 24, language: str = "en") -> DataFrame:
    """The newest ``limit`` candidates, then one per URL key."""
    candidates = news_candidates(articles, terms, domains, as_of_ts - timedelta(hours=hours), as_of_ts, language)
    newest = candidates if limit is None else ops.newest_articles(candidates, limit).drop("rank")
    return ops.dedup_articles(newest)


def news_digest(articles: DataFrame, terms: DataFrame, domains: DataFrame, replies: DataFrame,
                as_of_ts: datetime, limit: int | None = 40, hours: int = 24,
                language: str = "en") -> DataFrame:
    """One row ``(items, digest)`` of the report's articles with a relevant reply, newest first."""
    kept = digest_articles(articles, terms, domains, as_of_ts, limit, hours, language).select(*DIGEST_FIELDS)
    return assemble(relevant_items(kept, replies))


def digest_of_run(run: DataFrame) -> DataFrame:
    """``(items, digest)`` of the relevant rows of a daily news run."""
    return assemble(run.where("relevant").select("article_id", "published_at",
                                                 digest_item(F.col("title"), F.col("reply"), F.col("url")).alias("item")))


def report_dates_of(published_at: Column, first: date, last: date, at: time, hours: int) -> Column:
    """Report dates d in [first, last] whose window [d at - hours, d at]
    contains ``published_at`` (one or two dates for a 24-hour window)."""
    at_us = (at.hour * 3600 + at.minute * 60 + at.second) * 1_000_000
    shifted = F.unix_micros(published_at) - F.lit(at_us)
    lo = F.greatest(F.ceil(shifted / F.lit(MICROS_PER_DAY)).cast("int"),
                    F.lit((first - date(1970, 1, 1)).days))
    hi = F.least(F.floor((shifted + F.lit(hours * 3_600_000_000)) / F.lit(MICROS_PER_DAY)).cast("int"),
                 F.lit((last - date(1970, 1, 1)).days))
    days = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))
    return F.transform(days, lambda d: F.date_from_unix_date(d))


def news_digest_by_day(articles: DataFrame, terms: DataFrame, domains: DataFrame, replies: DataFrame,
                       first: date, last: date, at: time = time(12), limit: int | None = 40,
                       hours: int = 24, language: str = "en", as_known: bool = False) -> DataFrame:
    """``(report_date, items, digest)`` for every report date first..last,
    each exactly as ``news_digest`` at that date's report time.  ``as_known``
    leaves out articles fetched and replies requested after that time.  Every
    article is tagged with the (at most two) report dates whose window holds
    it, and the rest runs per report date in one plan."""
    start = datetime.combine(first, at, tzinfo=timezone.utc) - timedelta(hours=hours)
    end = datetime.combine(last, at, tzinfo=timezone.utc)
    candidates = news_candidates(articles, terms, domains, start, end, language).select(*DIGEST_FIELDS, "fetched_at")
    tagged = candidates.withColumn("report_date", F.explode(
        report_dates_of(F.col("published_at"), first, last, at, hours)))
    report_time = (F.unix_date("report_date") * F.lit(MICROS_PER_DAY)
                   + F.lit((at.hour * 3600 + at.minute * 60 + at.second) * 1_000_000))
    tagged = tagged.withColumn("known_until", report_time if as_known else F.lit(2**63 - 1))
    if as_known:
        tagged = tagged.where(F.unix_micros("fetched_at") <= F.col("known_until"))
    top = tagged if limit is None else ops.newest_articles(tagged, limit, by=("report_date",)).drop("rank")
    kept = ops.dedup_articles(top, by=("report_date",))
    calendar = articles.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("report_date"))
    return assemble(relevant_items(kept, replies, by=("report_date",)), by=("report_date",), groups=calendar)


def build_digest(articles: DataFrame, replies: DataFrame, first: date, last: date) -> DataFrame:
    """``(day, items, digest)`` per UTC publication day first..last from
    every article whose reply in force is relevant."""
    dated = articles.select(*DIGEST_FIELDS).withColumn("day", utc_date(F.col("published_at")))
    calendar = articles.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    return assemble(relevant_items(dated, replies, by=("day",)), by=("day",), groups=calendar)
