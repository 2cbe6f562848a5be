"""News filters, deduplication and replies on hand-built articles."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from briefkit import schemas
from briefkit.operators import articles as ops
from briefkit.operators import digest as dg
from briefkit.operators import replies as rp

AS_OF = datetime(2024, 1, 30, 12, 0, tzinfo=timezone.utc)


def article(article_id, published, language, url, title, description, content):
    ts = datetime.fromisoformat(published).replace(tzinfo=timezone.utc)
    return (article_id, (None, "Outlet"), None, title, description, url, None, ts, content, language, ts)


ARTICLES = [
    article(1, "2024-01-30T11:00:00", "en", "https://news.example/a?x=1", "Diaspora voices", "d1", "c1"),
    article(2, "2024-01-30T10:00:00", "en", "https://news.example/a?x=2", "Diaspora voices", "d2", "c2"),
    article(3, "2024-01-30T09:00:00", "en", "https://news.example/a#top", "Diaspora again", "", "c3"),
    article(4, "2024-01-30T08:00:00", "en", "https://www.news.example/b", "On Dual Heritage", None, None),
    article(5, "2024-01-29T12:00:00", "en", "https://news.example/c", "Boundary", "a diaspora", "c5"),
    article(6, "2024-01-29T11:59:59", "en", "https://news.example/d", "Diaspora", "d6", "c6"),
    article(7, "2024-01-30T07:00:00", "fr", "https://news.example/e", "Diaspora", "d7", "c7"),
    article(8, "2024-01-30T07:00:00", "en", "https://othernews.example/f", "Diaspora", "d8", "c8"),
    article(9, "2024-01-30T07:00:00", "en", "https://news.example/g", "Diasporas", "d9", "c9"),
]


@pytest.fixture(scope="module")
def articles(spark):
    return spark.createDataFrame(ARTICLES, schemas.ARTICLES)


@pytest.fixture(scope="module")
def terms(spark):
    return spark.createDataFrame([("diaspora",), ("  Dual Heritage ",), ("",)], schemas.TOPIC_TERMS)


@pytest.fixture(scope="module")
def domains(spark):
    return spark.createDataFrame([("news.example",), ("Some Outlet",)], schemas.OUTLET_DOMAINS)


def ids(df):
    return sorted(r["article_id"] for r in df.collect())


def test_filters_keep_recent_english_outlet_topic_articles(articles, terms, domains):
    kept = dg.news_candidates(articles, terms, domains, AS_OF.replace(day=29), AS_OF)
    assert ids(kept) == [1, 2, 3, 4, 5]


def test_dedup_after_the_cap(articles, terms, domains):
    kept = dg.news_candidates(articles, terms, domains, AS_OF.replace(day=29), AS_OF)
    assert ids(ops.dedup_articles(ops.newest_articles(kept, None).drop("rank"))) == [1, 3, 4, 5]
    assert ids(ops.dedup_articles(ops.newest_articles(kept, 2).drop("rank"))) == [1]


def test_dedup_is_idempotent_and_keeps_the_original_url(articles):
    once = ops.dedup_articles(articles).select("url_key", "article_id", "url", "published_at")
    twice = ops.dedup_articles(once.join(articles.select("article_id", "title", "description", "content",
                                                         "language"), "article_id"))
    assert {tuple(r) for r in once.collect()} == \
        {tuple(r) for r in twice.select("url_key", "article_id", "url", "published_at").collect()}
    assert once.where(F.col("article_id") == 1).first()["url"] == "https://news.example/a?x=1"


@pytest.mark.parametrize("text,hit", [
    ("ORAL HISTORY, again", True), ("moral history", False), ("oral historys", False),
    ("oral history", True), ("(oral history)", True), ("oral  history", False), ("oral-history", False),
    ("Ōral history", False), ("x oral history2", False)])
def test_whole_phrase_matching(spark, text, hit):
    arts = spark.createDataFrame([article(1, "2024-01-30T10:00:00", "en", "https://a.example/", text, None, None)],
                                 schemas.ARTICLES)
    terms = spark.createDataFrame([("oral history",)], schemas.TOPIC_TERMS)
    assert (ops.match_keywords(arts, terms).count() == 1) is hit


def test_domains_match_subdomains_only(spark):
    urls = ["https://www.ledger.example/a", "https://fakeledger.example/a", "https://ledger.example.net/a",
            "https://LEDGER.example:443/a", "ledger.example/no-scheme"]
    arts = spark.createDataFrame([article(i, "2024-01-30T10:00:00", "en", u, "t", None, None)
                                  for i, u in enumerate(urls)], schemas.ARTICLES)
    domains = spark.createDataFrame([(" Ledger.Example",), ("example",)], schemas.OUTLET_DOMAINS)
    got = {r["article_id"]: r["domain"] for r in ops.filter_domains(arts, domains).collect()}
    assert got == {0: " Ledger.Example", 1: "example", 3: " Ledger.Example"}


REPLIES = [
    (1, 1, "m", datetime(2024, 1, 1, 1, tzinfo=timezone.utc), "Not relevant", None),
    (2, 2, "m", datetime(2024, 1, 1, 1, tzinfo=timezone.utc), "NOT RELEVANT.", None),
    (3, 3, "m", datetime(2024, 1, 1, 1, tzinfo=timezone.utc), "Not relevant to sport, but a key story.", None),
    (4, 4, "m", datetime(2024, 1, 1, 1, tzinfo=timezone.utc), None, "timeout"),
    (5, 5, "m", datetime(2024, 1, 1, 1, tzinfo=timezone.utc), " Not relevant .", None),
    (6, 6, "m", datetime(2024, 1, 1, 1, tzinfo=timezone.utc), "Not Relevant!", None),
]


def test_relevance_default_and_exact(spark):
    replies = spark.createDataFrame(REPLIES, schemas.ARTICLE_REPLIES)
    assert ids(rp.filter_relevant(replies)) == [3, 6]
    assert ids(rp.filter_relevant(replies, exact=True)) == [2, 3, 5, 6]


def test_latest_reply_skips_failures_and_counts_attempts(spark):
    def t(hour):
        return datetime(2024, 1, 1, hour, tzinfo=timezone.utc)

    replies = spark.createDataFrame([
        (1, 7, "m", t(1), " first ", None), (2, 7, "m", t(2), None, "boom"),
        (3, 7, "m", t(1), "tie wins by id", None), (4, 8, "m", t(1), None, "boom")], schemas.ARTICLE_REPLIES)
    latest = {r["article_id"]: r for r in rp.latest_replies(replies).collect()}
    assert set(latest) == {7}
    assert (latest[7]["reply_id"], latest[7]["reply"], latest[7]["attempts"]) == (3, "tie wins by id", 3)


def test_digest_escapes_and_falls_back(spark, articles):
    empty = dg.assemble(spark.createDataFrame([], "article_id long, published_at timestamp, item string"))
    assert tuple(empty.first()) == (0, dg.NO_NEWS)
    item = spark.range(1).select(dg.digest_item(F.lit("A & <B>"), F.lit("it's \"x\""), F.lit(None))).first()[0]
    assert item == "<b>A &amp; &lt;B&gt;</b><br>it&#x27;s &quot;x&quot;<br><a href=''></a><br><br>"
