"""The relevance pre-filter, judged by held-out accuracy."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from briefkit import schemas
from briefkit.operators import relevance as rv
from briefkit.sources.tables import read_table
from tests.support import tables_dir

WORDS = ["archive", "harbour", "market", "weather", "football", "council", "library", "river", "school", "bridge"]


def synthetic(spark, n=400):
    """Made-up articles: relevant exactly when the text mentions 'heritage'."""
    arts, replies = [], []
    ts = datetime(2024, 1, 1, tzinfo=timezone.utc)
    for i in range(n):
        relevant = i % 3 == 0
        words = [WORDS[(i * 7 + k) % len(WORDS)] for k in range(6)] + (["heritage"] if relevant else [])
        arts.append((i, None, None, f"Story {i}", " ".join(words), f"https://a.example/{i}", None, ts, None,
                     "en", ts))
        replies.append((10_000 + i, i, "m", ts, "A summary." if relevant else "Not relevant.", None))
    return (spark.createDataFrame(arts, schemas.ARTICLES), spark.createDataFrame(replies, schemas.ARTICLE_REPLIES))


def accuracy(scored):
    return scored.select(F.avg(((F.col("score") > 0.5).cast("double") == F.col("label")).cast("double"))).first()[0]


def held_out(labelled, reg=1.0):
    train, test = rv.holdout_split(labelled)
    model = rv.fit_prefilter(train, reg=reg)
    return rv.score(model, test.select("article_id", "text")).join(test.select("article_id", "label"), "article_id")


def test_learns_a_signal_when_there_is_one(spark):
    articles, replies = synthetic(spark)
    assert accuracy(held_out(rv.labelled_articles(articles, replies), reg=0.01)) >= 0.95


def test_never_much_worse_than_the_base_rate(spark):
    folder = tables_dir("sf0.01")
    labelled = rv.labelled_articles(read_table(spark, folder, "articles"), read_table(spark, folder, "article_replies"))
    scored = held_out(labelled)
    base = scored.select(F.avg("label")).first()[0]
    assert accuracy(scored) >= max(base, 1 - base) - 0.1


def test_scores_every_article(spark):
    articles, replies = synthetic(spark, 60)
    out = rv.relevance_prefilter(articles, replies)
    assert out.count() == 60
    assert out.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
