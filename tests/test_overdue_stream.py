"""Overdue model replies from two streams, against a plain count over all rows."""

import random
from datetime import datetime, timedelta, timezone

from briefkit.streaming import overdue
from briefkit.streaming.common import landed_stream

START = datetime(2024, 5, 1, 20, 0, tzinfo=timezone.utc)
ARTICLES, REPLIES = "article_id bigint, fetched_at timestamp", "article_id bigint, requested_at timestamp, reply string"


def expected(articles, replies):
    now = max(at for _, at, *_ in articles + replies)
    found = {}
    for article, fetched in articles:
        due = fetched + timedelta(hours=24)
        tries = [reply for one, at, reply in replies if one == article and at <= due]
        if due < now and not any(reply is not None for reply in tries):
            found[article] = (due, len(tries))
    return found


def test_any_order_and_restarts(spark, tmp_path):
    draw = random.Random(3)
    articles = [(n, START + timedelta(hours=n)) for n in range(60)]
    replies = [(draw.randint(0, 70), START + timedelta(hours=draw.randint(-5, 95)), draw.choice([None, None, "A summary."])) for _ in range(110)]
    replies += [(7, START + timedelta(hours=7 + 24), "Exactly in time."), (8, START + timedelta(hours=8 + 24, microseconds=1), "Too late.")]
    draw.shuffle(articles)
    draw.shuffle(replies)
    out, current = str(tmp_path / "out"), {}
    for part in range(3):
        some_articles, some_replies = articles[:20 * (part + 1)], replies[:40 * (part + 1)]
        spark.createDataFrame(some_articles[20 * part:], ARTICLES).coalesce(1).write.mode("append").parquet(str(tmp_path / "articles"))
        spark.createDataFrame(some_replies[40 * part:], REPLIES).coalesce(1).write.mode("append").parquet(str(tmp_path / "replies"))
        streams = [landed_stream(spark, str(tmp_path / name), spark.createDataFrame([], schema).schema)
                   for name, schema in (("articles", ARTICLES), ("replies", REPLIES))]
        found = overdue.run_overdue_replies(*streams, out, str(tmp_path / "progress"))
        rows = {row.article_id: (row.due_at.astimezone(timezone.utc), row.attempts) for row in found.collect()}
        assert rows == expected(some_articles, some_replies)
    # Whoever follows the warnings has the same list.
    for row in sorted(spark.read.parquet(f"{out}/warnings").collect(), key=lambda row: row.batch):
        current.pop(row.article_id, None)
        if not row.withdrawn:
            current[row.article_id] = (row.due_at.astimezone(timezone.utc), row.attempts)
    assert current == rows
