"""Article intake, the mail hand-over and the learned cut-off, against plain-Python readings."""

import json
import os
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from briefkit.operators import relevance
from briefkit.plans import briefs, news
from briefkit.sources.tables import read_table
from tests.support import tables_dir


def expected_articles(folder):
    """url key -> (url, title, language) of the element that a refresh must add."""
    held = {url.split("?")[0] for url in pq.read_table(f"{folder}/articles.parquet", columns=["url"])["url"].to_pylist() if url is not None}
    found = {}
    for row in pq.read_table(f"{folder}/news_responses.parquet").to_pylist():
        try:
            payload = json.loads(row["payload"])
        except (TypeError, ValueError):
            continue
        if not isinstance(payload, dict) or payload.get("status") != "ok":
            continue
        request = dict(part.split("=", 1) for part in row["request"].split("&") if "=" in part)
        for position, item in enumerate(payload.get("articles") or []):
            url, published = item.get("url"), item.get("publishedAt")
            if url is None or published is None or url.split("?")[0] in held:
                continue
            at = datetime.fromisoformat(published.replace("Z", "+00:00"))
            order = (-at.timestamp(), row["response_id"], position)
            entry = (order, (url, item.get("title"), request.get("language")))
            found[url.split("?")[0]] = min(found.get(url.split("?")[0], entry), entry)
    return {key: entry[1] for key, entry in found.items()}


def test_each_brief_is_handed_over_once(spark, tmp_path):
    calls, folder = str(tmp_path / "calls"), tables_dir("sf0.001")
    os.mkdir(calls)

    def send(refuse):
        def sender(key, brief):
            with open(f"{calls}/{key.replace('/', '_')}", "a") as out:
                out.write("x")
            if refuse and brief["subscription_id"] % 3 == 0:
                raise ConnectionError("refused")
            return not refuse or brief["subscription_id"] % 3 == 1
        return briefs.send_outbox(spark, folder, sender=sender, outbox=str(tmp_path / "outbox"), record=str(tmp_path / "record")).collect()

    stored = {r["subscription_id"]: r["recipients"] for r in briefs.write_briefs(spark, folder, outbox=str(tmp_path / "other")).collect()
              if any(r["recipients"] or [])}
    first = {r["subscription_id"]: r["recipients"] for r in send(refuse=True)}
    assert first == {key: value for key, value in stored.items() if key % 3 == 1}
    for _ in range(2):
        assert {r["subscription_id"]: r["recipients"] for r in send(refuse=False)} == stored
    sizes = {int(name.split("_")[1]): os.path.getsize(f"{calls}/{name}") for name in os.listdir(calls)}
    assert sizes == {key: 1 if key % 3 == 1 else 2 for key in stored}


def test_cutoff_is_the_highest_that_loses_few(spark, tmp_path):
    folder = tables_dir("sf0.01")
    rows = news.prefilter_cutoff(spark, folder, store=str(tmp_path / "a")).collect()
    relevant = [r["score"] for r in rows if r["relevant"]]
    allowed = [r["score"] for r in rows if sum(s < r["score"] for s in relevant) <= 0.05 * len(relevant)]
    assert {r["cutoff"] for r in rows} == {max(allowed)}
    assert all(r["keep"] == (r["score"] >= r["cutoff"]) for r in rows)
    others = [r for r in rows if not r["relevant"]]
    assert sum(not r["keep"] for r in others) >= len(others) / 2
    # Later verdicts do not reach the scores.
    judged = read_table(spark, folder, "judged_articles")
    flipped = judged.withColumn("reply", F.when(F.col("published_at") >= F.lit(news.PREFILTER_SPLIT), F.lit("Not relevant.")).otherwise(F.col("reply")))
    again = relevance.prefilter_cutoff(flipped.where(judged.reply.isNotNull()), news.PREFILTER_SPLIT, 0.05, str(tmp_path / "b")).collect()
    assert {r["judged_id"]: round(r["score"], 6) for r in again} == {r["judged_id"]: round(r["score"], 6) for r in rows}
    # Nothing relevant to lose: the best score is the cut-off.
    assert {r["cutoff"] for r in again} == {max(r["score"] for r in again)}


def test_cutoff_without_earlier_verdicts(spark, tmp_path):
    judged = read_table(spark, tables_dir("sf0.001"), "judged_articles")
    rows = relevance.prefilter_cutoff(judged, datetime(2000, 1, 1, tzinfo=timezone.utc), 0.05, str(tmp_path)).collect()
    assert rows and all(r["score"] == 0 and r["keep"] for r in rows)
