"""From landed tables to sent briefs, with a sender that fails and one that fills up."""

import json
import os
import shutil
from datetime import datetime, timezone

import pytest

from briefkit.operators import articles as ops
from briefkit.plans import briefs, cadence, news, traffic
from briefkit.sources.files import write_small
from tests.support import spark_rows, tables_dir

NOON = datetime(2024, 6, 30, 12, tzinfo=timezone.utc)


@pytest.fixture
def landed(spark, tmp_path):
    """The test tables with one made-up response that landed an hour before the report."""
    tables = str(tmp_path / "tables")
    shutil.copytree(tables_dir("sf0.001"), tables)
    os.chmod(tables, 0o755)  # the copy of a read-only folder is read-only too
    article = {"title": "Fresh <news>", "url": "https://{host}/fresh?x=1", "publishedAt": "2024-06-30T11:00:00Z", "description": "About {term}."}
    host = next(row.domain for row in spark.read.parquet(f"{tables}/outlet_domains.parquet").collect() if row.domain == row.domain.strip().lower() and " " not in row.domain)
    term = next(row.term for row in spark.read.parquet(f"{tables}/topic_terms.parquet").collect() if row.term.strip())
    payload = json.dumps({"status": "ok", "articles": [{k: v.format(host=host, term=term) for k, v in article.items()}]})
    old = spark.read.parquet(f"{tables}/news_responses.parquet")
    new = spark.createDataFrame([(10 ** 9, datetime(2024, 6, 30, 11, 5, tzinfo=timezone.utc), "q=x&language=en", payload)],
                                "response_id bigint, fetched_at timestamp, request string, payload string")
    old.select("response_id", "fetched_at", "request", "payload").unionByName(new).write.parquet(str(tmp_path / "responses"))
    target = f"{tables}/news_responses.parquet"
    os.rename(target, f"{tables}/before_news_responses")
    shutil.copytree(tmp_path / "responses", target)
    return tables


def test_each_brief_is_sent_once_as_built(spark, tmp_path, landed):
    inbox = str(tmp_path / "inbox")

    def picky(key, brief):  # takes two of three
        if brief["subscription_id"] % 3 == 0:
            raise ConnectionError
        write_small(f"{inbox}/{key.replace('/', '_')}.json", json.dumps([brief["news_digest"], brief["comparison_text"], brief["narrative"]]).encode())
        return True

    state = str(tmp_path / "state")
    first = briefs.deliver_daily_brief(spark, landed, NOON, sender=picky, state=state).collect()
    due = {row.subscription_id for row in cadence.due_recipients(spark, landed).collect() if any(row.recipients or [])}
    assert {row.subscription_id for row in first} == {i for i in due if i % 3} and len(first) > 0
    text = traffic.comparison_text(spark, landed).first().text
    assert {row.traffic for row in first} == {text}
    assert all("Fresh &lt;news&gt;" in row.news and row.items == row.news.count("<b>") for row in first)
    for row in first:
        with open(f"{inbox}/2024-06-30_{row.subscription_id}.json") as file:
            assert json.load(file) == [row.news, row.traffic, "Summary."]

    def unwanted(prompts, max_tokens):
        raise AssertionError("no model call is needed")

    def rest_only(key, brief):
        return brief["subscription_id"] % 3 == 0

    second = briefs.deliver_daily_brief(spark, landed, NOON, sender=rest_only, state=state).collect()
    assert {row.subscription_id for row in second} == due and all(row in second for row in first)
    third = briefs.deliver_daily_brief(spark, landed, NOON, sender=rest_only, model=unwanted, state=state).collect()
    assert sorted(third) == sorted(second)
    assert not os.path.exists(f"{state}/editions/2024-06-30/v=3")


def test_news_go_out_without_traffic(spark, tmp_path, landed):
    os.rename(f"{landed}/web_events.parquet", f"{landed}/moved_events")
    rows = briefs.deliver_daily_brief(spark, landed, NOON, state=str(tmp_path / "state")).collect()
    assert rows and all(row.traffic.startswith("Traffic data unavailable") and row.items > 0 for row in rows)


def test_long_lists_are_joined(spark, monkeypatch):
    tables = tables_dir("sf0.01")
    expected = spark_rows(news.news_digest(spark, tables))
    monkeypatch.setattr(ops, "LISTED", 3)
    assert spark_rows(news.news_digest(spark, tables)) == expected


def test_digest_of_the_run_is_stored(spark, tmp_path):
    rows = news.news_run(spark, tables_dir("sf0.01"), digests=str(tmp_path)).collect()
    stored = spark.read.parquet(f"{tmp_path}/2024-06-30").first()
    assert stored.items == sum(row.relevant for row in rows)
