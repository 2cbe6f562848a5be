"""Briefs agree with the jobs they are assembled from."""

import hashlib
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from briefkit.operators import traffic as tr
from briefkit.operators.briefs import read_outbox
from briefkit.operators.digest import digest_of_run
from briefkit.plans import briefs, cadence, news, traffic
from tests.support import tables_dir


def test_daily_briefs_are_made_of_the_sections(spark):
    folder = tables_dir("sf0.01")
    rows = briefs.assemble_briefs(spark, folder).collect()
    due = {r["subscription_id"] for r in cadence.due_recipients(spark, folder).collect()}
    assert {r["subscription_id"] for r in rows} == due and len(rows) == len(due)
    digest = news.news_digest(spark, folder).first()
    text = traffic.comparison_text(spark, folder).first()["text"]
    head, tail = tr.TREND_PROMPT.split("{text}")
    narrative = "Summary " + hashlib.md5((head + text + tail).encode("utf-8")).hexdigest()
    for r in rows:
        assert (r["news_items"], r["news_digest"]) == (digest["items"], digest["digest"])
        assert r["comparison_text"] == text and r["narrative"] == narrative
        assert r["subject"].endswith("2024-06-30") and r["traffic_error"] is None
        assert [c["metric"] for c in r["comparison"]] == sorted(
            [c["metric"] for c in r["comparison"]], key=list(tr.METRICS).index)


def test_backfill_uses_each_days_state(spark, tmp_path):
    folder = tables_dir("sf0.001")
    first, last = date(2024, 6, 24), date(2024, 6, 30)
    stored = briefs.brief_backfill(spark, folder, first, last, outbox=str(tmp_path / "outbox"))
    history = cadence.frequency_history(spark, folder, first, last).where(F.col("due"))
    assert {(r["subscription_id"], r["report_date"]) for r in stored.collect()} == \
        {(r["subscription_id"], r["report_date"]) for r in history.collect()}
    by_day = {r["report_date"]: r["digest"] for r in news.news_digest_by_day(spark, folder, first, last).collect()}
    known = {r["report_date"]: r["news_digest"] for r in read_outbox(spark, str(tmp_path / "outbox"), first, last)
             .select("report_date", "news_digest").distinct().collect()}
    for day, digest in by_day.items():
        single = news.news_digest(spark, folder, datetime.combine(day, datetime.min.time())
                                  .replace(hour=12, tzinfo=timezone.utc)).first()["digest"]
        assert digest == single
        # Articles and replies that came later are not in the day's brief.
        run = news.daily_news_run(spark, folder, datetime.combine(day, datetime.min.time()).replace(hour=12, tzinfo=timezone.utc))
        assert known.get(day) in (None, digest_of_run(run.where(~F.col("asked"))).first()["digest"])
