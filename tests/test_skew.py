"""Results stay exact when one key holds a third of the rows.

The events and articles below are made up for the test; the expected values
come from a brute-force count in plain Python over the same rows.
"""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from briefkit import schemas
from briefkit.operators import articles as ops
from briefkit.operators import traffic as tr
from briefkit.plans import traffic as plans
from tests.support import tables_dir

AS_OF = date(2024, 3, 10)


def skewed_events(n=3000):
    rows = []
    for i in range(n):
        crawler = i % 3 == 0                      # a third of all rows from one user
        user = "crawler.1" if crawler else (None if i % 29 == 0 else f"{i % 97}.{i % 13}")
        day = AS_OF - timedelta(days=i % 9)
        name = "session_start" if i % 4 == 0 else ("page_view" if i % 4 != 3 else "scroll")
        title = None if i % 31 == 0 else f"page {i % 7}"
        country = "Hotland" if crawler else (None if i % 23 == 0 else f"C{i % 5}")
        params = [] if title is None else [("page_title", (title, None))]
        rows.append((day, datetime(2024, 3, 1), name, user, params, (country, None),
                     ("search", "organic", None) if i % 11 else None))
    return rows


def brute_force(rows):
    windows = {"recent": (AS_OF - timedelta(3), AS_OF), "previous": (AS_OF - timedelta(6), AS_OF - timedelta(3))}
    values = defaultdict(Counter)
    users = defaultdict(set)
    for day, _, name, user, params, geo, source in rows:
        title = next((p[1][0] for p in params if p[0] == "page_title"), None)
        for period, (lo, hi) in windows.items():
            if not lo <= day <= hi:
                continue
            if name == "page_view":
                values[period][("pageviews", title)] += 1
            if name == "session_start":
                users[(period, geo[0])].add(user)
                label = None if source is None else f"{source[0]} / {source[1]}"
                values[period][("sources", label)] += 1
    for (period, country), people in users.items():
        values[period][("countries", country)] = len({u for u in people if u is not None})
    return values


def test_comparison_with_a_crawler_holding_a_third_of_rows(spark):
    rows = skewed_events()
    events = spark.createDataFrame(rows, schemas.WEB_EVENTS).repartition(6)
    expected = brute_force(rows)
    got = tr.compare_periods(tr.with_label(tr.period_metrics(events, AS_OF, AS_OF))).collect()
    keys = set(expected["recent"]) | set(expected["previous"])
    assert {(r["metric"], r["label"]) for r in got} == keys
    for r in got:
        key = (r["metric"], r["label"])
        assert (r["value_now"], r["value_prev"]) == (expected["recent"][key], expected["previous"][key])


def test_dedup_with_one_hot_url_key(spark):
    ts = datetime(2024, 3, 1, tzinfo=timezone.utc)
    rows = [(i, None, None, "t", None, f"https://a.example/hot?copy={i}" if i % 3 else f"https://a.example/{i}",
             None, ts + timedelta(minutes=i % 50), None, "en", ts) for i in range(1500)]
    articles = spark.createDataFrame(rows, schemas.ARTICLES).repartition(5)
    got = {r["url_key"]: r["article_id"] for r in ops.dedup_articles(articles).collect()}
    hot = [r for r in rows if r[5].startswith("https://a.example/hot?")]
    best = min(hot, key=lambda r: (-r[7].timestamp(), r[0]))
    assert got["https://a.example/hot"] == best[0]
    assert len(got) == 1 + sum(1 for r in rows if r[0] % 3 == 0)


def test_approximate_daily_users_are_bounded(spark):
    folder = tables_dir("sf0.01")
    events = spark.read.schema(schemas.WEB_EVENTS).parquet(f"{folder}/web_events.parquet")
    exact = {r["event_date"]: r["n"] for r in
             events.groupBy("event_date").agg(F.count_distinct("user_pseudo_id").alias("n")).collect()}
    for r in plans.approx_daily_users(spark, folder).collect():
        assert abs(r["users"] - exact[r["event_date"]]) <= 0.1 * exact[r["event_date"]]
        assert r["users"] <= r["events"]
