"""Traffic metrics on hand-built events, plus plan and property checks."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from briefkit import schemas
from briefkit.functions.columns import percent_change
from briefkit.operators import traffic as tr
from briefkit.plans import traffic as plans
from tests.support import plan_text, tables_dir

AS_OF = date(2024, 1, 30)


def event(day, user, name, title, country, source, medium):
    params = [] if title is None else [("page_location", ("https://site.example/x", None)),
                                       ("page_title", (title, None))]
    return (date.fromisoformat(day), datetime(2024, 1, 1), name, user, params, (country, None),
            (source, medium, None))


EVENTS = [
    event("2024-01-23", "u1", "page_view", "Home", "UK", "search", "organic"),   # before both periods
    event("2024-01-24", "u1", "page_view", "Home", "UK", "search", "organic"),   # lower bound
    event("2024-01-27", "u1", "page_view", "Home", "UK", "search", "organic"),   # in both periods
    event("2024-01-30", "u2", "page_view", "Home", "UK", "search", "organic"),   # upper bound
    event("2024-01-30", "u2", "page_view", "Home", "UK", "search", "organic"),   # repeated row
    event("2024-01-31", "u1", "page_view", "Home", "UK", "search", "organic"),   # after both periods
    event("2024-01-28", "u1", "scroll", "Home", "UK", "search", "organic"),
    event("2024-01-29", "u2", "page_view", "New", "UK", "search", "organic"),
    event("2024-01-25", "u1", "page_view", "Old", "UK", "search", "organic"),
    event("2024-01-28", "u3", "page_view", None, "UK", "search", "organic"),
    event("2024-01-26", "u3", "page_view", None, "UK", "search", "organic"),
    event("2024-01-28", "u1", "session_start", None, "UK", "search", "organic"),
    event("2024-01-29", "u1", "session_start", None, "UK", "search", "organic"),
    event("2024-01-25", "u2", "session_start", None, "UK", "search", "organic"),
    event("2024-01-29", None, "session_start", None, "FR", "direct", None),
    event("2024-01-30", "u3", "session_start", None, "UK", None, "email"),
]

EXPECTED = {
    ("countries", 1, "UK", 2, 1, 100.0), ("countries", 2, "FR", 0, 0, 0.0),
    ("pageviews", 1, "Home", 3, 2, 50.0), ("pageviews", 2, "New", 1, 0, 100.0),
    ("pageviews", 3, None, 1, 1, 0.0), ("pageviews", 4, "Old", 0, 1, -100.0),
    ("sources", 1, "search / organic", 2, 1, 100.0), ("sources", 2, None, 2, 0, 200.0),
}


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(EVENTS, schemas.WEB_EVENTS)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_comparison_edge_cases(events):
    got = tr.traffic_comparison(events, AS_OF).drop("as_of")
    assert rows(got) == EXPECTED


def test_comparison_ignores_input_partitioning(events):
    shuffled = events.repartition(5, "user_pseudo_id")
    assert rows(tr.traffic_comparison(shuffled, AS_OF).drop("as_of")) == EXPECTED


def test_backfill_equals_single_dates(events):
    many = tr.traffic_comparison(events, date(2024, 1, 28), date(2024, 1, 31))
    for day in (date(2024, 1, 28), date(2024, 1, 30), date(2024, 1, 31)):
        single = tr.traffic_comparison(events, day)
        assert rows(many.where(F.col("as_of") == F.lit(day))) == rows(single)


@pytest.mark.parametrize("now,prev,change", [
    (7, 0, 700.0), (0, 0, 0.0), (0, 4, -100.0), (17, 16, 6.2), (1, 16, -93.8), (9999, 10000, 0.0)])
def test_percent_change(spark, now, prev, change):
    got = spark.range(1).select(percent_change(F.lit(now), F.lit(prev)).alias("c")).first()["c"]
    assert got == change and str(got) != "-0.0"


def test_page_title_takes_first_exact_key(spark):
    params = [("Page_Title", ("wrong case", None)), ("page_title", ("first", None)),
              ("page_title", ("second", None))]
    df = spark.createDataFrame([(date(2024, 1, 1), datetime(2024, 1, 1), "page_view", "u", params,
                                 ("UK", None), ("s", "m", None))], schemas.WEB_EVENTS)
    assert tr.flatten_events(df).first()["page_title"] == "first"
    conflict = tr.conflicting_titles(df).first()
    assert (conflict["first_title"], conflict["other_title"], conflict["events"]) == ("first", "second", 1)


def test_pageviews_add_up_to_page_view_rows(spark):
    folder = tables_dir("sf0.001")
    views = plans.pageviews_by_title(spark, folder).where(F.col("period") == "recent")
    total = views.agg(F.sum("views")).first()[0]
    recent = plans.scan_events(spark, folder, date(2024, 6, 27), date(2024, 6, 30))
    assert total == recent.where(F.col("event_name") == "page_view").count()


def test_scan_pushes_the_date_range_to_the_reader(spark):
    plan = plan_text(plans.scan_events(spark, tables_dir("sf0.001")))
    assert "GreaterThanOrEqual(event_date,2024-06-24)" in plan
    assert "LessThanOrEqual(event_date,2024-06-30)" in plan


def test_flagship_plan_trims_ranks_before_the_shuffle_and_stays_in_the_jvm(spark):
    df = plans.traffic_comparison(spark, tables_dir("sf0.001"))
    plan = plan_text(df)
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_loaded_shards_are_partitioned_and_rerunnable(spark, tmp_path):
    folder = tables_dir("sf0.001")
    target = str(tmp_path / "shards")
    first = plans.load_event_shards(spark, folder, dates=[date(2024, 6, 29), date(2024, 6, 30)], target=target)
    n = first.count()
    again = plans.load_event_shards(spark, folder, dates=[date(2024, 6, 30)], target=target)
    stored = spark.read.schema(schemas.WEB_EVENTS).parquet(target)
    assert stored.count() == n
    assert again.count() == stored.where(F.col("event_date") == date(2024, 6, 30)).count()
    pruned = stored.where(F.col("event_date") == date(2024, 6, 30))
    assert "PartitionFilters: [isnotnull(event_date" in plan_text(pruned)


def test_approximate_visitors_are_close(spark):
    folder = tables_dir("sf0.01")
    exact = {(r["period"], r["country"]): r["visitors"] for r in plans.visitors_by_country(spark, folder).collect()}
    approx = {(r["period"], r["country"]): r["visitors"]
              for r in plans.approx_visitors_by_country(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for key, value in exact.items():
        assert abs(approx[key] - value) <= 0.1 * value


def test_order_metrics_positions_are_dense(spark):
    df = plans.order_metrics(spark, tables_dir("sf0.001"))
    positions = sorted(r["position"] for r in df.collect())
    assert positions == list(range(1, len(positions) + 1))


def test_scan_of_loaded_shards_prunes_date_folders(spark, tmp_path):
    from briefkit.sources import events as event_source
    folder, target = tables_dir("sf0.001"), str(tmp_path / "web_events.parquet")
    plans.load_event_shards(spark, folder, target=target)
    scanned = event_source.scan_events(spark, target, date(2024, 6, 24), date(2024, 6, 30))
    plan = plan_text(scanned)
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2024-06-24" in plan
    direct = plans.scan_events(spark, folder)
    assert sorted(map(tuple, scanned.select("event_date", "event_name", "user_pseudo_id").collect()),
                  key=repr) == sorted(map(tuple, direct.select("event_date", "event_name",
                                                                 "user_pseudo_id").collect()), key=repr)
    # The loaded table sits where the jobs look for web_events, so they read it unchanged.
    assert rows(plans.traffic_comparison(spark, str(tmp_path))) == rows(plans.traffic_comparison(spark, folder))
