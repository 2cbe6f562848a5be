"""Shared visitors of pages: exact for small pages, within the error bound for large ones."""

from datetime import date, datetime
from itertools import combinations

from pyspark.sql import functions as F

from briefkit import schemas
from briefkit.operators import audiences
from briefkit.plans import traffic as plans
from tests.support import tables_dir

DAYS = [date(2024, 5, day) for day in (1, 2, 3)]


def view(day, user, title, name="page_view"):
    return day, datetime(2024, 5, 1), name, user, [("page_title", (title, None))], (None, None), (None, None, None)


def overlap_of(rows):
    return {(row.page_a, row.page_b): (row.users_a, row.users_b, row.shared) for row in rows.collect()}


def counted(visitors):
    return {(a, b): (len(visitors[a]), len(visitors[b]), len(visitors[a] & visitors[b])) for a, b in combinations(sorted(visitors), 2)}


def test_small_pages_are_exact(spark, tmp_path):
    rows = [view(DAYS[0], "u1", "B"), view(DAYS[1], "u1", "a"), view(DAYS[1], "u1", "a"), view(DAYS[1], "u2", "a"),
            view(DAYS[2], "u3", ""), view(DAYS[2], None, "B"), view(DAYS[2], "u2", None), view(DAYS[2], "u2", "B", "scroll")]
    folder = str(tmp_path / "audiences")
    audiences.store_audiences(spark.createDataFrame(rows, schemas.WEB_EVENTS), folder)

    def answer(*dates, **options):
        return overlap_of(plans.audience_overlap(spark, "no events here", *dates, summaries=folder, **options))

    assert answer() == counted({"B": {"u1"}, "a": {"u1", "u2"}, "": {"u3"}})
    assert answer(DAYS[0], DAYS[1]) == {("B", "a"): (1, 2, 1)}
    assert answer(DAYS[2], DAYS[2]) == {}
    assert answer(min_share=0.6) == {}
    # A date that is stored again replaces only itself.
    audiences.store_audiences(spark.createDataFrame([view(DAYS[0], "u2", "B")], schemas.WEB_EVENTS), folder)
    assert answer(DAYS[0], DAYS[1]) == {("B", "a"): (1, 2, 1)}
    assert answer(DAYS[0], DAYS[0]) == {}


def test_sampled_pages_stay_within_the_bound(spark, monkeypatch):
    monkeypatch.setattr(audiences, "SAMPLE", 1024)
    visitors = {"all": range(12_000), "half": range(6_000), "late": range(9_000, 15_000), "few": range(5_990, 6_010), "none": range(20_000, 23_000)}
    rows = [(DAYS[user % 3], title, f"user {user}") for title, users in visitors.items() for user in users]
    flat = spark.createDataFrame(rows, "event_date date, title string, user_pseudo_id string")
    events = flat.selectExpr("event_date", "'page_view' event_name", "user_pseudo_id",
                             "array(struct('page_title' key, struct(title string_value) value)) event_params")
    got = overlap_of(audiences.audience_overlap(audiences.daily_audiences(events), min_share=0.0005))
    exact = counted({title: set(users) for title, users in visitors.items()})
    assert set(got) == set(exact)
    for pair, numbers in exact.items():
        both = numbers[0] + numbers[1] - numbers[2]
        # With 1,024 sampled visitors the standard error is four times that of the real sample size.
        assert all(abs(found - number) <= 0.12 * both for found, number in zip(got[pair], numbers)), (pair, got[pair], numbers)
        assert 0 <= got[pair][2] <= min(got[pair][:2])
    assert got["few", "none"][0] == 20 and got["half", "none"][2] == 0


def test_few_visitors_of_a_page_are_brought_together(spark, monkeypatch):
    monkeypatch.setattr(audiences, "SAMPLE", 100)
    # 40 dates with 200 other visitors each, of whom every date keeps 101.
    days = spark.range(8000).selectExpr("date_add(date'2024-05-01', int(id % 40)) event_date", "xxhash64(id) visitor")
    days = days.groupBy("event_date").agg(F.slice(F.array_sort(F.collect_list("visitor")), 1, 101).alias("visitors"))
    summaries = days.select(F.explode(F.array(F.lit("a"), F.lit("b"))).alias("page"), F.lit(200).cast("bigint").alias("views"), "visitors", "event_date")
    smallest, together = audiences._smallest, []

    def counted(visitors, *group):
        together.extend(row["count"] for row in visitors.groupBy(*group).count().collect())
        return smallest(visitors, *group)

    monkeypatch.setattr(audiences, "_smallest", counted)
    row = audiences.audience_overlap(summaries).first()
    assert len(together) == 2 and all(101 <= number < 150 for number in together)
    hashes = sorted(row.visitor for row in spark.range(8000).selectExpr("xxhash64(id) visitor").collect())
    users = round(100 / ((hashes[100] + 2.0**63) / 2.0**64))
    assert (row.users_a, row.users_b, row.shared) == (users, users, users)


def test_whole_table(spark):
    path = tables_dir("sf0.01")
    titles = (plans.flatten_events(spark, path).where("event_name = 'page_view' and page_title is not null and user_pseudo_id is not null")
              .select("page_title", "user_pseudo_id").collect())
    visitors, views = {}, {}
    for title, user in titles:
        visitors.setdefault(title, set()).add(user)
        views[title] = views.get(title, 0) + 1
    main = {title: users for title, users in visitors.items() if views[title] >= 0.001 * len(titles)}
    assert overlap_of(plans.audience_overlap(spark, path)) == counted(main)
