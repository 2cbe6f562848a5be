"""Paths through the site against every subsequence of every visitor's day."""

import random
from datetime import date, datetime, timedelta
from itertools import combinations

from briefkit import schemas
from briefkit.operators.paths import page_paths

START = datetime(2024, 5, 1)


def events_of(spark, days):
    """``days``: (visitor, date, [(minute, title)])."""
    rows = [(day, START + timedelta(seconds=second), "page_view", visitor, [("page_title", (title, None))], (None, None), (None, None, None))
            for visitor, day, views in days for second, title in views]
    return spark.createDataFrame(rows, schemas.WEB_EVENTS)


def every_path(days, min_share):
    followers = {}
    for visitor, _, views in days:
        for length in range(2, len(views) + 1):
            for chosen in combinations(sorted(views, key=lambda view: view[0]), length):
                if all(a[0] < b[0] for a, b in zip(chosen, chosen[1:])):
                    followers.setdefault(tuple(title for _, title in chosen), set()).add(visitor)
    least = max(2, min_share * len({visitor for visitor, _, views in days if views}))
    return {path: len(visitors) for path, visitors in followers.items() if len(visitors) >= least}


def test_every_subsequence(spark):
    draw = random.Random(11)
    days = [(f"u{draw.randrange(12)}", date(2024, 5, number % 4 + 1), [(draw.randrange(0, 300, 20), draw.choice("AAABBCD")) for _ in range(draw.randrange(7))])
            for number in range(40)]
    joined = {}
    for visitor, day, views in days:
        joined.setdefault((visitor, day), []).extend(views)
    days = [(visitor, day, views[:9]) for (visitor, day), views in joined.items()]
    for share in (0.001, 0.4):
        got = {tuple(row.path): row.visitors for row in page_paths(events_of(spark, days), share).collect()}
        assert got == every_path(days, share)
        assert len(got) > 10


def test_crawler_and_odd_rows(spark):
    day = date(2024, 5, 1)
    crawler = [(second, "AB"[second % 2]) for second in range(3000)]
    events = events_of(spark, [("crawler", day, crawler), ("u1", day, [(1, "A"), (2, "A"), (2, "B"), (2, "B")]),
                               (None, day, [(1, "B"), (2, "A")]), ("u2", day, [(1, None), (2, "B")]), ("u2", date(2024, 5, 2), [(3, "A")])])
    got = {tuple(row.path): row.visitors for row in page_paths(events.union(events)).collect()}
    assert got == {("A", "A"): 2, ("A", "B"): 2}
    assert page_paths(events.limit(0)).count() == 0
