"""Bursts of a topic against a search over all sequences of calm and burst dates."""

import math
import random
from datetime import date, datetime, timedelta, timezone
from itertools import product

import pytest

from briefkit.operators.bursts import burst_runs, term_bursts


def cheapest(matches, published):
    """Try every sequence, with the costs as they are defined."""
    p = sum(matches) / sum(published)
    q = 2 * p / (1 + p)

    def cost(found, total, share):
        return -((found * math.log(share) if found else 0) + ((total - found) * math.log(1 - share) if total > found else 0))

    def judged(states):
        starts = sum(now and not before for before, now in zip((False, *states), states))
        total = sum(cost(r, n, q if state else p) for r, n, state in zip(matches, published, states))
        return round(total + 3 * starts, 9), sum(states)

    return min(product((False, True), repeat=len(matches)), key=judged)


def test_every_sequence():
    draw = random.Random(5)
    seen = 0
    for _ in range(150):
        published = [draw.choice([0, 5, 20, 40]) for _ in range(9)] + [30]
        matches = [draw.randint(0, n) if draw.random() < 0.4 else n // 20 for n in published]
        if not sum(matches):
            continue
        runs = burst_runs(matches, published)
        states = [any(first <= day <= last for first, last, *_ in runs) for day in range(len(published))]
        assert tuple(states) == cheapest(matches, published)
        assert all(articles == sum(matches[first:last + 1]) and weight > 3 for first, last, articles, weight in runs)
        seen += len(runs)
    assert seen > 50
    assert burst_runs([4, 0, 9], [4, 0, 9]) == []  # always mentioned: never a burst


def test_articles(spark):
    start = datetime(2024, 5, 1, 23, 30, tzinfo=timezone.utc)
    rows = [(start + timedelta(days=day), "Harbour news" if day in (4, 5) or n == 0 else "Other news", None, None)
            for day in range(10) if day != 7 for n in range(20)]
    articles = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)],
                                     "article_id bigint, published_at timestamp, title string, description string, content string")
    terms = spark.createDataFrame([(" Harbour ",), ("harbour",), ("news",), ("unheard",), ("",)], "term string")
    (found,) = term_bursts(articles, terms).collect()
    assert found[:4] == ("harbour", date(2024, 5, 5), date(2024, 5, 6), 40)
    share = 47 / 180
    assert found.weight == pytest.approx(40 * math.log(2) - 40 * math.log(1 + share))
    assert term_bursts(articles.limit(0), terms).count() == 0
    assert term_bursts(articles, terms.limit(0)).count() == 0
