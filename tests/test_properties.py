"""Spark expressions against plain-Python versions of the same rules, on
seeded random inputs (made up for the test) with odd whitespace and Unicode."""

import random
import re
from datetime import datetime, timezone

from pyspark.sql import functions as F

from briefkit import schemas
from briefkit.functions.mail import reply_command
from briefkit.operators import articles as ops

SKIPPED = ["", " ", "\t", "\x1c", "> weekly", ">daily", "  > fortnightly"]
DECIDING = {"daily": "DAILY", "Weekly": "WEEKLY", "FORTNIGHTLY": "FORTNIGHTLY", "  dAiLy\t": "DAILY", "hi": None,
            "weekly please": None, "Weekly.": None, "fortnightly!": None}
BREAKS = ["\n", "\r\n", "\r", "\x0b", "\x0c", "\x1d", "\x85", "\u2028", "\u2029"]


def test_reply_command_is_the_first_line_that_counts(spark):
    """Bodies are put together around a line whose answer is known."""
    rng = random.Random(7)
    cases = [("", None), (" \n> weekly\n", None)]
    for _ in range(400):
        line, answer = rng.choice(list(DECIDING.items()))
        lines = [rng.choice(SKIPPED) for _ in range(rng.randint(0, 3))] + [line, rng.choice(list(DECIDING)), "> hi"]
        cases.append(("".join(part + rng.choice(BREAKS) for part in lines), answer))
    df = spark.createDataFrame([(i, body) for i, (body, _) in enumerate(cases)], "i int, body string")
    got = {r["i"]: r["c"] for r in df.select("i", reply_command(F.col("body")).alias("c")).collect()}
    for i, (body, answer) in enumerate(cases):
        assert got[i] == answer, repr(body)


WORDS = ["oral", "history", "Oral", "HISTORY", "moral", "histories", "family", "memory", "café", "Straße",
         "x1", "2024", "ōral", "archive", "grant", "C++", "c", "#heritage", "heritage", "(oral)", "--"]
SEPARATORS = [" ", "  ", ", ", "-", "'", " ", "(", ")", ".", "_", "\n"]
TERMS = ["oral history", "family memory", "archive grant", "café", "2024", "straße", "c++", "(oral)", "--",
         "#heritage", "x1."]


def python_terms(text):
    if text is None:
        return set()
    low = text.lower()
    found = set()
    for term in TERMS:
        start = low.find(term)
        while start >= 0:  # every occurrence, overlapping ones included
            end = start + len(term)
            before = low[start - 1] if start > 0 else ""
            after = low[end] if end < len(low) else ""
            if not before.isalnum() and not after.isalnum():
                found.add(term)
            start = low.find(term, start + 1)
    return found


def test_term_matching_matches_python_rules(spark):
    rng = random.Random(11)
    rows, expected = [], {}
    ts = datetime(2024, 1, 1, tzinfo=timezone.utc)
    for i in range(300):
        texts = []
        for _ in range(3):
            if rng.random() < 0.15:
                texts.append(None)
                continue
            words = [rng.choice(WORDS) for _ in range(rng.randint(1, 8))]
            text = words[0]
            for w in words[1:]:
                text += rng.choice(SEPARATORS) + w
            texts.append(text)
        rows.append((i, None, None, texts[0], texts[1], "https://a.example/", None, ts, texts[2], "en", ts))
        hits = python_terms(texts[0]) | python_terms(texts[1]) | python_terms(texts[2])
        if hits:
            expected[i] = len(hits)
    articles = spark.createDataFrame(rows, schemas.ARTICLES)
    terms = spark.createDataFrame([(t.title() if n % 2 else f"  {t} ",) for n, t in enumerate(TERMS)],
                                  schemas.TOPIC_TERMS)
    got = {r["article_id"]: r["terms"] for r in ops.match_keywords(articles, terms).collect()}
    assert got == expected


def test_outlet_matching_matches_python_rules(spark):
    rng = random.Random(3)
    labels = ["news", "example", "www", "amp", "m", "fakenews", "org", "NEWS"]
    domains = ["news.example", "example.org", " News.Example ", "m.news.example", "bad entry"]
    urls = []
    for _ in range(300):
        host = ".".join(rng.choice(labels) for _ in range(rng.randint(1, 4)))
        scheme = rng.choice(["https://", "http://", ""])
        urls.append(scheme + host + rng.choice(["/a", "?q=1", ":8080/x", "#f", ""]))
    ts = datetime(2024, 1, 1, tzinfo=timezone.utc)
    articles = spark.createDataFrame([(i, None, None, "t", None, u, None, ts, None, "en", ts)
                                      for i, u in enumerate(urls)], schemas.ARTICLES)
    got = {r["article_id"]: r["domain"] for r in
           ops.filter_domains(articles, spark.createDataFrame([(d,) for d in domains], schemas.OUTLET_DOMAINS))
           .collect()}
    expected = {}
    for i, url in enumerate(urls):
        if "://" not in url:
            continue
        host = re.split(r"[/?#:]", url.split("://", 1)[1])[0].lower()
        matches = [d for d in domains if " " not in d.strip()
                   and (host == d.strip().lower() or host.endswith("." + d.strip().lower()))]
        if matches:
            expected[i] = min(matches, key=lambda d: (-len(d.strip()), d))
    assert got == expected
