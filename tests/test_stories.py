"""Stories against a comparison of all pairs."""

import random
import re
import time

from briefkit.operators.stories import story_clusters
from briefkit.plans import news
from tests.support import tables_dir

COLUMNS = "article_id bigint, url string, title string, description string, content string"


def all_pairs(rows, threshold=0.5):
    words, host = {}, {}
    for article_id, url, title, description, content in rows:
        text = " ".join([title or "", description or "", (content or "")[:200]]).lower()
        found = set(re.findall(r"[^\W_]+", text))
        if found and (title or "").lower() != "[removed]":
            words[article_id] = found
            host[article_id] = re.match(r".*?://([^/?#:]*)", url)[1].lower() if "://" in url else None
    story = {i: i for i in words}

    def top(i):
        while story[i] != i:
            i = story[i]
        return i
    for a in words:
        for b in words:
            if a < b and len(words[a] & words[b]) >= threshold * len(words[a] | words[b]):
                low, high = sorted((top(a), top(b)))
                story[high] = low
    members = {}
    for i in words:
        members.setdefault(top(i), []).append(i)
    return sorted((i, least, len(ids), len({host[i] for i in ids} - {None})) for least, ids in members.items() if len(ids) > 1 for i in ids)


def test_equals_all_pairs_on_reworded_texts(spark):
    draw = random.Random(4)
    vocabulary = [f"w{n}" for n in range(300)]
    rows = [(i, "no host", None, None, " . ") for i in (900, 901)] + [(902 + i, "https://a.b/", "[Removed]", "same text", None) for i in range(3)]
    for story in range(40):
        base = draw.choices(vocabulary, weights=[1 / (n + 1) for n in range(300)], k=draw.randint(1, 30))
        for copy in range(draw.choice([1, 1, 2, 5, 9])):
            changed = [word if draw.random() < 0.75 else draw.choice(vocabulary) for word in base]
            draw.shuffle(changed)
            rows.append((len(rows), f"https://H{copy % 3}.example/x", "the Daily: " + " ".join(changed[:3]).upper(), None, ", ".join(changed[3:])))
    for threshold in (0.5, 0.8):
        found = story_clusters(spark.createDataFrame(rows, COLUMNS).repartition(4), threshold).collect()
        assert sorted(map(tuple, found)) == all_pairs(rows, threshold) and found


def test_equals_all_pairs_on_landed_articles(spark):
    tables = tables_dir("sf0.01")
    rows = [tuple(row) for row in spark.read.parquet(f"{tables}/articles.parquet").select("article_id", "url", "title", "description", "content").collect()]
    assert sorted(map(tuple, news.story_clusters(spark, tables).collect())) == all_pairs(rows)


def test_copies_and_no_articles(spark):
    rows = [(i, "https://a.b/c", "one two", None, None) for i in range(500)]
    found = story_clusters(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(found) == 500 and {tuple(row[1:]) for row in found} == {(0, 500, 1)}
    assert story_clusters(spark.createDataFrame([], COLUMNS)).count() == 0


def test_texts_of_few_different_words_are_compared_quickly(spark):
    """Made-up texts that draw on the same 300 words: nearly all meet at some word, few are alike."""
    draw = random.Random(8)
    texts = [draw.sample(range(300), 40) for _ in range(4000)]
    texts += [text[:36] + [300 + i] for i, text in enumerate(texts[:50])]
    rows = [(i, None, " ".join(f"w{word}" for word in text), None, None) for i, text in enumerate(texts)]
    began = time.monotonic()
    found = {row.article_id: row.story_id for row in story_clusters(spark.createDataFrame(rows, COLUMNS), 0.8).collect()}
    assert found == {i: i % 4000 for i in (*range(50), *range(4000, 4050))}
    assert time.monotonic() - began < 45
