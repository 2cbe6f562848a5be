"""Stories: the copies of a news text that several outlets carry, also reworded.

Two texts are alike when they share a given part of the words that either has.
All alike pairs are found without comparing every pair (prefix filtering): with
the words of every text ordered from rare to common, two alike texts must share
one of their first words.  So texts meet only at their rarer words, and a common
word brings nobody together.  Where they meet, short bit marks of their words are
compared first: each differing bit is a word that only one of them has, so too many
rule the pair out.  Only the few pairs left are compared word by word.  Texts with
the same words are one node from the start.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from briefkit.config import run_dir
from briefkit.functions.columns import url_host
from briefkit.operators.components import connected_components
from briefkit.operators.ordering import with_position

WORD = r"[\p{L}\p{Nd}]+"
_MARKS = 4  # 64-bit marks per text
_ROUNDING = 1e-9  # so that a product such as 9 * 0.888... does not round above a whole number


def story_words(title: Column, description: Column, content: Column, content_chars: int = 200) -> Column:
    """The different words of an article's texts, sorted; the landed content is often cut, so only its start counts."""
    text = F.concat_ws(" ", *(F.coalesce(part, F.lit("")) for part in (title, description, F.substring(content, 1, content_chars))))
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)))


def _written(rows: DataFrame) -> DataFrame:
    path = run_dir(rows.sparkSession, "story_clusters")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _at_least(share: float) -> Column:
    """The smallest whole number of words that is ``share`` of a text's size."""
    return F.ceil(F.col("size") * share - _ROUNDING).cast("int")


def alike_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Links ``(a, b)`` between all rows of ``sets(node, words)`` that share at least ``threshold`` of their words."""
    words = sets.select("node", F.explode("words").alias("word"))
    ranks = with_position(words.groupBy("word").agg(F.count(F.lit(1)).alias("texts")), [F.col("texts"), F.col("word")], "rank")
    bit = F.expr("shiftleft(1L, rank % 64)")
    marks = [F.bit_xor(F.when(F.floor(F.col("rank") / 64) % _MARKS == at, bit).otherwise(F.lit(0))).alias(f"mark{at}") for at in range(_MARKS)]
    ranked = _written(words.join(ranks.select("word", "rank"), "word").groupBy("node")
                      .agg(F.array_sort(F.collect_list("rank")).alias("ranks"), F.count(F.lit(1)).cast("int").alias("size"), *marks))

    # A text shares at least the first part with any smaller one that is alike, and the second with any larger one.
    shared_below, shared_above = _at_least(threshold), _at_least(2 * threshold / (1 + threshold))
    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = ["node", "size", *(f"mark{at}" for at in range(_MARKS))]
    # A fixed number of tasks: the rows are few and small, the work lies in comparing them.
    larger, smaller = (ranked.select(*(F.col(name).alias(f"{side}_{name}") for name in columns),
                                     F.explode(F.slice("ranks", 1, F.col("size") - shared + 1)).alias("word")).repartition(tasks, "word")
                       for side, shared in (("a", shared_below), ("b", shared_above)))
    both = F.col("a_size") + F.col("b_size")
    differing = reduce(Column.__add__, (F.bit_count(F.col(f"a_mark{at}").bitwiseXOR(F.col(f"b_mark{at}"))) for at in range(_MARKS)))
    near = (larger.join(smaller, "word")
            .where(((F.col("b_size") < F.col("a_size")) | ((F.col("b_size") == F.col("a_size")) & (F.col("b_node") < F.col("a_node"))))
                   & (F.col("b_size") >= F.col("a_size") * threshold - _ROUNDING)
                   & (differing <= both * ((1 - threshold) / (1 + threshold)) + _ROUNDING))
            .select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct())
    a, b = (ranked.select(F.col("node").alias(side), F.col("ranks").alias(f"{side}_ranks")) for side in "ab")
    shared = F.size(F.array_intersect("a_ranks", "b_ranks"))
    return (near.join(a, "a").join(b, "b")
            .where(shared >= threshold * (F.size("a_ranks") + F.size("b_ranks") - shared)).select("a", "b"))


def story_clusters(articles: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``(article_id, story_id, articles, hosts)`` for every article in a story of two or more.

    ``story_id`` is the smallest article of the story, ``hosts`` its number of
    different hosts.  Articles linked by alike pairs, directly or through others,
    are one story.  Withdrawn articles and those without words take no part.
    """
    words = story_words(F.col("title"), F.col("description"), F.col("content"))
    texts = _written(
        articles.where(F.lower(F.coalesce("title", F.lit(""))) != "[removed]")
        .select("article_id", url_host(F.col("url")).alias("host"), words.alias("words")).where(F.size("words") > 0)
        .withColumn("key", F.sha2(F.array_join("words", " "), 256)))
    sets = texts.groupBy("key").agg(F.min("article_id").alias("node"), F.min("words").alias("words"))
    groups = connected_components(alike_pairs(sets, threshold))
    stories = (texts.select("article_id", "host", "key").join(sets.select("key", "node"), "key").join(groups, "node", "left")
               .select("article_id", "host", F.coalesce("component", "node").alias("story_id")))
    sizes = stories.groupBy("story_id").agg(F.count(F.lit(1)).alias("articles"), F.count_distinct("host").alias("hosts")).where("articles > 1")
    return stories.join(sizes, "story_id").select("article_id", "story_id", "articles", "hosts")
