"""Periods in which the news suddenly takes up a watched topic."""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from briefkit.functions.columns import utc_date
from briefkit.operators.articles import term_matches

START_COST = 3.0
_BURSTS = T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType()),
                                    T.StructField("articles", T.LongType()), T.StructField("weight", T.DoubleType())]))


def burst_runs(matches: list[int], published: list[int], start_cost: float = START_COST) -> list[tuple[int, int, int, float]]:
    """Runs ``(first, last, articles, weight)`` of burst dates in the cheapest sequence of calm and burst dates.

    In a burst the odds of a match are twice the usual ones.  With p the usual share
    of matches, a burst date then saves ``matches * ln 2 - published * ln(1 + p)``
    over a calm one, and each start of a burst costs ``start_cost``.  Of equally cheap
    sequences, the one with the fewest burst dates counts.
    """
    usual = math.log(1 + sum(matches) / sum(published))
    gains = [found * math.log(2) - total * usual for found, total in zip(matches, published)]
    # Each state holds what is saved so far, minus the number of burst dates, and the runs as a linked list.
    calm, burst = (0.0, 0, None), (-math.inf, 0, None)
    for day, gain in enumerate(gains):
        begun = (calm[0] - start_cost, calm[1], (day, day, calm[2]))
        going = (burst[0], burst[1], burst[2] and (burst[2][0], day, burst[2][2]))
        calm = max(calm, burst, key=lambda state: state[:2])
        saved, dates, runs = max(begun, going, key=lambda state: state[:2])
        burst = (saved + gain, dates - 1, runs)
    runs, found = max(calm, burst, key=lambda state: state[:2])[2], []
    while runs:
        first, last, runs = runs
        found.append((first, last, sum(matches[first:last + 1]), math.fsum(gains[first:last + 1])))
    return found[::-1]


@F.pandas_udf(_BURSTS)
def _bursts(days: pd.Series, counts: pd.Series, all_days: pd.Series, all_counts: pd.Series) -> pd.Series:
    def runs(term_days, term_counts, news_days, news_counts):
        start, length = min(news_days), max(news_days) - min(news_days) + 1
        matches, published = [0] * length, [0] * length
        for day, count in zip(term_days, term_counts):
            matches[day - start] = int(count)
        for day, count in zip(news_days, news_counts):
            published[day - start] = int(count)
        return [{"first": int(start + first), "last": int(start + last), "articles": articles, "weight": weight}
                for first, last, articles, weight in burst_runs(matches, published)]
    return pd.Series([runs(*row) for row in zip(days, counts, all_days, all_counts)])


def term_bursts(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """Per watched term, the periods in which it is mentioned far more often than otherwise.

    Articles are counted per term and day before anything is gathered, so a term's
    series has at most one entry per calendar day, however much is written about it.
    """
    day = F.unix_date(utc_date(F.col("published_at"))).alias("day")
    news = articles.groupBy(day).agg(F.count(F.lit(1)).alias("count")).agg(F.collect_list(F.struct("day", "count")).alias("series"))
    whole = news.select("series").scalar()
    mentioned = term_matches(articles, terms, day).groupBy("term", "day").agg(F.count(F.lit(1)).alias("count"))
    series = mentioned.groupBy("term").agg(F.collect_list(F.struct("day", "count")).alias("own")).withColumn("news", whole)
    found = series.select("term", F.explode(_bursts("own.day", "own.count", "news.day", "news.count")).alias("burst"))
    return found.select("term", F.date_from_unix_date("burst.first").alias("start_date"), F.date_from_unix_date("burst.last").alias("end_date"),
                        "burst.articles", "burst.weight")

# Tasks get this code with the job, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
