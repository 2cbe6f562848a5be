"""Visitors that pages share, answered from small stored samples of each page's visitors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from briefkit.config import run_dir
from briefkit.operators.tasks import tasks_for
from briefkit.operators.traffic import PAGE_VIEW, filter_events, in_dates, page_title

# With 16,384 sampled visitors, the standard error is below 0.8 percent of the visitors of both pages.
SAMPLE = 16_384
SUMMARY = "page string, views bigint, visitors array<bigint>, event_date date"


def _smallest(visitors: DataFrame, *group: str) -> DataFrame:
    """Per group, the rows with the ``SAMPLE + 1`` smallest visitor hashes; tasks cut their own rows before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("visitor"))
    return visitors.withColumn("rank", rank).where(F.col("rank") <= SAMPLE + 1).drop("rank")


def _merged(visitors: DataFrame) -> DataFrame:
    """Per page, the different visitors with the ``SAMPLE + 1`` smallest hashes; ``visitors`` may repeat them.

    Visitors are first counted in 4,096 equal parts of the range of hashes.  Only the parts that
    reach into the sample are brought together by page, however many dates the page has.
    """
    different = visitors.repartition(tasks_for(visitors, 1_000_000), "page", "visitor").distinct()
    part = F.shiftright("visitor", 52)
    counts = different.groupBy("page", part.alias("part")).agg(F.count(F.lit(1)).alias("found"))
    smaller = F.sum("found").over(Window.partitionBy("page").orderBy("part")) - F.col("found")
    last = counts.withColumn("smaller", smaller).where(F.col("smaller") <= SAMPLE).groupBy("page").agg(F.max("part").alias("last"))
    return _smallest(different.join(F.broadcast(last), "page").where(part <= F.col("last")).drop("last"), "page")


def daily_audiences(events: DataFrame) -> DataFrame:
    """One summary per page and date: its views, and the smallest hashes among its visitors.

    Every page keeps the same visitors where it can, so samples of several pages can be
    intersected, and those of several dates merge into the sample of all of them.
    """
    views = (filter_events(events, PAGE_VIEW)
             .select("event_date", page_title(F.col("event_params")).alias("page"), "user_pseudo_id")
             .where("page is not null and user_pseudo_id is not null")
             .groupBy("event_date", "page", F.xxhash64("user_pseudo_id").alias("visitor")).agg(F.count(F.lit(1)).alias("views")))
    sample = _smallest(views.select("event_date", "page", "visitor"), "event_date", "page")
    return (views.groupBy("event_date", "page").agg(F.sum("views").alias("views"))
            .join(sample.groupBy("event_date", "page").agg(F.collect_list("visitor").alias("visitors")), ["event_date", "page"])
            .select("page", "views", "visitors", "event_date"))


def store_audiences(events: DataFrame, folder: str) -> None:
    """Write the summaries of the dates in ``events``; other dates in ``folder`` stay as they were."""
    (daily_audiences(events).hint("rebalance", "event_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(folder))


def _share_below(limit: Column) -> Column:
    """The share of all hashes below ``limit``; all of them if it is NULL."""
    return F.coalesce((limit.cast("double") + F.lit(2.0**63)) / F.lit(2.0**64), F.lit(1.0))


def audience_overlap(summaries: DataFrame, first: date | None = None, last: date | None = None, min_share: float = 0.001) -> DataFrame:
    """For each two main pages, about how many visitors each has and both share from ``first`` to ``last``.

    Main pages hold at least ``min_share`` of the views, so there are at most ``1 / min_share``
    of them.  Pages with up to ``SAMPLE`` visitors are counted exactly.  For larger ones, the
    sampled visitors below a limit stand for all.  Pages are compared by the visitors in
    their samples, so the work is bounded by pages and samples, whatever the number of events.
    """
    chosen = in_dates(summaries, first, last)
    views = chosen.groupBy("page").agg(F.sum("views").alias("views"))
    main = views.where(F.col("views") >= chosen.agg(F.sum("views") * F.lit(min_share)).scalar()).select("page")
    merged = _merged(chosen.join(F.broadcast(main), "page").select("page", F.explode("visitors").alias("visitor")))
    # Stored, because the sizes, the pairs and the shared visitors are all read from it.
    store = run_dir(summaries.sparkSession, "audience_samples")
    merged.write.parquet(store)
    sample = summaries.sparkSession.read.schema(merged.schema).parquet(store)
    sizes = (sample.groupBy("page").agg(F.count(F.lit(1)).alias("size"), F.max("visitor").alias("largest"))
             .withColumn("limit", F.when(F.col("size") > SAMPLE, F.col("largest")))
             .select("page", "limit", F.round(F.least("size", F.lit(SAMPLE)) / _share_below(F.col("limit"))).cast("long").alias("users")))
    inside = sample.join(sizes, "page").where("limit is null or visitor < limit").select("page", "visitor", "limit")
    one, other = (inside.select(F.col("page").alias(f"page_{side}"), "visitor", F.col("limit").alias(f"limit_{side}")) for side in "ab")
    # Only visitors below both limits are sure to be in both samples.
    lower = F.least("limit_a", "limit_b")
    shared = (one.join(other, "visitor").where((F.col("page_a") < F.col("page_b")) & (lower.isNull() | (F.col("visitor") < lower)))
              .groupBy("page_a", "page_b").agg(F.count(F.lit(1)).alias("found")))
    pages = sizes.agg(F.collect_list(F.struct("page", "users", "limit"))).scalar()
    pairs = (sizes.withColumn("pages", pages)
             .select(F.col("page").alias("page_a"), F.col("users").alias("users_a"), F.col("limit").alias("limit_a"),
                     F.explode(F.filter("pages", lambda row: row["page"] > F.col("page"))).alias("b")))
    count = F.round(F.coalesce("found", F.lit(0)) / _share_below(F.least("limit_a", "b.limit"))).cast("long")
    return (pairs.withColumn("page_b", F.col("b.page")).join(shared, ["page_a", "page_b"], "left")
            .select("page_a", "page_b", "users_a", F.col("b.users").alias("users_b"), F.least(count, "users_a", "b.users").alias("shared")))
