"""Pages that visitors view one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from briefkit.config import run_dir
from briefkit.operators.tasks import tasks_for
from briefkit.operators.traffic import PAGE_VIEW, filter_events, page_title

DAY = ["visitor", "event_date"]


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def page_paths(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Every sequence of two or more pages that at least two visitors, and ``min_share`` of
    all, follow on some date, with the number of these visitors.  Other pages may lie between.

    Paths grow by one page a round, as long as any has enough visitors.  A path is only tried
    if it has enough visitors both without its first and without its last page.  For each
    visitor, date and path just the earliest end is kept: whatever follows a later end also
    follows that one.  A crawler therefore holds one row per path and date, and its views are
    looked up by page and minute, never as one list.  Rows without a visitor or a title don't count.
    """
    folder = run_dir(events.sparkSession, "page_paths")
    at = F.unix_micros("event_timestamp")
    views = (filter_events(events, PAGE_VIEW)
             .select(F.col("user_pseudo_id").alias("visitor"), "event_date", page_title(F.col("event_params")).alias("page"), at.alias("at"))
             .where("visitor is not null and page is not null"))
    views = _written(views.groupBy(*DAY, "page", F.floor(F.col("at") / 60_000_000).alias("minute"))
                     .agg(F.array_sort(F.collect_set("at")).alias("times")), f"{folder}/views")
    needed = max(2, min_share * views.agg(F.count_distinct("visitor")).first()[0])

    pages = views.groupBy("page").agg(F.count_distinct("visitor").alias("visitors")).where(F.col("visitors") >= needed).select("page")
    # Each page of a visit meets all others of that visit, so a task gets few views.
    views = views.join(pages, "page").repartition(tasks_for(views, 50_000), *DAY)
    starts = views.groupBy(*DAY, "page").agg(F.min(F.get("times", F.lit(0))).alias("end"))
    tries = starts.select(*DAY, F.array("page").alias("path"), "end").join(views, DAY)
    levels = []
    while True:
        later = F.array_min(F.filter("times", lambda time: time > F.col("end")))
        level = f"{folder}/length={len(levels) + 2}"
        followed = _written(tries.where(F.element_at("times", -1) > F.col("end"))
                            .groupBy(*DAY, F.concat("path", F.array("page")).alias("path")).agg(F.min(later).alias("end")), f"{level}/followed")
        paths = _written(followed.groupBy("path").agg(F.count_distinct("visitor").alias("visitors"))
                         .where(F.col("visitors") >= needed), f"{level}/paths")
        levels.append(f"{level}/paths")
        if paths.isEmpty():
            return events.sparkSession.read.schema(paths.schema).parquet(*levels)
        inner = F.size("path") - 1
        longer = (paths.select("path", F.slice("path", F.lit(2), inner).alias("shared"))
                  .join(paths.select(F.slice("path", F.lit(1), inner).alias("shared"), F.element_at("path", -1).alias("page")), "shared")
                  .select("path", "page"))
        tries = followed.join(longer, "path").join(views, [*DAY, "page"])
