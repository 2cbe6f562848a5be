"""Visits, returning visitors and unusual days, over the whole event history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from briefkit.functions.columns import source_label
from briefkit.operators.traffic import PAGE_VIEW, daily_metrics, daily_partials, int_param, page_title

BASE_DAYS = 28


def _first_text(text: Column, order: Column, only: Column | None = None) -> Column:
    """``text`` of the row that is first in ``order``; on a tie the smallest text, NULL last."""
    row = F.struct(order.alias("at"), text.isNull().alias("missing"), text.alias("text"))
    return F.min(row if only is None else F.when(only, row))["text"]


def web_sessions(events: DataFrame) -> DataFrame:
    """One row per user and ``ga_session_id``: when the visit began, how long it
    took, its first and last page and its traffic source.

    Everything is a minimum, maximum or count, which Spark combines before the
    shuffle, so a crawler's endless session moves as one row per task.
    """
    rows = events.select(
        "user_pseudo_id", int_param(F.col("event_params"), "ga_session_id").alias("session_id"), "event_timestamp",
        (F.col("event_name") == PAGE_VIEW).alias("is_view"), page_title(F.col("event_params")).alias("title"),
        source_label(F.col("traffic_source.source"), F.col("traffic_source.medium")).alias("label"))
    at = F.unix_micros("event_timestamp")
    view = F.col("is_view")
    return (rows.where("user_pseudo_id is not null and session_id is not null")
            .groupBy("user_pseudo_id", "session_id")
            .agg(F.min("event_timestamp").alias("started_at"),
                 ((F.max(at) - F.min(at)) / F.lit(1e6)).alias("seconds"),
                 F.count(F.lit(1)).alias("events"), F.count(F.when(view, F.lit(1))).alias("page_views"),
                 _first_text(F.col("title"), at, view).alias("landing_page"),
                 _first_text(F.col("title"), -at, view).alias("exit_page"),
                 _first_text(F.col("label"), at).alias("source_label")))


def visitor_retention(events: DataFrame) -> DataFrame:
    """Per week of first visit, the visitors seen again in each later week.

    Rows first shrink to one per visitor and week, so a visitor's group holds
    at most as many rows as there are weeks.
    """
    seen = (events.where(F.col("user_pseudo_id").isNotNull())
            .select("user_pseudo_id", F.trunc("event_date", "week").alias("week")).distinct())
    cohorts = seen.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_pseudo_id")))
    weeks_after = (F.datediff("week", "cohort_week") / 7).cast("int")
    users = cohorts.groupBy("cohort_week", weeks_after.alias("weeks_after")).agg(F.count(F.lit(1)).alias("users"))
    # Week 0 holds the whole cohort and is therefore its largest.
    return users.withColumn("share", F.col("users") / F.max("users").over(Window.partitionBy("cohort_week")))


def traffic_anomalies(events: DataFrame) -> DataFrame:
    """Days on which a label's value is at least three standard deviations from
    the mean of the 28 days before; a deviation counts as at least 1.

    A label without events has value 0.  Such days are added only up to 28 days
    after its last event: later, past and present are both 0.  The test is made
    in whole numbers: with T the sum and Q the sum of squares of the days before,
    28 times the deviation is the root of 28 Q - T * T.
    """
    span = events.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    first, last = span.select("first").scalar(), span.select("last").scalar()
    series = Window.partitionBy("metric", "label").orderBy("event_date")
    until = F.least(F.date_sub(F.lead("event_date").over(series), 1), F.date_add("event_date", BASE_DAYS), last)
    days = (daily_metrics(daily_partials(events)).withColumn("until", until)
            .select("metric", "label", F.col("event_date").alias("seen"), "value",
                    F.explode(F.sequence("event_date", "until")).alias("event_date"))
            .withColumn("value", F.when(F.col("event_date") == F.col("seen"), F.col("value")).otherwise(F.lit(0).cast("long"))))
    before = (Window.partitionBy("metric", "label").orderBy(F.unix_date("event_date")).rangeBetween(-BASE_DAYS, -1))
    exact = F.col("value").cast("decimal(19,0)")
    none = F.lit(0).cast("decimal(38,0)")
    sums = (days.withColumn("total", F.coalesce(F.sum(exact).over(before), none).cast("decimal(19,0)"))
            .withColumn("squares", F.coalesce(F.sum(exact * exact).over(before), none)))
    above = (exact * BASE_DAYS - F.col("total")).cast("decimal(19,0)")
    spread = F.greatest(F.col("squares") * BASE_DAYS - F.col("total") * F.col("total"), F.lit(BASE_DAYS ** 2).cast("decimal(38,0)"))
    return (sums.where((F.col("event_date") >= F.date_add(first, BASE_DAYS)) & (above * above >= spread * 9))
            .select("event_date", "metric", "label", "value", (F.col("total").cast("double") / BASE_DAYS).alias("expected"),
                    (above.cast("double") / F.sqrt(spread.cast("double"))).alias("score")))
