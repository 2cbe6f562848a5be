"""Traffic reports over the ``web_events`` table of a tables folder.

Each function takes the Spark session and the folder holding the landed
tables, plus report parameters, and returns a lazy DataFrame.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briefkit import config
from briefkit.functions.cadence import calendar
from briefkit.operators import attribution, audiences, forecast, inference, paths
from briefkit.operators import traffic as tr
from briefkit.operators import visits
from briefkit.operators.ordering import with_position
from briefkit.sources import events as event_source
from briefkit.sources.tables import read_table, table_path

REPORT_DATE = date(2024, 6, 30)
BACKFILL_FIRST = date(2024, 4, 7)
SCAN_START = date(2024, 6, 24)


def _events(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "web_events")


def report_dates(spark: SparkSession, first: date, last: date) -> DataFrame:
    """One row per report date first..last (a calendar, not data)."""
    return spark.range(1).select(F.explode(calendar(first, last)).alias("as_of"))


def scan_events(spark: SparkSession, tables: str, start: date = SCAN_START,
                end: date = REPORT_DATE) -> DataFrame:
    return event_source.scan_events(spark, table_path(tables, "web_events"), start, end)


def flatten_events(spark: SparkSession, tables: str) -> DataFrame:
    return tr.flatten_events(_events(spark, tables))


def tag_periods(spark: SparkSession, tables: str, as_of: date = REPORT_DATE) -> DataFrame:
    return tr.tag_periods(_events(spark, tables), as_of)


def traffic_metrics(spark: SparkSession, tables: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Long ``(period, metric, label, value)`` table; sources are grouped by
    (source, medium), so several rows may share a NULL label."""
    metrics = tr.with_label(tr.period_metrics(_events(spark, tables), as_of, as_of))
    return metrics.select("period", "metric", "label", "value")


def pageviews_by_title(spark: SparkSession, tables: str, as_of: date = REPORT_DATE) -> DataFrame:
    m = tr.period_metrics(_events(spark, tables), as_of, as_of, metrics=(tr.PAGEVIEWS,))
    return m.select("period", F.col("k1").alias("page_title"), F.col("value").alias("views"))


def visitors_by_country(spark: SparkSession, tables: str, as_of: date = REPORT_DATE) -> DataFrame:
    m = tr.period_metrics(_events(spark, tables), as_of, as_of, metrics=(tr.COUNTRIES,))
    return m.select("period", F.col("k1").alias("country"), F.col("value").alias("visitors"))


def sessions_by_source(spark: SparkSession, tables: str, as_of: date = REPORT_DATE) -> DataFrame:
    m = tr.period_metrics(_events(spark, tables), as_of, as_of, metrics=(tr.SOURCES,))
    return m.select("period", F.col("k1").alias("source"), F.col("k2").alias("medium"),
                    tr.label_of(F.col("metric"), F.col("k1"), F.col("k2")).alias("label"),
                    F.col("value").alias("sessions"))


def period_comparison(spark: SparkSession, tables: str, as_of: date = REPORT_DATE) -> DataFrame:
    metrics = tr.with_label(tr.period_metrics(_events(spark, tables), as_of, as_of))
    return tr.compare_periods(metrics).select("metric", "label", "value_now", "value_prev", "change")


def traffic_comparison(spark: SparkSession, tables: str, as_of: date = REPORT_DATE,
                       k: int = 5) -> DataFrame:
    """The flagship report: top k labels per metric by recent value, with
    the previous value and the percent change."""
    return tr.traffic_comparison(_events(spark, tables), as_of, as_of, k).drop("as_of")


def traffic_comparison_backfill(spark: SparkSession, tables: str, first: date = BACKFILL_FIRST,
                                last: date = REPORT_DATE, k: int = 5) -> DataFrame:
    """The flagship report for every report date first..last in one plan:
    daily partials are computed once and rolled up into each date's windows."""
    return tr.traffic_comparison(_events(spark, tables), first, last, k)


def order_metrics(spark: SparkSession, tables: str, as_of: date = REPORT_DATE) -> DataFrame:
    recent = {tr.RECENT: tr.WINDOWS[tr.RECENT]}
    rows = tr.with_label(tr.period_metrics(_events(spark, tables), as_of, as_of, recent))
    ordered = with_position(rows, [F.col("metric").asc(), F.col("value").desc(),
                                   F.col("label").asc_nulls_last()])
    return ordered.select("position", "metric", "label", "value")


def chart_series(spark: SparkSession, tables: str, as_of: date = REPORT_DATE, k: int = 5) -> DataFrame:
    return tr.chart_series(_events(spark, tables), as_of, k=k)


def comparison_text(spark: SparkSession, tables: str, as_of: date = REPORT_DATE,
                    last: date | None = None) -> DataFrame:
    last = as_of if last is None else last
    top = tr.traffic_comparison(_events(spark, tables), as_of, last)
    return tr.comparison_text(top, report_dates(spark, as_of, last)).select("as_of", "text")


def summarise_trends(spark: SparkSession, tables: str, as_of: date = REPORT_DATE,
                     last: date | None = None, model: inference.Model = inference.offline_narrative_model,
                     max_tokens: int = 180) -> DataFrame:
    """Narrative per report date from the comparison text, by ``model``."""
    prompts = tr.trend_prompts(comparison_text(spark, tables, as_of, last))
    return inference.summarise_trends(prompts, model, config.run_dir(spark, "trend_replies"), max_tokens)


def daily_traffic_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return tr.daily_metrics(tr.daily_partials(_events(spark, tables)))


def top_pages_by_country(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    return tr.top_pages_by_country(_events(spark, tables), k)


def heavy_users(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    return tr.heavy_users(_events(spark, tables), k)


def event_param_keys(spark: SparkSession, tables: str) -> DataFrame:
    return tr.event_param_keys(_events(spark, tables))


def conflicting_titles(spark: SparkSession, tables: str) -> DataFrame:
    return tr.conflicting_titles(_events(spark, tables))


def shard_lateness(spark: SparkSession, tables: str) -> DataFrame:
    return tr.shard_lateness(_events(spark, tables))


def landing_pages(spark: SparkSession, tables: str, as_of: date = REPORT_DATE) -> DataFrame:
    return tr.landing_pages(_events(spark, tables), as_of)


def approx_visitors_by_country(spark: SparkSession, tables: str, as_of: date = REPORT_DATE) -> DataFrame:
    return tr.approx_visitors_by_country(_events(spark, tables), as_of)


def approx_daily_users(spark: SparkSession, tables: str) -> DataFrame:
    return tr.approx_daily_users(_events(spark, tables))


def dedup_web_events(spark: SparkSession, tables: str) -> DataFrame:
    """Exactly repeated rows removed."""
    return tr.distinct_events(_events(spark, tables))


def load_event_shards(spark: SparkSession, tables: str, dates: list[date] | None = None,
                      target: str | None = None) -> DataFrame:
    """Land ``web_events`` as a date-partitioned table (by default in the
    shared folder, keyed by the input folder) and return the loaded rows."""
    target = target or config.job_dir(spark, "event_shards", config.input_tag(tables))
    return event_source.load_event_shards(_events(spark, tables), target, dates)


def page_engagement(spark: SparkSession, tables: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Engagement time and scroll depth per page title and window."""
    return tr.page_engagement(_events(spark, tables), as_of)


def outbound_clicks(spark: SparkSession, tables: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Click-throughs per linked host and window: which outlets and sites
    visitors leave for."""
    return tr.outbound_clicks(_events(spark, tables), as_of)


def web_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """One row per visit: start, length, pages and traffic source."""
    return visits.web_sessions(_events(spark, tables))


def visitor_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Visitors seen again in each week after their first."""
    return visits.visitor_retention(_events(spark, tables))


def traffic_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Spikes and drops of pages, countries and sources in the whole history."""
    return visits.traffic_anomalies(_events(spark, tables))


def traffic_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Page views and visitors with all subtotals, to drill down from a report."""
    return tr.traffic_cube(_events(spark, tables))


def source_attribution(spark: SparkSession, tables: str) -> DataFrame:
    """Visits that would be lost without each traffic source, later ones included."""
    return attribution.source_attribution(visits.web_sessions(_events(spark, tables)))


def traffic_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Next week's value per page, country and source, beside forecasts of the last four weeks."""
    return forecast.traffic_forecast(daily_traffic_metrics(spark, tables))


def audience_overlap(spark: SparkSession, tables: str, first: date | None = None, last: date | None = None,
                     min_share: float = 0.001, summaries: str | None = None) -> DataFrame:
    """Visitors shared by each two main pages from ``first`` to ``last``.

    ``summaries`` names a folder that ``audiences.store_audiences`` keeps up to date; then no
    event is read.  Without it, the summaries of the whole table are stored for this run.
    """
    if summaries is None:
        summaries = config.run_dir(spark, "audiences")
        audiences.store_audiences(_events(spark, tables), summaries)
    return audiences.audience_overlap(spark.read.schema(audiences.SUMMARY).parquet(summaries), first, last, min_share)


def page_paths(spark: SparkSession, tables: str, min_share: float = 0.001) -> DataFrame:
    """Sequences of pages that enough different visitors follow within a day."""
    return paths.page_paths(_events(spark, tables), min_share)
