"""Assembling and storing the briefs.

A brief is one row per due subscription and report date.  The sections
(news digest, traffic comparison, narrative, chart series) are computed once
per report date and joined to the due subscriptions.  A section table has
exactly one row per report date, a bound fixed by the requested date range,
so it is broadcast to the subscriptions instead of shuffling them.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from briefkit import config
from briefkit.functions.cadence import calendar
from briefkit.operators import inference
from briefkit.operators import traffic as tr
from briefkit.sources import versions
from briefkit.sources.tables import read_table

SUBJECT = "Media & Analytics Brief"

TRAFFIC_SECTION = T.StructType([
    T.StructField("as_of", T.DateType()),
    T.StructField("comparison", T.ArrayType(T.StructType([
        T.StructField("metric", T.StringType()), T.StructField("rank", T.IntegerType()),
        T.StructField("label", T.StringType()), T.StructField("value_now", T.LongType()),
        T.StructField("value_prev", T.LongType()), T.StructField("change", T.DoubleType())]))),
    T.StructField("comparison_text", T.StringType()),
    T.StructField("narrative", T.StringType()),
    T.StructField("sources_chart", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()), T.StructField("value", T.LongType())]))),
    T.StructField("countries_chart", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()), T.StructField("value", T.LongType())]))),
    T.StructField("error", T.StringType()),
])


def _ranked_list(df: DataFrame, keys: list[str], fields: list[str], name: str,
                 order=None) -> DataFrame:
    """Rows per key folded into one array ordered by ``order`` (default
    rank); the groups hold at most k rows per metric."""
    order = order if order is not None else [F.col("rank")]
    item = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(f) for f in fields])
    ordered = F.transform(F.array_sort(F.collect_list(item)),
                          lambda r: F.struct(*[r[f].alias(f) for f in fields]))
    return df.groupBy(*keys).agg(ordered.alias(name))


def _build_traffic_section(spark: SparkSession, tables: str, first: date, last: date,
                           model: inference.Model) -> DataFrame:
    """The comparison of every report date is computed once and stored in
    the run folder; the rows, the text, the narrative prompt and the chart
    series are all read from that small table."""
    events = read_table(spark, tables, "web_events")
    dates = spark.range(1).select(F.explode(calendar(first, last)).alias("as_of"))
    store = config.run_dir(spark, "traffic_section")
    compared = tr.compare_periods(tr.with_label(tr.period_metrics(events, first, last)))
    compared.write.parquet(f"{store}/comparison")
    compared = spark.read.schema(compared.schema).parquet(f"{store}/comparison")
    top = tr.top_labels(compared, 5, by=("as_of", "metric"))
    metric_order = F.array_position(F.array(*[F.lit(m) for m in tr.METRICS]), F.col("metric"))
    comparison = _ranked_list(top, ["as_of"], ["metric", "rank", "label", "value_now", "value_prev", "change"],
                              "comparison", order=[metric_order, F.col("rank")])
    texts = tr.comparison_text(top, dates)
    narrative = inference.ask_model(tr.trend_prompts(texts), model, 180, config.job_dir(spark, "model_replies"))
    charts = tr.chart_series_from(compared)
    sources = _ranked_list(charts.where(F.col("metric") == tr.SOURCES), ["as_of"], ["label", "value"],
                           "sources_chart")
    countries = _ranked_list(charts.where(F.col("metric") == tr.COUNTRIES), ["as_of"], ["label", "value"],
                             "countries_chart")
    empty = F.array().cast(TRAFFIC_SECTION["sources_chart"].dataType)
    return (dates.join(comparison, "as_of", "left").join(texts, "as_of", "left")
            .join(narrative.select("as_of", F.col("reply").alias("narrative")), "as_of", "left")
            .join(sources, "as_of", "left").join(countries, "as_of", "left")
            .select("as_of", F.coalesce("comparison", F.array().cast(TRAFFIC_SECTION["comparison"].dataType))
                    .alias("comparison"),
                    F.col("text").alias("comparison_text"), "narrative",
                    F.coalesce("sources_chart", empty).alias("sources_chart"),
                    F.coalesce("countries_chart", empty).alias("countries_chart"),
                    F.lit(None).cast("string").alias("error")))


def traffic_section(spark: SparkSession, tables: str, first: date, last: date,
                    model: inference.Model = inference.offline_narrative_model) -> DataFrame:
    """The traffic section per report date first..last; when the events
    cannot be read, one row per date with an error banner instead."""
    try:
        section = _build_traffic_section(spark, tables, first, last, model)
        section.schema  # resolve now, so a missing or unreadable table is caught here
        return section
    except PySparkException as exc:
        banner = f"Traffic data unavailable: {type(exc).__name__}"
        dates = spark.range(1).select(F.explode(calendar(first, last)).alias("as_of"))
        return dates.select(
            "as_of", F.array().cast(TRAFFIC_SECTION["comparison"].dataType).alias("comparison"),
            F.lit(None).cast("string").alias("comparison_text"), F.lit(None).cast("string").alias("narrative"),
            F.array().cast(TRAFFIC_SECTION["sources_chart"].dataType).alias("sources_chart"),
            F.array().cast(TRAFFIC_SECTION["countries_chart"].dataType).alias("countries_chart"),
            F.lit(banner).alias("error"))


SECTION_COLUMNS = ["report_date", "news_items", "news_digest", "comparison", "comparison_text", "narrative",
                   "sources_chart", "countries_chart", "traffic_error"]
ADDRESS_COLUMNS = ["report_date", "subscription_id", "recipients", "effective", "subject"]
BRIEF_COLUMNS = ["report_date", "subscription_id", "recipients", "effective", "subject", "news_items",
                 "news_digest", "comparison", "comparison_text", "narrative", "sources_chart",
                 "countries_chart", "traffic_error"]


#: Stored tables of the outbox.
SECTIONS = T.StructType(
    [T.StructField("news_items", T.IntegerType()), T.StructField("news_digest", T.StringType())]
    + [T.StructField("traffic_error" if f.name == "error" else f.name, f.dataType) for f in TRAFFIC_SECTION.fields if f.name != "as_of"]
    + [T.StructField("report_date", T.DateType())])
ADDRESSES = T.StructType([
    T.StructField("subscription_id", T.LongType()), T.StructField("recipients", T.ArrayType(T.StringType())),
    T.StructField("effective", T.StringType()), T.StructField("subject", T.StringType()),
    T.StructField("report_date", T.DateType())])


def brief_sections(news: DataFrame, traffic: DataFrame) -> DataFrame:
    """One row per report date with the news and traffic sections.  Both
    inputs hold one row per date; they are stacked and folded per date
    instead of joined, which also covers a date present on one side only."""
    news_part = news.select("report_date", F.col("items").alias("news_items"),
                            F.col("digest").alias("news_digest"))
    traffic_part = traffic.select(F.col("as_of").alias("report_date"), "comparison", "comparison_text", "narrative",
                                  "sources_chart", "countries_chart", F.col("error").alias("traffic_error"))
    stacked = news_part.unionByName(traffic_part, allowMissingColumns=True)
    return stacked.groupBy("report_date").agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in SECTION_COLUMNS if c != "report_date"])


def addressed(due: DataFrame) -> DataFrame:
    """The per-subscription part of a brief: recipients and subject."""
    subject = F.concat(F.lit(SUBJECT + " "), F.date_format("report_date", "yyyy-MM-dd"))
    return due.select("report_date", "subscription_id", "recipients", "effective", subject.alias("subject"))


def join_sections(addresses: DataFrame, sections: DataFrame) -> DataFrame:
    """Briefs: each addressed row with its date's sections.  The sections
    hold one row per report date of the requested range, so they are
    broadcast and the (large) addressed rows never shuffle."""
    return addresses.join(F.broadcast(sections), "report_date", "left").select(*BRIEF_COLUMNS)


def assemble_briefs(due: DataFrame, news: DataFrame, traffic: DataFrame) -> DataFrame:
    """One brief per due ``(subscription_id, report_date, effective,
    recipients)`` row, with the sections of its report date."""
    return join_sections(addressed(due), brief_sections(news, traffic))


def _write_dates(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_date").parquet(path))


def write_briefs(due: DataFrame, sections: DataFrame | None, outbox: str, first: date, last: date) -> DataFrame:
    """Store the briefs of report dates first..last in ``outbox``: the
    sections once per date (``outbox/sections``) and the addressed rows
    (``outbox/recipients``), both partitioned by report date, so a day's
    digest is stored once, not once per subscriber.  ``sections`` is ``None``
    when nobody is due.

    Writing a date again replaces that date only.  Each date also gets one
    row without a subscription, which readers skip: it replaces the date
    even when nobody is due any more.  Returns the stored briefs of those dates."""
    spark = due.sparkSession
    if sections is not None:
        _write_dates(sections, f"{outbox}/sections")
    days = spark.range(1).select(F.explode(calendar(first, last)).alias("report_date"))
    _write_dates(addressed(due).unionByName(days, allowMissingColumns=True), f"{outbox}/recipients")
    return read_outbox(spark, outbox, first, last)


def _stored_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if versions.exists(spark, path) else spark.createDataFrame([], schema)


def read_recipients(spark: SparkSession, outbox: str, first: date, last: date) -> DataFrame:
    """Addressed rows of report dates first..last, without the sections."""
    rows = _stored_table(spark, f"{outbox}/recipients", ADDRESSES)
    return (rows.where(F.col("report_date").between(F.lit(first), F.lit(last)) & F.col("subscription_id").isNotNull())
            .select(*ADDRESS_COLUMNS))


def read_sections(spark: SparkSession, outbox: str, first: date, last: date) -> DataFrame:
    """Stored sections, one row per report date first..last."""
    sections = _stored_table(spark, f"{outbox}/sections", SECTIONS).where(F.col("report_date").between(F.lit(first), F.lit(last)))
    return sections.select(*SECTION_COLUMNS)


def read_outbox(spark: SparkSession, outbox: str, first: date, last: date) -> DataFrame:
    """Stored briefs of report dates first..last (partition-pruned)."""
    return join_sections(read_recipients(spark, outbox, first, last), read_sections(spark, outbox, first, last))
