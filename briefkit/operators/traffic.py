"""Traffic metrics over web-analytics events.

Three metrics are reported per label:

* ``pageviews``: page_view events per page title,
* ``countries``: distinct non-NULL users with a session_start, per country,
* ``sources``:   session_start events per (source, medium), labelled
  ``source / medium``.

Plan shape.  Every report reads the events once: the scan is restricted to
the shard dates it needs (partition or row-group pruning) and to the nested
fields it uses, and each event becomes at most two metric rows
``(event_date, metric, k1, k2, user)`` where ``user`` is kept for the
countries metric only.  A report for one date tags those rows with its
windows and aggregates them; the map-side partial aggregate collapses them
before the shuffle.  Backfills and per-day tables first reduce them to daily
partials ``-> n``, which are small, additive for counts and exact for
distinct users, and roll those up into every report date's windows, so the
events are read once for all dates.  A user that produces a large share of
the events (a crawler) collapses to one partial row per day and country
before any shuffle.  The expressions avoid lambdas where they can, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from briefkit.functions.columns import lit_date, percent_change, source_label, url_host, utc_date
from briefkit.operators.tasks import tasks_for

PAGE_VIEW = "page_view"
SESSION_START = "session_start"

PAGEVIEWS = "pageviews"
COUNTRIES = "countries"
SOURCES = "sources"
METRICS = (PAGEVIEWS, COUNTRIES, SOURCES)

RECENT = "recent"
PREVIOUS = "previous"
# Inclusive day offsets before the report date.  Both windows contain the
# day as_of - 3, so that day counts in both periods.
WINDOWS = {RECENT: (3, 0), PREVIOUS: (6, 3)}


def _null_string() -> Column:
    return F.lit(None).cast("string")


def page_title(params: Column, key: str = "page_title") -> Column:
    """string_value of the first parameter keyed exactly ``key``, else NULL.

    Written with field extraction over the array and ``array_position``
    rather than a lambda, so it stays inside whole-stage code generation."""
    position = F.array_position(params["key"], F.lit(key))
    return F.get(params["value"]["string_value"], (position - F.lit(1)).cast("int"))


def int_param(params: Column, key: str) -> Column:
    """int_value of the first parameter keyed exactly ``key``, else NULL."""
    position = F.array_position(params["key"], F.lit(key))
    return F.get(params["value"]["int_value"], (position - F.lit(1)).cast("int"))


def extract_event_param(events: DataFrame, key: str = "page_title", name: str | None = None) -> DataFrame:
    """Add the string value of the first parameter keyed ``key`` as a column."""
    return events.withColumn(name or key, page_title(F.col("event_params"), key))


def filter_events(events: DataFrame, name: str) -> DataFrame:
    """Events of one name (for example page_view or session_start); a plain
    comparison that reaches the Parquet reader as a pushed filter."""
    return events.where(F.col("event_name") == F.lit(name))


def flatten_events(events: DataFrame) -> DataFrame:
    """One flat row per event: user, country, source, medium, name, title."""
    return events.select(
        "event_date", "event_timestamp", "event_name", "user_pseudo_id",
        F.col("geo.country").alias("country"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        page_title(F.col("event_params")).alias("page_title"))


def window_span(as_of: date, offsets: tuple[int, int]) -> tuple[date, date]:
    start, end = offsets
    return as_of - timedelta(days=start), as_of - timedelta(days=end)


def shard_range(first: date, last: date, windows: dict = WINDOWS) -> tuple[date, date]:
    """Shard dates read by the reports dated first..last."""
    lo = min(first - timedelta(days=s) for s, _ in windows.values())
    hi = max(last - timedelta(days=e) for _, e in windows.values())
    return lo, hi


def in_dates(events: DataFrame, lo: date | None, hi: date | None) -> DataFrame:
    """Keep shard dates in [lo, hi]; a literal range that reaches the scan."""
    if lo is not None:
        events = events.where(F.col("event_date") >= lit_date(lo))
    if hi is not None:
        events = events.where(F.col("event_date") <= lit_date(hi))
    return events


def tag_periods(events: DataFrame, as_of: date, windows: dict = WINDOWS) -> DataFrame:
    """Flattened events with a ``period`` column, one row per window that
    contains the event's shard date (a shared day gives two rows)."""
    lo, hi = shard_range(as_of, as_of, windows)
    flat = flatten_events(in_dates(events, lo, hi))
    return flat.withColumn("period", F.explode(_window_names(F.col("event_date"), as_of, windows)))


def _window_names(day: Column, as_of: date, windows: dict) -> Column:
    """Array of the names of the windows (of report date ``as_of``) that
    contain ``day``, in window order; built from conditions, no lambda."""
    names = list(windows)
    inside = {name: day.between(*[lit_date(d) for d in window_span(as_of, windows[name])]) for name in names}
    result = F.array().cast("array<string>")
    for mask in range(1, 1 << len(names)):
        chosen = [n for i, n in enumerate(names) if mask >> i & 1]
        condition = F.lit(True)
        for i, n in enumerate(names):
            condition = condition & (inside[n] if mask >> i & 1 else ~inside[n])
        result = F.when(condition, F.array(*[F.lit(n) for n in chosen])).otherwise(result)
    return result


def _metric_row(metric: str, k1: Column, k2: Column, user: Column) -> Column:
    return F.struct(F.lit(metric).alias("metric"), k1.alias("k1"), k2.alias("k2"),
                    user.alias("user"))


def metric_rows(flat: DataFrame, metrics=METRICS) -> DataFrame:
    """Per flattened event, one row per metric it feeds:
    ``(event_date, metric, k1, k2, user)``.  ``user`` is set for countries
    only, so the other metrics collapse to plain counts.  The rows come from
    plain conditional arrays (no lambda), which keeps code generation."""
    is_view = F.col("event_name") == F.lit(PAGE_VIEW)
    is_start = F.col("event_name") == F.lit(SESSION_START)
    views, starts = [], []
    if PAGEVIEWS in metrics:
        views.append(_metric_row(PAGEVIEWS, F.col("page_title"), _null_string(), _null_string()))
    if COUNTRIES in metrics:
        starts.append(_metric_row(COUNTRIES, F.col("country"), _null_string(), F.col("user_pseudo_id")))
    if SOURCES in metrics:
        starts.append(_metric_row(SOURCES, F.col("source"), F.col("medium"), _null_string()))
    row_type = "array<struct<metric:string,k1:string,k2:string,user:string>>"
    rows = F.array().cast(row_type)
    if views:
        rows = F.when(is_view, F.array(*views)).otherwise(rows)
    if starts:
        rows = F.when(is_start, F.array(*starts)).otherwise(rows)
    return flat.select("event_date", F.inline(rows))


def event_names(metrics=METRICS) -> list[str]:
    names = []
    if PAGEVIEWS in metrics:
        names.append(PAGE_VIEW)
    if COUNTRIES in metrics or SOURCES in metrics:
        names.append(SESSION_START)
    return names


def daily_partials(events: DataFrame, lo: date | None = None, hi: date | None = None,
                   metrics=METRICS) -> DataFrame:
    """``(event_date, metric, k1, k2, user, n)``: rows per shard date and
    group, with one row per distinct user for the countries metric."""
    scoped = in_dates(events, lo, hi).where(F.col("event_name").isin(*event_names(metrics)))
    return (metric_rows(flatten_events(scoped), metrics)
            .groupBy("event_date", "metric", "k1", "k2", "user")
            .agg(F.count(F.lit(1)).alias("n")))


def _reports_containing(day: Column, name: str, offsets: tuple[int, int]) -> list[Column]:
    """(as_of, period) for every report date whose window ``name`` contains
    ``day``: as_of = day + end .. day + start, one struct per offset."""
    start, end = offsets
    return [F.struct(F.date_add(day, o).alias("as_of"), F.lit(name).alias("period"))
            for o in range(end, start + 1)]


def roll_up(partials: DataFrame, first: date, last: date, windows: dict = WINDOWS) -> DataFrame:
    """Daily partials rolled up to report windows:
    ``(as_of, period, metric, k1, k2, value)`` for every report date
    first..last.  Counts add up; users are counted distinct across days."""
    if first == last:
        names = _window_names(F.col("event_date"), first, windows)
        tagged = partials.select("metric", "k1", "k2", "user", "n", lit_date(first).alias("as_of"),
                                 F.explode(names).alias("period"))
    else:
        tags = F.array(*[tag for name, offsets in windows.items()
                         for tag in _reports_containing(F.col("event_date"), name, offsets)])
        tagged = (partials.select("metric", "k1", "k2", "user", "n", F.inline(tags))
                  .where(F.col("as_of").between(lit_date(first), lit_date(last))))
    return (tagged.groupBy("as_of", "period", "metric", "k1", "k2")
            .agg(F.sum("n").alias("rows"), F.count_distinct("user").alias("users"))
            .select("as_of", "period", "metric", "k1", "k2",
                    F.when(F.col("metric") == F.lit(COUNTRIES), F.col("users"))
                    .otherwise(F.col("rows")).alias("value")))


def period_metrics(events: DataFrame, first: date, last: date, windows: dict = WINDOWS,
                   metrics=METRICS) -> DataFrame:
    """Metrics per report date first..last and window, grouped by the raw
    keys ``(k1, k2)``: sources stay split by (source, medium)."""
    lo, hi = shard_range(first, last, windows)
    if first == last:
        # One report date: each event feeds at most two windows, so tagging
        # the events directly saves the separate per-day aggregation; the
        # roll-up's map-side partial aggregate still combines them.
        scoped = in_dates(events, lo, hi).where(F.col("event_name").isin(*event_names(metrics)))
        rows = metric_rows(flatten_events(scoped), metrics).withColumn("n", F.lit(1).cast("long"))
        return roll_up(rows, first, last, windows)
    return roll_up(daily_partials(events, lo, hi, metrics), first, last, windows)


def label_of(metric: Column, k1: Column, k2: Column) -> Column:
    return F.when(metric == F.lit(SOURCES), source_label(k1, k2)).otherwise(k1)


def with_label(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn("label", label_of(F.col("metric"), F.col("k1"), F.col("k2")))


def compare_periods(labelled: DataFrame, by=("as_of",)) -> DataFrame:
    """Full comparison of the recent and previous windows per metric and
    label: a label missing from one window counts 0 there, NULL is a label,
    and repeated labels (sources sharing a NULL label) are summed first.
    ``in_recent`` tells whether the label occurs in the recent window at all
    (a country whose users are all NULL occurs with value 0)."""
    is_recent = F.col("period") == F.lit(RECENT)
    recent = F.when(is_recent, F.col("value")).otherwise(F.lit(0))
    previous = F.when(F.col("period") == F.lit(PREVIOUS), F.col("value")).otherwise(F.lit(0))
    return (labelled.groupBy(*by, "metric", "label")
            .agg(F.sum(recent).alias("value_now"), F.sum(previous).alias("value_prev"),
                 F.max(is_recent).alias("in_recent"))
            .withColumn("change", percent_change(F.col("value_now"), F.col("value_prev"))))


def top_labels(df: DataFrame, k: int, by=("metric",), value: str = "value_now") -> DataFrame:
    """Ranks 1..k per group by ``value`` descending, then label ascending
    with NULL last.  The rank filter lets Spark trim each partition to k rows
    per group before the shuffle."""
    order = Window.partitionBy(*by).orderBy(F.col(value).desc(), F.col("label").asc_nulls_last())
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.lit(k))


def traffic_comparison(events: DataFrame, first: date, last: date | None = None,
                       k: int = 5, windows: dict = WINDOWS) -> DataFrame:
    """Top k labels per metric and report date by recent value:
    ``(as_of, metric, rank, label, value_now, value_prev, change)``."""
    last = first if last is None else last
    compared = compare_periods(with_label(period_metrics(events, first, last, windows)))
    return (top_labels(compared, k, by=("as_of", "metric"))
            .select("as_of", "metric", "rank", "label", "value_now", "value_prev", "change"))


def chart_series_from(compared: DataFrame, names=(SOURCES, COUNTRIES), k: int = 5, by=("as_of",)) -> DataFrame:
    """Chart series from a comparison: labels of the recent window only,
    ranked by their recent value.  Saves a second pass over the events."""
    recent = (compared.where(F.col("in_recent") & F.col("metric").isin(*names))
              .select(*by, "metric", "label", F.col("value_now").alias("value")))
    return top_labels(recent, k, by=(*by, "metric"), value="value").select(*by, "metric", "rank", "label", "value")


def comparison_lines(top: DataFrame) -> DataFrame:
    """One text line per comparison row: label | now | prev | change."""
    return top.select(
        "as_of", "metric", "rank",
        F.concat_ws(" | ", F.coalesce(F.col("label"), F.lit("(none)")),
                    F.col("value_now").cast("string"), F.col("value_prev").cast("string"),
                    F.format_string("%.1f", F.col("change"))).alias("line"))


def comparison_text(top: DataFrame, report_dates: DataFrame) -> DataFrame:
    """``(as_of, text)``: per report date, one block per metric in the order
    pageviews, countries, sources, separated by a blank line.  A block is a
    header line followed by its rows in rank order; a metric without rows
    keeps its header.  Each block holds at most k rows, so the ordered
    collections below are bounded."""
    blocks = (comparison_lines(top).groupBy("as_of", "metric")
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "line"))),
                                            lambda r: r["line"]), "\n").alias("rows")))
    order = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).alias("metric"))
                      for i, m in enumerate(METRICS)])
    skeleton = report_dates.select("as_of", F.inline(order))
    header = F.concat(F.lit("Top "), F.col("metric"), F.lit(" (current vs. previous 3 days):"))
    block = F.when(F.col("rows").isNull(), header).otherwise(F.concat(header, F.lit("\n"), F.col("rows")))
    return (skeleton.join(blocks, ["as_of", "metric"], "left")
            .groupBy("as_of")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(F.col("i"), block.alias("b")))),
                                          lambda r: r["b"]), "\n\n").alias("text")))


def chart_series(events: DataFrame, as_of: date, names=(SOURCES, COUNTRIES), k: int = 5,
                 windows: dict = WINDOWS) -> DataFrame:
    """Top k labels of the recent window alone for the chosen metrics:
    ``(metric, rank, label, value)``; equal labels are summed."""
    recent = {RECENT: windows[RECENT]}
    metrics = with_label(period_metrics(events, as_of, as_of, recent, metrics=names))
    summed = metrics.groupBy("metric", "label").agg(F.sum("value").alias("value"))
    return top_labels(summed, k, by=("metric",), value="value").select("metric", "rank", "label", "value")


def daily_metrics(partials: DataFrame) -> DataFrame:
    """``(event_date, metric, label, value)`` from daily partials.  Partial
    rows of the countries metric are already distinct per user, so counting
    non-NULL users gives the exact distinct count."""
    return (with_label(partials).groupBy("event_date", "metric", "label")
            .agg(F.sum("n").alias("rows"), F.count("user").alias("users"))
            .select("event_date", "metric", "label",
                    F.when(F.col("metric") == F.lit(COUNTRIES), F.col("users"))
                    .otherwise(F.col("rows")).alias("value")))


def top_pages_by_country(events: DataFrame, k: int = 5) -> DataFrame:
    views = (flatten_events(filter_events(events, PAGE_VIEW))
             .groupBy("country", "page_title").agg(F.count(F.lit(1)).alias("views")))
    order = Window.partitionBy("country").orderBy(F.col("views").desc(), F.col("page_title").asc_nulls_last())
    return (views.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.lit(k))
            .select("country", "rank", "page_title", "views"))


def heavy_users(events: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most events and their share of all rows."""
    total = events.agg(F.count(F.lit(1)).alias("rows"))
    per_user = (events.where(F.col("user_pseudo_id").isNotNull())
                .groupBy("user_pseudo_id")
                .agg(F.count(F.lit(1)).alias("events"),
                     F.count(F.when(F.col("event_name") == F.lit(PAGE_VIEW), F.lit(1))).alias("page_views"),
                     F.count_distinct("event_date").alias("days")))
    order = [F.col("events").desc(), F.col("user_pseudo_id").asc()]
    return (per_user.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "user_pseudo_id", "events",
                    (F.col("events") / total.scalar()).cast("double").alias("share"),
                    "page_views", "days"))


def event_param_keys(events: DataFrame) -> DataFrame:
    """Per event name and parameter key: entries, events holding the key,
    and entries with a string or an int value.  Each row's parameters are
    summarised per distinct key inside the row, so no row id is needed."""
    params = F.col("event_params")

    def per_key(key: Column) -> Column:
        def same(p: Column) -> Column:
            return p["key"].eqNullSafe(key)

        return F.struct(
            key.alias("key"),
            F.size(F.filter(params, same)).alias("entries"),
            F.size(F.filter(params, lambda p: same(p) & p["value"]["string_value"].isNotNull())).alias("strings"),
            F.size(F.filter(params, lambda p: same(p) & p["value"]["int_value"].isNotNull())).alias("ints"))

    keys = F.array_distinct(F.transform(params, lambda p: p["key"]))
    return (events.select("event_name", F.inline(F.transform(keys, per_key)))
            .groupBy("event_name", "key")
            .agg(F.sum("entries").cast("long").alias("entries"),
                 F.count(F.lit(1)).alias("events"),
                 F.sum("strings").cast("long").alias("string_values"),
                 F.sum("ints").cast("long").alias("int_values")))


def conflicting_titles(events: DataFrame) -> DataFrame:
    titles = F.filter(F.col("event_params"), lambda p: p["key"] == F.lit("page_title"))
    return (events.where(F.size(titles) >= F.lit(2))
            .select(F.get(titles, 0)["value"]["string_value"].alias("first_title"),
                    F.get(titles, 1)["value"]["string_value"].alias("other_title"))
            .groupBy("first_title", "other_title").agg(F.count(F.lit(1)).alias("events")))


def shard_lateness(events: DataFrame) -> DataFrame:
    """Per shard date: rows on time (UTC date equal to the shard date or one
    day before it), late (earlier) and ahead (later), and the largest lag."""
    day = utc_date(F.col("event_timestamp"))
    lag = F.datediff(F.col("event_date"), day)
    return (events.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(lag.between(0, 1), F.lit(1))).alias("on_time"),
                 F.count(F.when(lag > 1, F.lit(1))).alias("late"),
                 F.count(F.when(lag < 0, F.lit(1))).alias("ahead"),
                 F.greatest(F.coalesce(F.max(lag), F.lit(0)), F.lit(0)).cast("int").alias("max_days_late")))


def landing_pages(events: DataFrame, as_of: date, windows: dict = WINDOWS) -> DataFrame:
    start, end = window_span(as_of, windows[RECENT])
    starts = flatten_events(filter_events(in_dates(events, start, end), SESSION_START))
    return (starts.groupBy("page_title", source_label(F.col("source"), F.col("medium")).alias("source_label"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_pseudo_id").alias("users")))


def distinct_events(events: DataFrame) -> DataFrame:
    """``events`` without exact repeats: all columns equal, nested values and parameter order
    included, NULL equal to NULL.  Few rows repeat, so they are dealt out at once; looking for
    repeats before that would hold, and spill, nearly every row of a file to drop hardly any."""
    return events.repartition(tasks_for(events, 200_000), *events.columns).dropDuplicates()


def traffic_cube(events: DataFrame) -> DataFrame:
    """Page views and exact visitors for every choice of country, source label and
    page title, from all three down to none.

    Views are first counted per visitor, so the eight groupings copy one row per
    visitor and page instead of one per event.  They are dealt out in small parts for that,
    as a task holds all its copies.  Visitors are then counted by (group, visitor), which
    spreads the grand total over all tasks.
    """
    split = ["country", "source_label", "page_title"]
    seen = filter_events(events, PAGE_VIEW)
    views = (seen
             .select(F.col("geo.country").alias("country"), page_title(F.col("event_params")).alias("page_title"), "user_pseudo_id",
                     source_label(F.col("traffic_source.source"), F.col("traffic_source.medium")).alias("source_label"))
             .groupBy(*split, "user_pseudo_id").agg(F.count(F.lit(1)).alias("views"))
             .repartition(tasks_for(seen, 100_000), "user_pseudo_id", *split))
    by = [(F.grouping(column) == 0).alias(name) for column, name in zip(split, ("by_country", "by_source", "by_page"))]
    return (views.cube(*split).agg(*by, F.sum("views").alias("views"), F.count_distinct("user_pseudo_id").alias("users"))
            .select("by_country", "by_source", "by_page", *split, "views", "users"))


def approx_visitors_by_country(events: DataFrame, as_of: date, rsd: float = 0.01,
                               windows: dict = WINDOWS) -> DataFrame:
    """HyperLogLog++ estimate of distinct session-starting users per country
    and window; mergeable sketches, so cost stays flat for long ranges."""
    tagged = tag_periods(filter_events(events, SESSION_START), as_of, windows)
    return (tagged.groupBy("period", "country")
            .agg(F.approx_count_distinct("user_pseudo_id", rsd).cast("double").alias("visitors")))


def approx_daily_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    per_day = events.groupBy("event_date").agg(
        F.approx_count_distinct("user_pseudo_id", rsd).alias("estimate"),
        F.count(F.lit(1)).alias("events"))
    return per_day.select("event_date",
                          F.least(F.col("estimate"), F.col("events")).cast("double").alias("users"),
                          "events")


TREND_PROMPT = (
    "Below is our website's traffic for the last 3 days compared with the 3 days before, "
    "per metric: label | current | previous | percent change.\n\n"
    "{text}\n\n"
    "In fewer than five sentences, point out any spikes, trends or surprising drops "
    "across pages, countries and traffic sources.")


def trend_prompts(texts: DataFrame) -> DataFrame:
    head, tail = TREND_PROMPT.split("{text}")
    return texts.select("as_of", F.concat(F.lit(head), F.col("text"), F.lit(tail)).alias("prompt"))


def page_engagement(events: DataFrame, as_of: date, windows: dict = WINDOWS) -> DataFrame:
    """Per window and page title: user_engagement rows, distinct engaged
    users, summed engagement time in seconds (first engagement_time_msec
    parameter), scroll rows and scroll rows reaching 90 %."""
    scoped = events.where(F.col("event_name").isin("user_engagement", "scroll"))
    lo, hi = shard_range(as_of, as_of, windows)
    rows = in_dates(scoped, lo, hi).select(
        "event_date", "event_name", "user_pseudo_id",
        page_title(F.col("event_params")).alias("page_title"),
        int_param(F.col("event_params"), "engagement_time_msec").alias("msec"),
        int_param(F.col("event_params"), "percent_scrolled").alias("scrolled"))
    rows = rows.withColumn("period", F.explode(_window_names(F.col("event_date"), as_of, windows)))
    engaged = F.col("event_name") == F.lit("user_engagement")
    scroll = F.col("event_name") == F.lit("scroll")
    return (rows.groupBy("period", "page_title")
            .agg(F.count(F.when(engaged, F.lit(1))).alias("engagements"),
                 F.count_distinct(F.when(engaged, F.col("user_pseudo_id"))).alias("engaged_users"),
                 (F.coalesce(F.sum(F.when(engaged, F.col("msec"))), F.lit(0)) / F.lit(1000.0))
                 .alias("engagement_seconds"),
                 F.count(F.when(scroll, F.lit(1))).alias("scrolls"),
                 F.count(F.when(scroll & (F.col("scrolled") >= 90), F.lit(1))).alias("deep_scrolls")))


def outbound_clicks(events: DataFrame, as_of: date, windows: dict = WINDOWS) -> DataFrame:
    """Per window and linked host (lower-cased host of the first link_url
    parameter of click events): clicks and distinct clicking users."""
    lo, hi = shard_range(as_of, as_of, windows)
    clicks = in_dates(filter_events(events, "click"), lo, hi).select(
        "event_date", "user_pseudo_id",
        url_host(page_title(F.col("event_params"), "link_url")).alias("host"))
    tagged = clicks.withColumn("period", F.explode(_window_names(F.col("event_date"), as_of, windows)))
    return (tagged.groupBy("period", "host")
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_pseudo_id").alias("users")))
