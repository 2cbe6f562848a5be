"""Jobs over tables of several files, later files and later subscribers, and dates without rows."""

import os
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from briefkit.operators import inference
from briefkit.operators.ordering import with_position
from briefkit.plans import briefs, cadence, news, traffic
from briefkit.sources.events import load_event_shards
from briefkit.streaming import articles as article_streams
from briefkit.streaming import frequencies as frequency_streams
from briefkit.streaming import traffic as traffic_streams
from tests.support import spark_rows, tables_dir


@pytest.fixture
def tables(tmp_path):
    """A copy of the smallest tables; the large ones are folders of two files."""
    source, target = tables_dir("sf0.001"), tmp_path / "tables"
    target.mkdir()
    for name in os.listdir(source):
        shutil.copyfile(os.path.join(source, name), target / name)
    for name in ("web_events", "articles", "news_responses", "messages", "subscriptions"):
        whole = pq.read_table(target / f"{name}.parquet")
        (target / f"{name}.parquet").rename(tmp_path / f"{name}.whole")
        (target / f"{name}.parquet").mkdir()
        half = whole.num_rows // 2
        pq.write_table(whole.slice(0, half), target / f"{name}.parquet" / "a.parquet")
        pq.write_table(whole.slice(half), target / f"{name}.parquet" / "b.parquet")
    return target


@pytest.mark.parametrize("stream, batch, table", [
    (traffic_streams.stream_traffic_metrics, traffic.daily_traffic_metrics, "web_events"),
    (article_streams.stream_scan_articles, news.scan_articles, "news_responses"),
    (article_streams.stream_article_dedup, news.dedup_articles, "articles"),
    (frequency_streams.stream_frequencies,
     lambda spark, folder: cadence.apply_reply_commands(spark, folder).select("subscription_id", "frequency"), "messages")])
def test_streams_read_all_files_and_later_ones(spark, tables, tmp_path, stream, batch, table):
    later = tmp_path / "later.parquet"
    (tables / f"{table}.parquet" / "b.parquet").rename(later)
    assert spark_rows(stream(spark, str(tables))) == spark_rows(batch(spark, str(tables)))
    shutil.copyfile(later, tables / f"{table}.parquet" / "c.parquet")
    assert spark_rows(stream(spark, str(tables))) == spark_rows(batch(spark, str(tables)))


def test_subscribers_added_between_runs(spark, tables, tmp_path):
    added = tmp_path / "added.parquet"
    (tables / "subscriptions.parquet" / "b.parquet").rename(added)
    state = str(tmp_path / "state")
    cadence.apply_reply_commands_to(spark, str(tables), state)
    frequency_streams.stream_frequencies(spark, str(tables))
    shutil.copyfile(added, tables / "subscriptions.parquet" / "b.parquet")
    spark.catalog.clearCache()
    expected = spark_rows(cadence.apply_reply_commands(spark, str(tables)).select("subscription_id", "frequency"))
    again = cadence.apply_reply_commands_to(spark, str(tables), state)
    assert again.where("changed").count() == 0
    assert spark_rows(again.select("subscription_id", "frequency")) == expected
    assert spark_rows(frequency_streams.stream_frequencies(spark, str(tables))) == expected


def test_positions_do_not_depend_on_partition_sizes(spark):
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        rows = spark.range(60_000).select((F.col("id") * 7919 % 60_000).alias("key"), F.repeat(F.lit("x"), 300).alias("text"))
        found = with_position(rows, [F.col("key").asc()]).select("key", "position")
        assert found.where("position = key + 1").count() == found.count() == 60_000
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)


def test_withdrawn_dates_are_replaced(spark, tmp_path):
    events = traffic.scan_events(spark, tables_dir("sf0.001")).persist()
    days = [row[0] for row in events.select("event_date").distinct().orderBy("event_date").limit(3).collect()]
    target = str(tmp_path / "events")
    load_event_shards(events, target, days)
    left = events.where(F.col("event_date") != F.lit(days[1]))
    assert load_event_shards(left, target, days[:2]).count() == events.where(F.col("event_date") == F.lit(days[0])).count()
    assert spark.read.parquet(target).where(F.col("event_date") == F.lit(days[2])).count() > 0
    assert load_event_shards(left, target).count() == left.count()


def never_asked(prompts, max_tokens):
    raise AssertionError("no model call when nobody is due")


def test_a_date_on_which_nobody_is_due_any_more(spark, tables, tmp_path):
    outbox = str(tmp_path / "outbox")
    assert briefs.write_briefs(spark, str(tables), date(2024, 6, 29), outbox).count() > 0
    assert briefs.write_briefs(spark, str(tables), date(2024, 6, 30), outbox).count() > 0
    for part in ("a", "b"):
        path = tables / "subscriptions.parquet" / f"{part}.parquet"
        pq.write_table(pq.read_table(path).slice(0, 0), path)
    for name in os.listdir(tables / "messages.parquet"):
        path = tables / "messages.parquet" / name
        pq.write_table(pq.read_table(path).slice(0, 0), path)
    spark.catalog.clearCache()
    rerun = briefs.daily_brief_run(spark, str(tables), date(2024, 6, 30), str(tmp_path / "state"), outbox, never_asked, never_asked)
    assert rerun.count() == 0
    assert briefs.br.read_outbox(spark, outbox, date(2024, 6, 29), date(2024, 6, 29)).count() > 0
    fresh = briefs.daily_brief_run(spark, str(tables), date(2024, 6, 30), str(tmp_path / "new"), None, never_asked, never_asked)
    assert fresh.count() == 0


def test_replies_are_reused_by_later_runs(spark, tmp_path):
    calls = str(tmp_path / "calls")
    os.mkdir(calls)

    def counted(prompts, max_tokens):
        for prompt in prompts:
            with open(f"{calls}/{prompt}", "a") as out:
                out.write("x")
        return [None if prompt == "p3" else prompt.upper() for prompt in prompts]

    for last in (10, 15):
        prompts = spark.createDataFrame([(i, f"p{i}") for i in range(last)], "id long, prompt string").repartition(3)
        replies = {r["id"]: r["reply"] for r in inference.ask_model(prompts, counted, 10, str(tmp_path / "store")).collect()}
        assert replies == {i: None if i == 3 else f"P{i}" for i in range(last)}
    sizes = {name: os.path.getsize(f"{calls}/{name}") for name in os.listdir(calls)}
    assert sizes == {f"p{i}": 2 if i == 3 else 1 for i in range(15)}
