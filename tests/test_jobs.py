"""Jobs with side effects: model calls, streams, versioned tables, outbox."""

import os
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from briefkit import schemas
from briefkit.operators import inference
from briefkit.operators.briefs import read_outbox
from briefkit.plans import briefs as brief_plans
from briefkit.plans import cadence as cadence_plans
from briefkit.plans import news as news_plans
from briefkit.plans import traffic as traffic_plans
from briefkit.sources.tables import read_table
from briefkit.streaming import articles as article_streams
from briefkit.streaming import frequencies as frequency_streams
from briefkit.streaming import traffic as traffic_streams
from briefkit.streaming.common import landed_stream
from tests.support import spark_rows, tables_dir


def random_model(prompts, max_tokens):
    import uuid
    return [f"{uuid.uuid4()}" for _ in prompts]


def failing_model(prompts, max_tokens):
    if len(prompts) > 1:
        raise RuntimeError("batch refused")
    if "boom" in prompts[0]:
        raise ValueError("bad prompt")
    return [f"  ok {len(prompts[0])}  "]


def test_model_replies_are_stored_once(spark, tmp_path):
    prompts = spark.createDataFrame([(i, f"p{i}") for i in range(20)], "id long, prompt string").repartition(4)
    replies = inference.ask_model(prompts, random_model, 10, str(tmp_path / "store"))
    assert spark_rows(replies) == spark_rows(replies)  # a second action reads the stored replies


def test_model_failures_become_errors(spark, tmp_path):
    prompts = spark.createDataFrame([(1, "fine"), (2, "boom"), (3, None)], "id long, prompt string").coalesce(1)
    got = {r["id"]: (r["reply"], r["error"]) for r in
           inference.ask_model(prompts, failing_model, 10, str(tmp_path / "s")).collect()}
    assert got[1] == ("ok 4", None)
    assert got[2][0] is None and "bad prompt" in got[2][1]
    assert got[3] == ("ok 0", None)


def split_table(source: str, name: str, target, pieces: int):
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    step = max(1, -(-table.num_rows // pieces))
    os.makedirs(target, exist_ok=True)
    paths = []
    for i in range(pieces):
        path = os.path.join(str(target), f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def land_in_two_steps(tmp_path, name, pieces=4):
    """Split a table into files; land half of them now, the rest later."""
    staged = tmp_path / "staged"
    files = split_table(tables_dir("sf0.001"), name, staged, pieces)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for path in files[: pieces // 2]:
        shutil.copy(path, inbox)
    return str(inbox), files[pieces // 2:]


def test_stream_traffic_metrics_resumes_without_loss(spark, tmp_path):
    inbox, rest = land_in_two_steps(tmp_path, "web_events")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    traffic_streams.run_traffic_metrics(landed_stream(spark, inbox, schemas.WEB_EVENTS, files_per_batch=1),
                                        out, ckpt)
    for path in rest:
        shutil.copy(path, inbox)
    result = traffic_streams.run_traffic_metrics(landed_stream(spark, inbox, schemas.WEB_EVENTS, files_per_batch=1),
                                                 out, ckpt)
    assert spark_rows(result) == spark_rows(traffic_plans.daily_traffic_metrics(spark, tables_dir("sf0.001")))


def test_stream_traffic_metrics_compacts_partials(spark, tmp_path):
    inbox, rest = land_in_two_steps(tmp_path, "web_events", pieces=6)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    traffic_streams.run_traffic_metrics(landed_stream(spark, inbox, schemas.WEB_EVENTS, files_per_batch=1),
                                        out, ckpt, compact_after=2)
    for path in rest:
        shutil.copy(path, inbox)
    result = traffic_streams.run_traffic_metrics(landed_stream(spark, inbox, schemas.WEB_EVENTS, files_per_batch=1),
                                                 out, ckpt, compact_after=2)
    assert os.path.isdir(os.path.join(out, "compacted"))
    _, pending = traffic_streams.current_partials(spark, out)
    assert pending == []
    assert spark_rows(result) == spark_rows(traffic_plans.daily_traffic_metrics(spark, tables_dir("sf0.001")))


def test_stream_article_dedup_and_scan(spark, tmp_path):
    inbox, rest = land_in_two_steps(tmp_path, "articles")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    article_streams.run_article_dedup(landed_stream(spark, inbox, schemas.ARTICLES, files_per_batch=1), out, ckpt)
    for path in rest:
        shutil.copy(path, inbox)
    result = article_streams.run_article_dedup(landed_stream(spark, inbox, schemas.ARTICLES, files_per_batch=1),
                                               out, ckpt)
    assert spark_rows(result) == spark_rows(news_plans.dedup_articles(spark, tables_dir("sf0.001")))

    scan = article_streams.stream_scan_articles(spark, tables_dir("sf0.001"))
    assert spark_rows(scan) == spark_rows(news_plans.scan_articles(spark, tables_dir("sf0.001")))


def test_stream_frequencies_equal_the_batch_job(spark, tmp_path):
    folder = tables_dir("sf0.001")
    inbox, rest = land_in_two_steps(tmp_path, "messages")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    allowed, subs = read_table(spark, folder, "allowed_senders"), read_table(spark, folder, "subscriptions")
    frequency_streams.run_frequencies(landed_stream(spark, inbox, schemas.MESSAGES, files_per_batch=1),
                                      allowed, subs, out, ckpt)
    for path in rest:
        shutil.copy(path, inbox)
    result = frequency_streams.run_frequencies(landed_stream(spark, inbox, schemas.MESSAGES, files_per_batch=1),
                                               allowed, subs, out, ckpt)
    batch = cadence_plans.apply_reply_commands(spark, folder)
    assert spark_rows(result.select("subscription_id", "frequency")) == \
        spark_rows(batch.select("subscription_id", "frequency"))


def test_apply_reply_commands_consumes_messages(spark, tmp_path):
    folder, state = tables_dir("sf0.001"), str(tmp_path / "state")
    first = cadence_plans.apply_reply_commands_to(spark, folder, state)
    second = cadence_plans.apply_reply_commands_to(spark, folder, state)
    assert second.where(F.col("changed")).count() == 0
    assert spark_rows(first.select("subscription_id", "frequency")) == \
        spark_rows(second.select("subscription_id", "frequency"))


def test_outbox_rerun_replaces_only_its_date(spark, tmp_path):
    folder, outbox = tables_dir("sf0.001"), str(tmp_path / "outbox")
    day1 = brief_plans.write_briefs(spark, folder, date(2024, 6, 30), outbox)
    day0 = brief_plans.write_briefs(spark, folder, date(2024, 6, 29), outbox)
    n1, n0 = day1.count(), day0.count()
    again = brief_plans.write_briefs(spark, folder, date(2024, 6, 30), outbox)
    stored = read_outbox(spark, outbox, date(2024, 6, 1), date(2024, 6, 30))
    assert again.count() == n1
    assert stored.count() == n0 + n1
    assert spark.read.parquet(f"{outbox}/sections").count() == 2


def test_traffic_section_reports_missing_data(spark, tmp_path):
    section = brief_plans.traffic_section(spark, str(tmp_path / "nothing-here"))
    row = section.first()
    assert row["error"].startswith("Traffic data unavailable") and row["narrative"] is None


def test_traffic_section_has_narrative_and_charts(spark):
    row = brief_plans.traffic_section(spark, tables_dir("sf0.001")).first()
    assert row["error"] is None and row["narrative"].startswith("Summary ")
    assert len(row["sources_chart"]) <= 5 and len(row["comparison"]) <= 15


def test_replayed_batches_and_half_written_versions(spark, tmp_path):
    from briefkit.sources import versions
    from briefkit.streaming.common import batch_ids, write_once

    folder = str(tmp_path / "partials")
    first = spark.createDataFrame([(1,)], "x int")
    write_once(first, f"{folder}/batch=0")
    write_once(spark.createDataFrame([(2,)], "x int"), f"{folder}/batch=0")  # a replay of batch 0
    assert [r["x"] for r in spark.read.parquet(f"{folder}/batch=0").collect()] == [1]

    # A crash left batch 1 without _SUCCESS: it is not a finished batch, and the replay rewrites it.
    os.makedirs(f"{folder}/batch=1")
    open(f"{folder}/batch=1/part-crashed.parquet", "wb").close()
    assert batch_ids(spark, folder) == [0]
    write_once(spark.createDataFrame([(3,)], "x int"), f"{folder}/batch=1")
    assert batch_ids(spark, folder) == [0, 1]
    assert [r["x"] for r in spark.read.parquet(f"{folder}/batch=1").collect()] == [3]

    table = str(tmp_path / "table")
    versions.write_version(first, table, 0)
    os.makedirs(f"{table}/v=1")  # unfinished version
    assert versions.latest(spark, table) == 0
