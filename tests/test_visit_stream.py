"""Visits from a stream against visits from the whole table."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from briefkit import schemas
from briefkit.streaming import visits
from briefkit.streaming.common import landed_stream
from tests.support import tables_dir

START = datetime(2024, 5, 1, 23, 0, tzinfo=timezone.utc)
SCHEMA = "event_name string, user_pseudo_id string, event_timestamp timestamp"


def expected(rows, idle=timedelta(minutes=30)):
    times = defaultdict(list)
    for name, user, at in rows:
        if user is not None:
            times[user].append((at, name == "page_view"))
    found = []
    for user, events in times.items():
        for at, viewed in sorted(events):
            if not found or found[-1][0] != user or at - found[-1][2] >= idle:
                found.append([user, at, at, 0, 0])
            found[-1][2] = at
            found[-1][3] += 1
            found[-1][4] += viewed
    return sorted(map(tuple, found))


def seen(df):
    return sorted((row[0], row[1].astimezone(timezone.utc), row[2].astimezone(timezone.utc), *row[3:]) for row in df.collect())


def test_any_order_and_restarts(spark, tmp_path):
    draw = random.Random(1)
    rows = [(draw.choice(["page_view", "scroll"]), draw.choice(["a", "b", "c", None]), START + timedelta(minutes=draw.randint(0, 9000) / 2)) for _ in range(900)]
    rows += [("scroll", "robot", START + timedelta(minutes=10 * n)) for n in range(600)]  # one visit of four days
    rows += [("scroll", "edge", START), ("scroll", "edge", START + timedelta(minutes=30)), ("page_view", "edge", START + timedelta(minutes=59, seconds=59))]
    draw.shuffle(rows)
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    schema = spark.createDataFrame([], SCHEMA).schema
    for upto in (500, 1000, len(rows)):
        before = {500: 0, 1000: 500}.get(upto, 1000)
        for at in range(before, upto, 250):
            spark.createDataFrame(rows[at:min(at + 250, upto)], SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        found = visits.run_web_sessions(landed_stream(spark, folder, schema, files_per_batch=1), out, str(tmp_path / "progress"))
        assert seen(found) == expected(rows[:upto])
    # What was published, with later corrections, is what is over in the end.
    current = {}
    for row in sorted(spark.read.parquet(f"{out}/published").collect(), key=lambda row: (row.batch, not row.withdrawn)):
        if row.withdrawn:
            current.pop((row.user_pseudo_id, row.started_at), None)
        else:
            current[row.user_pseudo_id, row.started_at] = (row.ended_at, row.events)
    last = max(at for _, user, at in rows if user)
    over = {(user, begin): (end, events) for user, begin, end, events, _ in expected(rows) if end + timedelta(minutes=30) <= last}
    current = {(user, at.astimezone(timezone.utc)): (end.astimezone(timezone.utc), events) for (user, at), (end, events) in current.items()}
    assert over.items() <= current.items()
    assert spark.read.parquet(f"{out}/late").agg({"late_events": "sum"}).first()[0] > 0


def test_days_apart_are_left_alone(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    for day in (0, 5, 10, 5):
        rows = [("scroll", user, START + timedelta(days=day, minutes=len(user))) for user in ("a", "bb")]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        visits.run_web_sessions(landed_stream(spark, folder, spark.createDataFrame([], SCHEMA).schema), out, str(tmp_path / "progress"))
    assert {row.day.day: row.batch for row in visits._days(spark, out)} == {1: 1, 6: 3, 11: 3}


def test_landed_events(spark):
    rows = [tuple(row) for row in spark.read.schema(schemas.TABLES["web_events"]).parquet(f"{tables_dir('sf0.001')}/web_events.parquet")
            .select("event_name", "user_pseudo_id", "event_timestamp").collect()]
    found = seen(visits.stream_web_sessions(spark, tables_dir("sf0.001")))
    assert found == expected([(name, user, at.astimezone(timezone.utc)) for name, user, at in rows])
