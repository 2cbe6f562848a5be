"""The cadence jobs over the landed messages, against a plain-Python reading
of the same rules (standard ``email`` package, no Spark)."""

import email
import os
import re
from collections import Counter, defaultdict
from datetime import timezone

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from briefkit.functions.mail import mail_body
from briefkit.operators import cadence as operators
from briefkit.plans import cadence
from tests.support import tables_dir

def sender_of(raw):
    value = email.message_from_bytes(raw).get("From")
    if value is None:
        return None
    header = re.sub(r"\r?\n(?=[ \t])", "", str(value))
    for start in range(len(header) - 1, -1, -1):   # the last '<' that has a '>' after it
        if header[start] == "<" and ">" in header[start:]:
            header = header[start + 1: header.index(">", start)]
            break
    return header.strip().lower()


def expected(spark, folder):
    messages = pq.read_table(os.path.join(folder, "messages.parquet")).to_pylist()
    allowed = {a["address"].strip().lower()
               for a in pq.read_table(os.path.join(folder, "allowed_senders.parquet")).to_pylist()}
    commands = {r["message_id"]: r["command"] for r in cadence.reply_commands(spark, folder).collect()}
    rows = []
    for m in messages:
        sender = sender_of(m["raw"])
        rows.append(dict(m, sender=sender, command=commands[m["message_id"]], allowed=sender in allowed))
    return rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    folder = tables_dir(request.param)
    return folder, expected(spark, folder)


#: Messages made up for the test: what stands after the From header, the body read from it, and its command.
WRITTEN = [
    (b"\n\nWeekly\n> daily\n", "Weekly\n> daily\n", "WEEKLY"),
    (b"Content-Type: text/plain; charset=latin-1\n\ndaily \xe9", "daily \u00e9", None),
    (b"Content-Type: text/plain; charset=no-such\n\nDaily\n\xc3\xa9\xff", "Daily\n\u00e9", "DAILY"),
    (b"Content-Transfer-Encoding: base64\n\nZm9ydG5pZ2h0bHk=\n", "fortnightly", "FORTNIGHTLY"),
    (b"Content-Type: text/html\n\n<p>daily</p>", "<p>daily</p>", None),
    (b'Content-Type: multipart/mixed; boundary="b"\n\n--b\nContent-Type: text/plain\n\n> old\n\n--b\nContent-Type: text/html\n\n<i>x</i>\n'
     b'--b\nContent-Type: text/plain\n\nweekly\n--b--\n', "> old\nweekly", "WEEKLY"),
    *[(b"Content-Type: text/plain; charset=" + name + b"\n\ndaily", "daily", "DAILY") for name in (b"hex", b"base64", b"undefined", b"idna")],
]


def test_written_messages(spark):
    rows = [(i, b"From: a@b.example\n" + raw.removeprefix(b"\n")) for i, (raw, _, _) in enumerate(WRITTEN)]
    messages = spark.createDataFrame(rows, "message_id bigint, raw binary")
    bodies = {r["message_id"]: r["body"] for r in messages.select("message_id", mail_body(F.col("raw")).alias("body")).collect()}
    commands = {r["message_id"]: r["command"] for r in operators.reply_commands(messages).collect()}
    for i, (_, body, command) in enumerate(WRITTEN):
        assert (bodies[i], commands[i]) == (body, command), WRITTEN[i]


def test_senders(spark, case):
    folder, rows = case
    senders = {r["message_id"]: r["sender"] for r in cadence.message_senders(spark, folder).collect()}
    assert senders == {r["message_id"]: r["sender"] for r in rows}


def test_latest_commands_and_audit(spark, case):
    folder, rows = case
    best = {}
    for r in rows:
        if not r["seen"] and r["allowed"] and r["command"] and r["subscription_id"] is not None:
            if r["subscription_id"] not in best or r["message_id"] > best[r["subscription_id"]][1]:
                best[r["subscription_id"]] = (r["command"], r["message_id"])
    got = {r["subscription_id"]: (r["command"], r["message_id"])
           for r in cadence.latest_commands(spark, folder).collect()}
    assert got == best
    audit = {r["message_id"] for r in cadence.unauthorised_replies(spark, folder).collect()}
    assert audit == {r["message_id"] for r in rows if r["command"] and not r["allowed"]}


def test_command_activity(spark, case):
    folder, rows = case
    counts = defaultdict(Counter)
    for r in rows:
        if r["command"]:
            key = (r["received_at"].astimezone(timezone.utc).date(), r["command"])
            counts[key]["allowed" if r["allowed"] else "ignored"] += 1
            counts[key]["unseen"] += 0 if r["seen"] else 1
    got = {(r["day"], r["command"]): (r["allowed"], r["ignored"], r["unseen"])
           for r in cadence.command_activity(spark, folder).collect()}
    assert got == {k: (c["allowed"], c["ignored"], c["unseen"]) for k, c in counts.items()}


def test_unread_sequence(spark, case):
    folder, rows = case
    unseen = sorted(r["message_id"] for r in rows if not r["seen"])
    got = {r["message_id"]: r["sequence"] for r in cadence.scan_unread_messages(spark, folder).collect()}
    assert got == {mid: i + 1 for i, mid in enumerate(unseen)}


def effective_of(frequency):
    return "DAILY" if frequency is None else frequency.strip().upper()


def test_applied_frequencies_and_due_recipients(spark, case):
    folder, rows = case
    best = {}
    for r in rows:
        if not r["seen"] and r["allowed"] and r["command"] and r["subscription_id"] is not None:
            if r["subscription_id"] not in best or r["message_id"] > best[r["subscription_id"]][1]:
                best[r["subscription_id"]] = (r["command"], r["message_id"])
    subs = {s["subscription_id"]: s for s in pq.read_table(os.path.join(folder, "subscriptions.parquet")).to_pylist()}
    want = {}
    for sid in set(subs) | set(best):
        stored = subs[sid]["frequency"] if sid in subs else None
        frequency = best[sid][0] if sid in best else stored
        want[sid] = (frequency, effective_of(frequency), sid in best)
    got = {r["subscription_id"]: (r["frequency"], r["effective"], r["changed"])
           for r in cadence.apply_reply_commands(spark, folder).collect()}
    assert got == want
    # 2024-06-30 is a Sunday: only daily subscriptions are due.
    due = {r["subscription_id"]: r["recipients"] for r in cadence.due_recipients(spark, folder).collect()}
    assert due == {sid: (subs[sid]["recipients"] if sid in subs else None)
                   for sid, (_, eff, _) in want.items() if eff == "DAILY"}
