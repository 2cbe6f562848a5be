"""Reply mail, commands and due dates on hand-built messages.

The addresses and mail bodies below are made up for the tests.
"""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from briefkit import schemas
from briefkit.functions.cadence import effective_frequency, is_due
from briefkit.functions.mail import reply_command, sender_address
from briefkit.operators import cadence as cd


def mail(from_header, body_headers, body: bytes) -> bytes:
    head = (f"From: {from_header}\r\n" if from_header else "") + "To: brief@example.org\r\n" + body_headers
    return head.encode("ascii") + b"\r\n" + body


@pytest.mark.parametrize("body,command", [
    ("Weekly", "WEEKLY"), ("\r\n  DAILY \r\nthanks", "DAILY"), ("> old\n\nfortnightly", "FORTNIGHTLY"),
    ("\tdaily ", "DAILY"), ("hi\nweekly", None), ("weekly please", None), ("Weekly.", None),
    ("> weekly", None), ("", None), (" \x1cweekly\x1f", "WEEKLY"), ("  > quoted\nDaily", "DAILY")])
def test_reply_command(spark, body, command):
    got = spark.createDataFrame([(body,)], "body string").select(reply_command(F.col("body"))).first()[0]
    assert got == command


@pytest.mark.parametrize("header,sender", [
    ("Owner <OWNER@Example.org>", "owner@example.org"), ("plain@Example.org ", "plain@example.org"),
    ('"a@x.example" <b@y.example>', "b@y.example"), ("x <a@b.example> <c@d.example>", "c@d.example"),
    (None, None)])
def test_sender_address(spark, header, sender):
    got = spark.createDataFrame([(header,)], "h string").select(sender_address(F.col("h"))).first()[0]
    assert got == sender


PLAIN = "Content-Type: text/plain; charset=utf-8\r\n"


def multipart(parts):
    body = b""
    for ctype, payload in parts:
        body += b"--b1\r\nContent-Type: " + ctype.encode() + b"\r\n\r\n" + payload + b"\r\n"
    return "MIME-Version: 1.0\r\nContent-Type: multipart/alternative; boundary=\"b1\"\r\n", body + b"--b1--\r\n"


@pytest.mark.parametrize("headers,body,expected", [
    (*multipart([("text/plain; charset=utf-8", b"Weekly"), ("text/html", b"<p>Weekly</p>")]), "Weekly"),
    (*multipart([("text/plain", b"Week"), ("text/plain", b"ly")]), "Weekly"),
    (*multipart([("text/html", b"<p>Daily</p>")]), ""),
    ("Content-Type: text/html; charset=utf-8\r\n", b"<p>Daily</p>", "<p>Daily</p>"),
    ("Content-Type: text/plain; charset=utf-8\r\nContent-Transfer-Encoding: base64\r\n", b"RGFpbHk=", "Daily"),
    ("Content-Type: text/plain\r\n", b"a\xffb", "ab"),
    ("Content-Type: text/plain; charset=x-unknown-8\r\n", b"Daily", "Daily"),
    ("Content-Type: text/plain; charset=iso-8859-1\r\n", b"caf\xe9", "café"),
])
def test_decode_messages(spark, headers, body, expected):
    raw = mail("Owner <owner@example.org>", headers, body)
    df = spark.createDataFrame([(1, 1, datetime(2024, 1, 1), False, raw)], schemas.MESSAGES)
    row = cd.decode_messages(df).first()
    assert row["body"] == expected and row["from_header"] == "Owner <owner@example.org>"


def test_folded_and_missing_from_header(spark):
    folded = b"From: Owner\r\n <owner@example.org>\r\n" + PLAIN.encode() + b"\r\nDaily"
    missing = PLAIN.encode() + b"\r\nDaily"
    df = spark.createDataFrame([(1, 1, datetime(2024, 1, 1), False, folded),
                                (2, 1, datetime(2024, 1, 1), False, missing)], schemas.MESSAGES)
    got = {r["message_id"]: r["from_header"] for r in cd.decode_messages(df).collect()}
    assert got == {1: "Owner <owner@example.org>", 2: None}


def messages_frame(spark, rows):
    out = []
    for message_id, sub, sender, seen, body in rows:
        out.append((message_id, sub, datetime(2024, 1, 1, tzinfo=timezone.utc), seen, mail(sender, PLAIN, body)))
    return spark.createDataFrame(out, schemas.MESSAGES)


def test_latest_command_sequence(spark):
    allowed = spark.createDataFrame([("Owner@Example.org ", datetime(2023, 1, 1))], schemas.ALLOWED_SENDERS)
    msgs = messages_frame(spark, [
        (1, 7, "Owner <owner@example.org>", False, b"Weekly"),
        (2, 7, "owner@example.org", False, b"Daily"),
        (3, 7, "owner@example.org", False, b"thanks"),
        (4, 7, "owner@example.org", True, b"Fortnightly"),        # already read
        (5, 7, "owner@example.org.evil.example", False, b"Fortnightly"),  # look-alike
        (6, 8, "intruder@example.net", False, b"weekly"),
    ])
    latest = [tuple(r) for r in cd.latest_commands(msgs, allowed).collect()]
    assert latest == [(7, "DAILY", 2)]
    audit = {r["message_id"] for r in cd.unauthorised_replies(msgs, allowed).collect()}
    assert audit == {5, 6}


@pytest.mark.parametrize("stored,day,due", [
    (None, "2024-05-07", True), ("daily\n", "2024-05-07", True), (" Weekly ", "2024-05-13", True),
    ("WEEKLY", "2024-05-14", False), ("FORTNIGHTLY", "2024-05-06", True), ("FORTNIGHTLY", "2024-05-07", False),
    ("FORTNIGHTLY", "2024-05-13", False), ("FORTNIGHTLY", "2024-01-29", True),
    ("FORTNIGHTLY", "2024-01-22", False), ("monthly", "2024-05-06", False), ("", "2024-05-06", False)])
def test_due_dates(spark, stored, day, due):
    df = spark.createDataFrame([(stored, date.fromisoformat(day))], "f string, d date")
    got = df.select(is_due(effective_frequency(F.col("f")), F.col("d"))).first()[0]
    assert got is due


def test_due_subscriptions_match_the_calendar_rule(spark):
    subs = spark.createDataFrame([(1, ["a@example.org"], "FORTNIGHTLY", datetime(2024, 1, 1))],
                                 schemas.SUBSCRIPTIONS)
    dates = [r["report_date"] for r in cd.due_subscriptions(subs, date(2024, 4, 1), date(2024, 6, 30))
             .orderBy("report_date").collect()]
    assert all(d.weekday() == 0 for d in dates)
    assert all((b - a).days == 14 for a, b in zip(dates, dates[1:]))
    assert date(2024, 5, 6) in dates and date(2024, 5, 13) not in dates


def test_recipient_addresses(spark):
    subs = spark.createDataFrame([(1, [" A@Example.org", "a@example.org", None, "bad@", "x@y", "c@.d", "e@f.g"],
                                   "daily", datetime(2024, 1, 1))], schemas.SUBSCRIPTIONS)
    got = {r["address"]: r["valid"] for r in cd.recipient_addresses(subs).collect()}
    assert got == {"a@example.org": True, "bad@": False, "x@y": False, "c@.d": False, "e@f.g": True}


def test_frequency_history_matches_a_daily_replay(spark):
    """Made-up replies around the 08:00 run, replayed day by day in Python."""
    allowed = spark.createDataFrame([("owner@example.org", datetime(2023, 1, 1))], schemas.ALLOWED_SENDERS)
    first, last = date(2024, 5, 1), date(2024, 5, 20)
    plan = [  # message_id, subscription, received_at, sender, body
        (1, 1, datetime(2024, 4, 20, 9, 0), "owner@example.org", b"weekly"),        # before the first run
        (2, 1, datetime(2024, 5, 3, 7, 59, 59), "owner@example.org", b"daily"),     # run of May 3
        (3, 1, datetime(2024, 5, 3, 8, 0, 0), "owner@example.org", b"fortnightly"),  # run of May 4
        (5, 1, datetime(2024, 5, 3, 9, 0, 0), "owner@example.org", b"daily"),        # same run, higher id
        (4, 2, datetime(2024, 5, 10, 1, 0), "owner@example.org", b"Weekly"),
        (6, 2, datetime(2024, 5, 10, 2, 0), "x@example.net", b"daily"),             # not allowed
        (7, 2, datetime(2024, 5, 25, 1, 0), "owner@example.org", b"daily"),          # after the last run
    ]
    rows = [(mid, sub, ts.replace(tzinfo=timezone.utc), True, mail(sender, PLAIN, body))
            for mid, sub, ts, sender, body in plan]
    msgs = spark.createDataFrame(rows, schemas.MESSAGES)
    subs = spark.createDataFrame([(1, ["a@example.org"], None, datetime(2024, 1, 1)),
                                  (2, None, " monthly ", datetime(2024, 1, 1)),
                                  (3, None, "weekly", datetime(2024, 1, 1))], schemas.SUBSCRIPTIONS)
    got = {(r["subscription_id"], r["report_date"]): (r["frequency"], r["due"])
           for r in cd.frequency_history(msgs, allowed, subs, first, last).collect()}

    def due(freq, day):
        eff = (freq or "DAILY").strip().upper()
        monday = day.weekday() == 0
        return {"DAILY": True, "WEEKLY": monday,
                "FORTNIGHTLY": monday and ((day - date(2024, 5, 6)).days // 7) % 2 == 0}.get(eff, False)

    expected = {}
    state = {1: None, 2: " monthly ", 3: "weekly"}
    previous_run = None
    day = first
    while day <= last:
        run = datetime.combine(day, datetime.min.time()).replace(hour=8)
        applied = [m for m in plan if m[3] == "owner@example.org" and m[2] < run
                   and (previous_run is None or m[2] >= previous_run)]
        for sub in {m[1] for m in applied}:
            state[sub] = max((m for m in applied if m[1] == sub), key=lambda m: m[0])[4].decode().strip().upper()
        for sub, freq in state.items():
            expected[(sub, day)] = (freq, due(freq, day))
        previous_run = run
        day = date.fromordinal(day.toordinal() + 1)
    assert got == expected
