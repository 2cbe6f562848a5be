"""Which brief a reader reply answers."""

from datetime import date, datetime, timezone

from briefkit.operators.cadence import reply_to_brief
from briefkit.plans import cadence
from briefkit.sources.tables import read_table
from tests.support import tables_dir


def at(day, hour, minute=0):
    return datetime(2024, 5, day, hour, minute, tzinfo=timezone.utc)


def test_last_brief_before_the_reply(spark):
    history = spark.createDataFrame([(1, date(2024, 5, 6), True), (1, date(2024, 5, 7), False), (1, date(2024, 5, 13), True), (2, date(2024, 5, 6), False)],
                                    "subscription_id bigint, report_date date, due boolean")
    messages = spark.createDataFrame(
        [(9, 1, at(6, 8)), (8, 1, at(6, 7, 59)), (7, 1, at(13, 7, 30)), (6, 1, at(14, 9, 30)), (5, 2, at(9, 9)), (4, None, at(9, 9)), (3, 77, at(9, 9)), (2, 1, at(6, 8))],
        "message_id bigint, subscription_id bigint, received_at timestamp")
    found = {row.message_id: (row.report_date, row.hours) for row in reply_to_brief(messages, history).collect()}
    assert found == {9: (date(2024, 5, 6), 0.0), 2: (date(2024, 5, 6), 0.0), 8: (None, None), 7: (date(2024, 5, 6), 167.5),
                     6: (date(2024, 5, 13), 25.5), 5: (None, None), 4: (None, None), 3: (None, None)}
    assert reply_to_brief(messages, history.limit(0)).where("report_date is null").count() == 8


def test_landed_replies(spark):
    folder = tables_dir("sf0.001")
    sent = {}
    for row in cadence.frequency_history(spark, folder).where("due").collect():
        sent.setdefault(row.subscription_id, []).append(datetime(row.report_date.year, row.report_date.month, row.report_date.day, 8, tzinfo=timezone.utc))
    want = {}
    for row in read_table(spark, folder, "messages").select("message_id", "subscription_id", "received_at").collect():
        received = row.received_at.astimezone(timezone.utc)
        last = max((one for one in sent.get(row.subscription_id, []) if one <= received), default=None)
        want[row.message_id] = (last and last.date(), last and (received - last).total_seconds() / 3600)
    got = {row.message_id: (row.report_date, row.hours) for row in cadence.reply_to_brief(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[one][0] == want[one][0] and (got[one][1] is None or abs(got[one][1] - want[one][1]) < 1e-9) for one in want)
