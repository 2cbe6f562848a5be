"""Report cadence from reader replies.

Order of work per message: the unread filter reaches the Parquet scan, the
From header is parsed (headers only), the sender is checked against the
allow-list, and only then is the body decoded and searched for a command.
The allow-list check is an equi-join on the normalised address; it filters
on a header and proves nothing about who sent the mail.
"""

from __future__ import annotations

from datetime import date, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from briefkit.functions.cadence import due_dates, effective_frequency, is_due
from briefkit.functions.columns import MICROS_PER_DAY, lit_date, strip_ws, utc_date
from briefkit.functions.mail import mail_body, mail_from_header, reply_command, sender_address

DUE_CADENCES = ("DAILY", "WEEKLY", "FORTNIGHTLY")
_VALID_ADDRESS = r"(?U)^[^@\s]+@[^@\s.][^@\s]*\.[^@\s]*[^@\s.]$"


def unread(messages: DataFrame) -> DataFrame:
    return messages.where(~F.col("seen"))


def decode_messages(messages: DataFrame) -> DataFrame:
    return messages.select("message_id", mail_from_header(F.col("raw")).alias("from_header"),
                           mail_body(F.col("raw")).alias("body"))


def with_sender(messages: DataFrame) -> DataFrame:
    return (messages.withColumn("from_header", mail_from_header(F.col("raw")))
            .withColumn("sender", sender_address(F.col("from_header"))))


def allowed_addresses(allowed: DataFrame) -> DataFrame:
    """Distinct allow-list addresses, trimmed and lower-cased."""
    return allowed.select(F.lower(strip_ws(F.col("address"))).alias("sender")).distinct()


def only_allowed(messages: DataFrame, allowed: DataFrame) -> DataFrame:
    """Messages (with ``sender``) whose sender is on the allow-list."""
    return with_sender(messages).join(allowed_addresses(allowed), "sender", "left_semi")


def with_permission(messages: DataFrame, allowed: DataFrame) -> DataFrame:
    """Messages with ``sender`` and ``allowed`` (false for no sender)."""
    listed = allowed_addresses(allowed).withColumn("listed", F.lit(True))
    return (with_sender(messages).join(listed, "sender", "left")
            .withColumn("allowed", F.coalesce(F.col("listed"), F.lit(False))).drop("listed"))


#: The command in force per subscription, as jobs keep it between runs.
COMMANDS_IN_FORCE = T.StructType([T.StructField("subscription_id", T.LongType()), T.StructField("command", T.StringType()),
                                  T.StructField("message_id", T.LongType())])


def with_command(messages: DataFrame) -> DataFrame:
    return messages.withColumn("command", reply_command(mail_body(F.col("raw"))))


def filter_allowed_senders(messages: DataFrame, allowed: DataFrame) -> DataFrame:
    return only_allowed(messages, allowed).select("message_id", "sender")


def reply_commands(messages: DataFrame) -> DataFrame:
    return with_command(messages).select("message_id", "command")


def authorised_commands(messages: DataFrame, allowed: DataFrame) -> DataFrame:
    """Messages from allowed senders that carry a command and a subscription."""
    return (with_command(only_allowed(messages, allowed))
            .where(F.col("command").isNotNull() & F.col("subscription_id").isNotNull()))


def latest_commands(messages: DataFrame, allowed: DataFrame) -> DataFrame:
    """``(subscription_id, command, message_id)``: per subscription, the
    command of the highest message_id among unread authorised commands."""
    commands = authorised_commands(unread(messages), allowed)
    return (commands.groupBy("subscription_id")
            .agg(F.max_by("command", "message_id").alias("command"), F.max("message_id").alias("message_id")))


def upsert_frequencies(subscriptions: DataFrame, latest: DataFrame) -> DataFrame:
    """Subscriptions with the latest commands applied: a command replaces the
    stored frequency, other rows are unchanged; a subscription known only
    from a command appears with NULL recipients.  ``changed`` marks rows
    where a command was applied."""
    merged = subscriptions.join(latest.select("subscription_id", "command"), "subscription_id", "full")
    return merged.select(
        "subscription_id", "recipients",
        F.coalesce(F.col("command"), F.col("frequency")).alias("frequency"), "created_at",
        F.col("command").isNotNull().alias("changed"))


def apply_commands(messages: DataFrame, allowed: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Subscriptions after applying unread authorised replies, with the
    effective frequency and whether a command changed them."""
    updated = upsert_frequencies(subscriptions, latest_commands(messages, allowed))
    return updated.withColumn("effective", effective_frequency(F.col("frequency")))


def effective(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.select("subscription_id", effective_frequency(F.col("frequency")).alias("effective"))


def due_calendar(spark, first: date, last: date) -> DataFrame:
    """``(effective, report_date)`` for the three cadences that are ever due;
    at most 3 x (days in the range) rows, fixed by the parameters."""
    cadences = F.array(*[F.lit(c) for c in DUE_CADENCES])
    return (spark.range(1).select(F.explode(cadences).alias("effective"))
            .select("effective", F.explode(due_dates(F.col("effective"), first, last)).alias("report_date")))


def due_subscriptions(subscriptions: DataFrame, first: date, last: date) -> DataFrame:
    """``(subscription_id, report_date, effective)`` for each due date.  The
    subscriptions are joined on their effective frequency to the due
    calendar, which is small by construction and broadcast, so the output
    holds only due pairs and the subscriptions are never shuffled."""
    eff = effective_frequency(F.col("frequency"))
    calendar = F.broadcast(due_calendar(subscriptions.sparkSession, first, last))
    return (subscriptions.select("subscription_id", eff.alias("effective"))
            .join(calendar, "effective").select("subscription_id", "report_date", "effective"))


def due_counts_by_date(subscriptions: DataFrame, first: date, last: date) -> DataFrame:
    """Reports and recipient entries due per date and effective frequency.
    Subscriptions are counted per frequency before the calendar is applied,
    so the calendar multiplies a handful of rows, not the subscriptions."""
    size = F.when(F.col("recipients").isNull(), F.lit(0)).otherwise(F.size("recipients"))
    per_frequency = (subscriptions.groupBy(effective_frequency(F.col("frequency")).alias("effective"))
                     .agg(F.count(F.lit(1)).alias("subscriptions"), F.sum(size).cast("long").alias("recipients")))
    return per_frequency.select(F.explode(due_dates(F.col("effective"), first, last)).alias("report_date"),
                                "effective", "subscriptions", "recipients")


def recipient_addresses(subscriptions: DataFrame) -> DataFrame:
    """One row per subscription and distinct cleaned address, flagged valid
    when it has one '@', no whitespace, a local part and a dotted domain
    that neither starts nor ends with '.'."""
    entries = subscriptions.select("subscription_id", F.explode("recipients").alias("entry"))
    cleaned = (entries.where(F.col("entry").isNotNull())
               .select("subscription_id", F.lower(strip_ws(F.col("entry"))).alias("address")).distinct())
    return cleaned.withColumn("valid", F.col("address").rlike(_VALID_ADDRESS))


def unauthorised_replies(messages: DataFrame, allowed: DataFrame) -> DataFrame:
    """Messages with a valid command whose sender is not allowed (or absent)."""
    flagged = with_command(with_permission(messages, allowed))
    return (flagged.where(F.col("command").isNotNull() & ~F.col("allowed"))
            .select("message_id", "subscription_id", "sender", "command", "received_at"))


def command_activity(messages: DataFrame, allowed: DataFrame) -> DataFrame:
    flagged = with_command(with_permission(messages, allowed)).where(F.col("command").isNotNull())
    return (flagged.groupBy(utc_date(F.col("received_at")).alias("day"), "command")
            .agg(F.count(F.when(F.col("allowed"), F.lit(1))).alias("allowed"),
                 F.count(F.when(~F.col("allowed"), F.lit(1))).alias("ignored"),
                 F.count(F.when(~F.col("seen"), F.lit(1))).alias("unseen")))


def run_date(received_at, first: date, run_at: time):
    """Date of the first daily run (at ``run_at`` UTC) after ``received_at``;
    messages older than the first run go to the first run."""
    at_us = (run_at.hour * 3600 + run_at.minute * 60 + run_at.second) * 1_000_000
    day = F.floor((F.unix_micros(received_at) - F.lit(at_us)) / F.lit(MICROS_PER_DAY)).cast("int") + F.lit(1)
    return F.greatest(F.date_from_unix_date(day), lit_date(first))


def frequency_history(messages: DataFrame, allowed: DataFrame, subscriptions: DataFrame,
                      first: date, last: date, run_at: time = time(8)) -> DataFrame:
    """Replay of the daily runs first..last: per subscription and date, the
    frequency in force after that day's run and whether a report was due.
    Within a run the highest message_id wins; a later run's command replaces
    an earlier one.

    Each subscription's runs with a command (at most one per calendar day)
    are gathered into one sorted array and joined to the subscription; the
    calendar rows are then generated from that row.  Only subscriptions and
    their commands are shuffled, never the subscription-by-day rows."""
    commands = authorised_commands(messages, allowed).withColumn(
        "report_date", run_date(F.col("received_at"), first, run_at))
    per_run = (commands.where(F.col("report_date") <= lit_date(last))
               .groupBy("subscription_id", "report_date")
               .agg(F.max_by("command", "message_id").alias("command")))
    runs = (per_run.groupBy("subscription_id")
            .agg(F.array_sort(F.collect_list(F.struct("report_date", "command"))).alias("runs")))
    days = (subscriptions.select("subscription_id", "frequency").join(runs, "subscription_id", "left")
            .select("subscription_id", "frequency", "runs",
                    F.explode(F.sequence(lit_date(first), lit_date(last))).alias("report_date")))
    applied = F.filter(F.col("runs"), lambda r: r["report_date"] <= F.col("report_date"))
    latest = F.try_element_at(applied, F.lit(-1))["command"]
    history = days.withColumn("frequency", F.coalesce(latest, F.col("frequency")))
    eff = effective_frequency(F.col("frequency"))
    return history.select("subscription_id", "report_date", "frequency", eff.alias("effective"),
                          is_due(eff, F.col("report_date")).alias("due"))


def reply_to_brief(messages: DataFrame, history: DataFrame, sent_at: time = time(8)) -> DataFrame:
    """Per message, the brief it answers: the last one sent to its subscription at
    or before ``received_at``, and the hours between the two.

    ``history`` is that of ``frequency_history``; a brief goes out at ``sent_at`` UTC
    of each due date.  The due dates of a subscription, at most one per calendar day,
    become one array.  So a subscription with many replies is an ordinary skewed
    join, which Spark splits, and not one long sorted group.
    """
    at_us = (sent_at.hour * 3600 + sent_at.minute * 60 + sent_at.second) * 1_000_000
    sent = history.where("due").groupBy("subscription_id").agg(F.collect_set("report_date").alias("sent"))
    received = F.unix_micros("received_at")
    last_sending = F.date_from_unix_date(F.floor((received - F.lit(at_us)) / F.lit(MICROS_PER_DAY)).cast("int"))
    answered = (messages.select("message_id", "subscription_id", "received_at").join(sent, "subscription_id", "left")
                .withColumn("report_date", F.array_max(F.filter("sent", lambda day: day <= last_sending))))
    since = received - F.unix_date("report_date").cast("bigint") * F.lit(MICROS_PER_DAY) - F.lit(at_us)
    return answered.select("message_id", "subscription_id", "report_date", (since / F.lit(3_600_000_000)).alias("hours"))


def due_recipients(messages: DataFrame, allowed: DataFrame, subscriptions: DataFrame,
                   report_date: date) -> DataFrame:
    current = apply_commands(messages, allowed, subscriptions)
    return (current.where(is_due(F.col("effective"), lit_date(report_date)))
            .select("subscription_id", lit_date(report_date).alias("report_date"), "effective", "recipients"))
