"""Cadence jobs over ``messages``, ``allowed_senders`` and ``subscriptions``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from briefkit import config, schemas
from briefkit.functions.cadence import effective_frequency
from briefkit.operators import cadence as cd
from briefkit.operators.ordering import with_position
from briefkit.sources import versions
from briefkit.sources.tables import read_table

CALENDAR_FIRST = date(2024, 4, 1)
CALENDAR_LAST = date(2024, 6, 30)
REPORT_DATE = date(2024, 6, 30)

UPDATED_SUBSCRIPTIONS = T.StructType(schemas.SUBSCRIPTIONS.fields + [T.StructField("changed", T.BooleanType())])
CONSUMED = T.StructType([T.StructField("message_id", T.LongType())])


def _t(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


def scan_unread_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Unread messages in mailbox order (message_id), numbered from 1."""
    unseen = cd.unread(_t(spark, tables, "messages"))
    numbered = with_position(unseen, [F.col("message_id").asc()], "sequence")
    return numbered.select("sequence", "message_id", "subscription_id", "received_at", "raw")


def decode_messages(spark: SparkSession, tables: str) -> DataFrame:
    return cd.decode_messages(_t(spark, tables, "messages"))


def message_senders(spark: SparkSession, tables: str) -> DataFrame:
    return cd.with_sender(_t(spark, tables, "messages")).select("message_id", "sender")


def filter_allowed_senders(spark: SparkSession, tables: str) -> DataFrame:
    return cd.filter_allowed_senders(_t(spark, tables, "messages"), _t(spark, tables, "allowed_senders"))


def reply_commands(spark: SparkSession, tables: str) -> DataFrame:
    return cd.reply_commands(_t(spark, tables, "messages"))


def latest_commands(spark: SparkSession, tables: str) -> DataFrame:
    return cd.latest_commands(_t(spark, tables, "messages"), _t(spark, tables, "allowed_senders"))


def effective_frequency_of(spark: SparkSession, tables: str) -> DataFrame:
    return cd.effective(_t(spark, tables, "subscriptions"))


def due_subscriptions(spark: SparkSession, tables: str, first: date = CALENDAR_FIRST,
                      last: date = CALENDAR_LAST) -> DataFrame:
    return cd.due_subscriptions(_t(spark, tables, "subscriptions"), first, last)


def due_counts_by_date(spark: SparkSession, tables: str, first: date = CALENDAR_FIRST,
                       last: date = CALENDAR_LAST) -> DataFrame:
    return cd.due_counts_by_date(_t(spark, tables, "subscriptions"), first, last)


def recipient_addresses(spark: SparkSession, tables: str) -> DataFrame:
    return cd.recipient_addresses(_t(spark, tables, "subscriptions"))


def unauthorised_replies(spark: SparkSession, tables: str) -> DataFrame:
    return cd.unauthorised_replies(_t(spark, tables, "messages"), _t(spark, tables, "allowed_senders"))


def command_activity(spark: SparkSession, tables: str) -> DataFrame:
    return cd.command_activity(_t(spark, tables, "messages"), _t(spark, tables, "allowed_senders"))


def frequency_history(spark: SparkSession, tables: str, first: date = CALENDAR_FIRST,
                      last: date = CALENDAR_LAST) -> DataFrame:
    return cd.frequency_history(_t(spark, tables, "messages"), _t(spark, tables, "allowed_senders"),
                                _t(spark, tables, "subscriptions"), first, last)


def reply_to_brief(spark: SparkSession, tables: str, first: date = CALENDAR_FIRST,
                   last: date = CALENDAR_LAST) -> DataFrame:
    """The brief that each reader reply answers."""
    return cd.reply_to_brief(_t(spark, tables, "messages"), frequency_history(spark, tables, first, last))


def due_recipients(spark: SparkSession, tables: str, report_date: date = REPORT_DATE) -> DataFrame:
    return cd.due_recipients(_t(spark, tables, "messages"), _t(spark, tables, "allowed_senders"),
                             _t(spark, tables, "subscriptions"), report_date)


# -- jobs that change state -----------------------------------------------------

def apply_reply_commands_to(spark: SparkSession, tables: str, state: str) -> DataFrame:
    """The cadence job with its state in ``state``:

    * ``state/commands/v=<n>``: the command in force per subscription after
      each run; the newest version is applied to the subscriptions as they
      are now, so subscribers added between two runs take part;
    * ``state/consumed/v=<n>``: ids of the unread messages each run read, so
      no later run applies them again (marking them as seen);
    * ``state/subscriptions/v=<n>``: the updated subscriptions.

    Returns the new version with ``effective`` added; ``changed`` marks the
    subscriptions that got a command in this run.
    """
    commands_dir, consumed_dir, subs_dir = f"{state}/commands", f"{state}/consumed", f"{state}/subscriptions"
    messages = _t(spark, tables, "messages")
    last = versions.latest(spark, subs_dir)
    number = 0 if last is None else last + 1
    # A run that stopped before its last write did not count: this one reads its messages again.
    done = [v for v in versions.versions(spark, consumed_dir) if v < number]
    if done:
        seen = spark.read.schema(CONSUMED).parquet(*[versions.version_path(consumed_dir, v) for v in done])
        messages = messages.join(seen, "message_id", "left_anti")
    held_number = versions.latest(spark, commands_dir, before=number)
    held = (spark.createDataFrame([], cd.COMMANDS_IN_FORCE) if held_number is None
            else spark.read.schema(cd.COMMANDS_IN_FORCE).parquet(versions.version_path(commands_dir, held_number)))
    new = cd.latest_commands(messages, _t(spark, tables, "allowed_senders")).withColumn("fresh", F.lit(True))
    in_force = (held.withColumn("fresh", F.lit(False)).unionByName(new).groupBy("subscription_id")
                .agg(F.max(F.struct("message_id", "command", "fresh")).alias("last")).select("subscription_id", "last.*"))
    path = versions.write_version(in_force, commands_dir, number)
    in_force = spark.read.schema(in_force.schema).parquet(path)
    updated = (cd.upsert_frequencies(_t(spark, tables, "subscriptions"), in_force).drop("changed")
               .join(in_force.select("subscription_id", F.col("fresh").alias("changed")), "subscription_id", "left")
               .withColumn("changed", F.coalesce("changed", F.lit(False))))
    versions.write_version(cd.unread(messages).select("message_id"), consumed_dir, number)
    versions.write_version(updated, subs_dir, number)
    result = spark.read.schema(UPDATED_SUBSCRIPTIONS).parquet(versions.version_path(subs_dir, number))
    return result.withColumn("effective", effective_frequency(F.col("frequency")))


def apply_reply_commands(spark: SparkSession, tables: str) -> DataFrame:
    """One run of the cadence job over the landed tables, in a new state folder."""
    applied = apply_reply_commands_to(spark, tables, config.run_dir(spark, "apply_reply_commands"))
    return applied.select("subscription_id", "frequency", "effective", "changed")


def upsert_frequencies(spark: SparkSession, tables: str, state: str | None = None) -> DataFrame:
    """Subscriptions with the latest unread authorised commands applied,
    written as the next version in ``state`` (a new run folder unless one
    is given); a rerun with the same messages writes an identical version."""
    state = state or config.run_dir(spark, "upsert_frequencies")
    messages, allowed = _t(spark, tables, "messages"), _t(spark, tables, "allowed_senders")
    updated = cd.upsert_frequencies(_t(spark, tables, "subscriptions"), cd.latest_commands(messages, allowed))
    folder = f"{state}/subscriptions"
    last = versions.latest(spark, folder)
    number = 0 if last is None else last + 1
    versions.write_version(updated.drop("changed"), folder, number)
    return spark.read.schema(schemas.SUBSCRIPTIONS).parquet(versions.version_path(folder, number))
