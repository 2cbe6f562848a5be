"""Reply commands applied incrementally.

The stream reads unread messages as they land, keeps authorised commands
(the same expressions as the batch job), and Spark's streaming aggregation
holds, per subscription, the command of the highest message id seen so far:
one state row per subscription, restored from the checkpoint after a stop.
Each batch writes the commands in force (``out/commands/v=<batch id>``) and a
new snapshot of the subscriptions with them applied
(``out/subscriptions/v=<batch id>``).  The commands are the state: they are
applied to the subscriptions as they are now, so a subscriber added between
two runs appears even when no message arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briefkit import config
from briefkit.operators import cadence as cd
from briefkit.sources import versions
from briefkit.sources.tables import read_table
from briefkit.streaming.common import landed_table, run_to_end


def run_frequencies(messages: DataFrame, allowed: DataFrame, subscriptions: DataFrame,
                    out: str, checkpoint: str) -> DataFrame:
    """Consume every available message file; return the latest snapshot of
    the subscriptions with all commands so far applied."""
    spark = messages.sparkSession
    commands = cd.authorised_commands(cd.unread(messages), allowed)
    latest = (commands.groupBy("subscription_id")
              .agg(F.max_by("command", "message_id").alias("command"),
                   F.max("message_id").alias("message_id")))
    snapshots, in_force = f"{out}/subscriptions", f"{out}/commands"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if versions.finished(spark, versions.version_path(snapshots, batch_id)):
            return
        previous = versions.latest(spark, in_force, before=batch_id)
        changed = batch.select(*cd.COMMANDS_IN_FORCE.fieldNames())
        if previous is not None:
            held = spark.read.schema(cd.COMMANDS_IN_FORCE).parquet(versions.version_path(in_force, previous))
            changed = held.join(changed.select("subscription_id"), "subscription_id", "left_anti").unionByName(changed)
        path = versions.write_version(changed, in_force, batch_id)
        stored = spark.read.schema(cd.COMMANDS_IN_FORCE).parquet(path)
        versions.write_version(cd.upsert_frequencies(subscriptions, stored).drop("changed"), snapshots, batch_id)

    query = (latest.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    return cd.upsert_frequencies(subscriptions, versions.read_latest(spark, in_force, cd.COMMANDS_IN_FORCE)).drop("changed")


def stream_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    base = config.job_dir(spark, "stream_frequencies", config.input_tag(tables))
    messages = landed_table(spark, tables, "messages")
    current = run_frequencies(messages, read_table(spark, tables, "allowed_senders"),
                              read_table(spark, tables, "subscriptions"), f"{base}/out", f"{base}/checkpoint")
    return current.select("subscription_id", "frequency")
