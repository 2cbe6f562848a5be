"""What each traffic source is worth, later visits included."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from briefkit.operators.ordering import with_position


def chain_values(chain: pd.DataFrame) -> pd.DataFrame:
    """Per label of a chain of visits: ``onward``, the visits expected from a visit with the
    label on, and ``repeats``, how many of them have the label again; both count the visit itself.

    ``chain`` holds the share of visits with ``label`` that are followed by one with ``next``.
    """
    codes, labels = pd.factorize(pd.concat([chain["label"], chain["next"]]), sort=True)
    follows = np.zeros((len(labels), len(labels)))
    follows[codes[:len(chain)], codes[len(chain):]] = chain["share"]
    expected = np.linalg.inv(np.eye(len(labels)) - follows)
    return pd.DataFrame({"key": labels, "onward": expected.sum(axis=1), "repeats": np.diag(expected)})


def source_attribution(visits: DataFrame) -> DataFrame:
    """Per source label, its ``visits``, the share of all visits ``lost`` without it, and its ``weight`` among all labels.

    Visitors move along a chain: the label of a visit decides how likely each label
    is for the next one.  Without label s, everyone whose next visit would have it is
    gone for good.  Of the visits that label s begins, only those from a visitor's first
    visit with s on are lost, hence ``share of visits * onward / repeats``.

    Visits are numbered in the order of visitor and time, and each is joined to the next
    number, so a crawler's visits spread over all tasks.  Only the shares between labels
    that follow one another meet in one task; they grow with the labels, not the visits.
    NULL is a label; an empty table gives an empty result.
    """
    # A text that is never NULL stands for the label, so that it can be joined.
    key = F.coalesce(F.concat(F.lit("="), F.col("source_label")), F.lit(""))
    order = ["user_pseudo_id", "started_at", "session_id"]
    visit = with_position(visits.select(*order, key.alias("key")), [F.col(name) for name in order], position_type="long")
    after = visit.select((F.col("position") - 1).alias("position"), F.col("user_pseudo_id").alias("next_user"), F.col("key").alias("next_key"))
    steps = (visit.join(after, "position", "left")
             .groupBy("key", F.when(F.col("next_user") == F.col("user_pseudo_id"), F.col("next_key")).alias("next"))
             .agg(F.count(F.lit(1)).alias("visits")))
    totals = steps.groupBy("key").agg(F.sum("visits").alias("visits"))
    chain = (steps.where("next is not null").withColumnRenamed("visits", "moves").join(totals, "key")
             .select(F.col("key").alias("label"), "next", (F.col("moves") / F.col("visits")).alias("share")))
    values = chain.groupBy().applyInPandas(chain_values, "key string, onward double, repeats double")
    every = Window.partitionBy(F.lit(1))
    # Labels that nothing follows or precedes are not in the chain: they lose just their own visits.
    lost = F.col("visits") / F.sum("visits").over(every) * F.coalesce(F.col("onward") / F.col("repeats"), F.lit(1.0))
    return (totals.join(values, "key", "left").withColumn("lost", lost)
            .select(F.when(F.col("key") != "", F.substring("key", 2, 2**31 - 1)).alias("source_label"), "visits", "lost",
                    (F.col("lost") / F.sum("lost").over(every)).alias("weight")))


# Tasks get this code with the job, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
