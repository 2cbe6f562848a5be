"""Connected components of a graph held in a table.

Alternating large-star and small-star steps (Kiveris et al., 2014) hang every
node below the smallest node of its component in a logarithmic number of
rounds.  Each step is a grouped minimum and an equi-join on the node, so a hub
with a large share of the links is pre-aggregated and its join is split.  Each
round is written to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from briefkit.config import run_dir


def _written(df: DataFrame) -> DataFrame:
    path = run_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("node", "near").unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (both.join(least, "node").where("near > node")
            .select(F.col("near").alias("node"), F.col("least").alias("near")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("near").alias("least"))
    moved = (links.join(least, "node").where("near > least")
             .select(F.col("near").alias("node"), F.col("least").alias("near")))
    return moved.unionByName(least.withColumnRenamed("least", "near")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` that is not the
    smallest of its component; the component is named by its smallest node.

    Self-links, repeated links and either direction are accepted; links with a
    NULL end join nothing.  An empty table gives an empty result.
    """
    current = _written(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct())
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.select("node", F.col("near").alias("component"))
        seen = state
        current = _written(_small_star(_large_star(current)))
