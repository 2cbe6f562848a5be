"""Mixing sources to target weights by capped water-filling.

Sources share a word budget by weight.  A source that would repeat more than
the allowed number of epochs stops there, and its excess goes to the others by
weight until no target is above its cap.  In the order of cap divided by
weight the capped sources come first, so running sums over the sources give
the final level in one pass.

A target is reached by whole repetitions of the source and, for the rest, one
more copy of the documents whose seeded ticket is at or below a cut.  The cut
comes from a histogram of ticket ranges and a look into one range, so only
counts move and documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from briefkit.llm.common import WORD_GAP, corpus_table, stored

_RANGE_BITS = 12  # ticket ranges per source: 4096


def ticket(seed: int) -> Column:
    """Seeded position of a document in the order in which extra copies are taken."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)


def word_count(text: Column) -> Column:
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), rf"^{WORD_GAP}|{WORD_GAP}\z", "")
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, WORD_GAP))).cast("bigint")


def water_fill(sources: DataFrame, share: float, epochs: float, weights: Sequence[float]) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``: each source's part of ``share``
    times all sizes, by ``weights`` repeated over the sources in code-point order
    (NULL last), and never above ``epochs`` times its own size."""
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = sources.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighted = (ranked.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                         (F.col("rank") % len(weights) + 1).cast("int")))
                .withColumn("cap", F.lit(float(epochs)) * F.col("source_size")))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(onward))
    capped = F.col("cap") / F.col("weight") <= F.col("level")
    level = F.max(F.when(~capped, F.col("level"))).over(everything)
    return (levels.withColumn("final", level)
            .select("source", "source_size", F.least("cap", F.col("final") * F.col("weight")).alias("target")))


def mixture_plan(sizes: DataFrame, share: float = 1.5, epochs: float = 2.0, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """One row per source of ``sizes(source, size, ticket)``: ``source_size``,
    ``target``, whole ``repeats`` of all its documents, and the ``cut`` up to
    which tickets earn one more copy."""
    ranges = (sizes.groupBy("source", F.shiftright("ticket", 63 - _RANGE_BITS).alias("range"))
              .agg(F.sum("size").alias("size")))
    totals = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = water_fill(totals, share, epochs, weights)
    targets = (targets.withColumn("repeats", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                                  .otherwise(0).cast("int"))
               .withColumn("wanted", F.col("target") - F.col("repeats") * F.col("source_size")))
    running = Window.partitionBy("source").orderBy("range")
    reached = (ranges.withColumn("upto", F.sum("size").over(running))
               .join(targets.select(F.col("source").alias("of"), "wanted"), F.col("source").eqNullSafe(F.col("of")))
               .where((F.col("upto") >= F.col("wanted")) & (F.col("upto") - F.col("size") < F.col("wanted")))
               .select("of", "range", "wanted", (F.col("upto") - F.col("size")).alias("before")))
    within = (sizes.withColumn("range", F.shiftright("ticket", 63 - _RANGE_BITS)).withColumnRenamed("range", "own")
              .join(reached, F.col("source").eqNullSafe(F.col("of")) & (F.col("own") == F.col("range")))
              .withColumn("taken", F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("ticket"))))
    cuts = (within.groupBy("of").agg(F.first("wanted").alias("wanted"), F.first("before").alias("before"), F.first("range").alias("range"),
                                     F.min(F.struct(F.abs(F.col("taken") - F.col("wanted")).alias("miss"), "ticket")).alias("best"))
            .select("of", F.when(F.col("best.miss") < F.abs(F.col("wanted") - F.col("before")), F.col("best.ticket"))
                    .otherwise(F.shiftleft("range", 63 - _RANGE_BITS) - 1).alias("cut")))
    return (targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "repeats", F.coalesce("cut", F.lit(-1)).alias("cut")))


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows with a ``ticket``."""
    plan = plan.withColumnRenamed("source", "_source")
    return (docs.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", F.col("repeats") + (F.col("ticket") <= F.col("cut")).cast("int"))
            .drop("_source", "repeats", "cut"))


def document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), ticket(seed).alias("ticket")), "mixture-sizes")


def mix_sources(docs: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it.

    NULL is a source of its own.  Texts without words have size 0 and follow
    their ticket like others.  Rows alike in id and text share a ticket and are
    taken together.  The same rows and seed give the same mix.  Columns and
    their names are those of ``docs``; an empty table stays empty.
    """
    plan = stored(mixture_plan(document_sizes(docs, seed), **targets), "mixture-plan")
    held = docs.select(F.struct(*docs.columns).alias("row"), "source", ticket(seed).alias("ticket"))
    return (with_copies(held, plan).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Words that the mix takes of every document, next to its source's target."""
    sizes = document_sizes(corpus_table(spark, tables, "documents"), seed=17)
    plan = stored(mixture_plan(sizes, share=1.5, epochs=2.0, weights=(5, 2, 1)), "mixture-plan")
    return with_copies(sizes, plan).select("doc_id", "size", "source_size", "target",
                                           (F.col("size") * F.col("copies")).alias("taken"), "source")
