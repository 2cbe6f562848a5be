"""Subtree totals of trees held in a table, by parallel tree contraction.

Each round rakes and compresses.  Raking removes all leaves and adds their values
to their parents.  Compressing takes every other node out of the chains in which
each node has a single child: its child moves up to the next node and carries the
value of the removed one.  So long chains shrink as fast as broad trees, and the
number of rounds grows with the logarithm of the number of nodes.  Afterwards
the rounds are walked back, and every node that was taken out gets its total
from the child that replaced it.

The table of a round holds the nodes left over and what was taken out, so each
round is one written step of a few equi-joins, whose keys are unique on one side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from briefkit.llm.common import stored


def _may_go(round_: int) -> Column:
    """Nodes that compressing may take out; it does so where their child is none of these.

    In a chain as it was built, depth tells every other node: first the odd
    ones, then every second one of the rest.  Other nodes toss a seeded coin.
    """
    step = F.lit(1 << min(round_, 40))
    even = F.when(F.col("depth") % step == 0, (F.col("depth") / step).cast("bigint") % 2 == 1)
    return ((F.col("kids") == 1) & F.col("parent").isNotNull()
            & F.coalesce(even, F.xxhash64(F.lit(round_), "node") % 2 == 0))


def _contract(state: DataFrame, values: list[str], round_: int) -> DataFrame:
    """One round: the nodes left over; ``out`` names the node that each replaced."""
    gifts = (state.where("kids = 0 and parent is not null").groupBy(F.col("parent").alias("node"))
             .agg(F.count(F.lit(1)).alias("gone"), *(F.sum(F.col(v) + F.col(f"up_{v}")).alias(f"gift_{v}") for v in values)))
    taken_out = state.where("out is not null").select(F.col("out").alias("node"), F.lit(-1).cast("bigint").alias("gone"),
                                                      *(F.lit(0).cast("bigint").alias(f"gift_{v}") for v in values))
    left = (state.where("kids > 0").join(gifts.unionByName(taken_out), "node", "left").where("gone is null or gone > 0")
            .select("node", "parent", "depth", (F.col("kids") - F.coalesce("gone", F.lit(0))).alias("kids"),
                    *((F.col(v) + F.coalesce(f"gift_{v}", F.lit(0))).alias(v) for v in values), *(f"up_{v}" for v in values))
            .withColumn("may_go", _may_go(round_)))
    above = left.where("may_go").select(F.col("node").alias("parent"), F.col("parent").alias("next"),
                                        *(F.col(v).alias(f"own_{v}") for v in values), *(F.col(f"up_{v}").alias(f"carried_{v}") for v in values))
    replaces = F.col("next").isNotNull() & ~F.col("may_go")
    return left.join(above, "parent", "left").select(
        "node", F.when(replaces, F.col("next")).otherwise(F.col("parent")).alias("parent"), "depth", "kids", *values,
        *((F.col(f"up_{v}") + F.when(replaces, F.col(f"own_{v}") + F.col(f"carried_{v}")).otherwise(0)).alias(f"up_{v}") for v in values),
        F.when(replaces, F.col("parent")).alias("out"),
        *(F.when(replaces, F.col(f"own_{v}") + F.col(f"up_{v}")).alias(f"out_{v}") for v in values))


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``(node, *values)``: the sum of each value over the node and all nodes below it.

    ``tree`` has a unique ``node``, its ``parent`` (NULL for a root), its ``depth``
    (0 for a root) and whole-number ``values`` without NULLs; several trees can
    be given at once.  An empty table gives an empty result.
    """
    kids = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("kids"))
    zero = F.lit(0).cast("bigint")
    state = stored(tree.join(kids, "node", "left").select(
        "node", "parent", "depth", F.coalesce("kids", F.lit(0)).alias("kids"), *(F.col(v).cast("bigint").alias(v) for v in values),
        *(zero.alias(f"up_{v}") for v in values), F.lit(None).cast("bigint").alias("out"),
        *(zero.alias(f"out_{v}") for v in values)), "tree-rounds")
    rounds = [state]
    while not state.where("kids > 0").isEmpty():
        state = stored(_contract(state, values, len(rounds) - 1), "tree-rounds")
        rounds.append(state)

    totals = None
    for state in reversed(rounds):
        known = state.where("kids = 0").select("node", *values)
        known = known.unionByName(totals) if totals else known
        replaced = state.where("out is not null").select("node", "out", *(f"out_{v}" for v in values))
        both = F.array(F.struct("node", *values),
                       F.when(F.col("out").isNotNull(), F.struct(F.col("out").alias("node"), *((F.col(v) + F.col(f"out_{v}")).alias(v) for v in values))))
        totals = known if state is rounds[0] else stored(
            known.join(replaced, "node", "left").select(F.explode(F.array_compact(both)).alias("of")).select("of.*"), "tree-totals")
    return totals
