"""Prefix trie of conversations: which openings they share, and what sharing saves.

A node stands for a sequence of first turns, its members are the conversations
that begin with it.  When members are trained or served together, the tokens of
the node's last turn are needed once instead of once per member.

Turns move as two 64-bit digests each, never as text.  A sequence is known by
the combined digests of its turns and their positions; these combine in any
order, so a conversation of any length is handled in pieces.  Totals over all
that follows an opening come from tree contraction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from briefkit.llm.common import stored, words_of
from briefkit.llm.tree_totals import subtree_totals

PIECE_TURNS = 4096
_ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in the low 33 bits


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """``(conv_id, position, mark_a, mark_b, words)`` of every turn: its place in the
    conversation from 0, two digests of role and text, and the text's number of words.

    Turns are ordered by ``turn``, NULL first.  Rows that agree in it follow
    each other by role, by the first 64 characters of the text and by digest.
    NULL role and text count as empty, repeated rows as turns of their own.
    Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = stored(conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.substring(role, 1, 64).alias("role_start"), F.substring(text, 1, 64).alias("text_start"),
        F.xxhash64(F.lit(1), role, text).alias("mark_a"), F.xxhash64(F.lit(2), role, text).alias("mark_b"),
        F.size(words_of(text)).cast("bigint").alias("words")), "trie-digests")
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role_start", "text_start", "mark_a", "mark_b"]
    # Numbered by range, so that no task holds more than a range even of a single conversation.
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .select("conv_id", "mark_a", "mark_b", "words", F.monotonically_increasing_id().alias("row")), "trie-turns")
    placed = placed.withColumn("range", F.shiftright("row", _ROW_BITS))
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (placed.groupBy("conv_id", "range").agg(F.count(F.lit(1)).alias("turns"), F.min("row").alias("first"))
              .select("conv_id", "range", (F.coalesce(F.sum("turns").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return placed.join(ranges, ["conv_id", "range"]).select(
        "conv_id", (F.col("row") + F.col("shift")).alias("position"), "mark_a", "mark_b", "words")


def _prefixes(sequences: DataFrame) -> DataFrame:
    """Each turn with the key of the sequence that it ends and that of the sequence before it."""
    turns = sequences.select(
        "conv_id", "position", "words", F.expr(f"position div {PIECE_TURNS}").alias("piece"),
        F.xxhash64(F.lit(3), "position", "mark_a", "mark_b").alias("turn_a"), F.xxhash64(F.lit(4), "position", "mark_b", "mark_a").alias("turn_b"))
    upto = Window.partitionBy("conv_id", "piece").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (turns.groupBy("conv_id", "piece").agg(F.bit_xor("turn_a").alias("a"), F.bit_xor("turn_b").alias("b"))
              .select("conv_id", "piece", F.bit_xor("a").over(before).alias("from_a"), F.bit_xor("b").over(before).alias("from_b"))
              .where("piece > 0"))
    whole = turns.select("*", F.bit_xor("turn_a").over(upto).alias("a"), F.bit_xor("turn_b").over(upto).alias("b")).join(
        pieces, ["conv_id", "piece"], "left")
    for side in "ab":
        whole = whole.withColumn(f"key_{side}", F.col(side).bitwiseXOR(F.coalesce(f"from_{side}", F.lit(0))))
    return whole.select("conv_id", (F.col("position") + 1).alias("depth"), "words", "key_a", "key_b",
                        F.col("key_a").bitwiseXOR(F.col("turn_a")).alias("parent_a"), F.col("key_b").bitwiseXOR(F.col("turn_b")).alias("parent_b"))


def _ids_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids in every node, in ascending order and joined by commas.

    The ids of a node stream through one task in sorted order; only the state
    of the hash is held.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            keys, digests = [], []
            for a, b, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if (a, b) == current:
                    digest.update(f",{conv_id}".encode())
                    continue
                if current:
                    keys.append(current)
                    digests.append(digest.hexdigest())
                current, digest = (a, b), hashlib.sha256(str(conv_id).encode())
            yield rows(keys, digests)
        if current:
            yield rows([current], [digest.hexdigest()])

    def rows(keys: list[tuple[int, int]], digests: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.array([key[i] for key in keys], pa.int64()) for i in (0, 1)), pa.array(digests, pa.string())],
                                          ["key_a", "key_b", "ends_sha256"])

    return (ends.select("key_a", "key_b", "conv_id").repartition("key_a", "key_b").sortWithinPartitions("key_a", "key_b", "conv_id")
            .mapInArrow(run, "key_a bigint, key_b bigint, ends_sha256 string"))


def prefix_trie(sequences: DataFrame, members: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations ``members(conv_id)``.

    ``conv_id`` (smallest member) and ``depth`` name the node, ``parent_conv_id``
    and ``depth - 1`` its parent (NULL for the root, which has no turns).
    ``n_convs`` counts the members, ``n_children`` the nodes one turn longer and
    ``n_leaves`` the nodes below without children (a childless node counts itself).
    ``saved_tokens`` sums ``(n_convs - 1) * words`` of the node and all below it, and
    ``ends_sha256`` is a digest of the members that have no further turn.

    ``sequences`` holds the turns of the members as ``turn_sequences`` gives them,
    with positions from 0 without gaps; members without turns end at the root.
    Without members the result is empty.
    """
    turns = stored(_prefixes(sequences), "trie-prefixes")
    members = members.select("conv_id").where("conv_id is not null").distinct()
    last = turns.groupBy("conv_id").agg(F.max_by(F.struct("key_a", "key_b"), "depth").alias("key"))
    ends = members.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(f"key.key_{s}", F.lit(0)).alias(f"key_{s}") for s in "ab"))
    inner = turns.groupBy("key_a", "key_b").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"), F.min("words").alias("words"),
        F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"))
    none = F.lit(None).cast("bigint")
    root = (members.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
            .select(F.lit(0).cast("bigint").alias("key_a"), F.lit(0).cast("bigint").alias("key_b"), "conv_id", F.lit(0).cast("bigint").alias("depth"),
                    "n_convs", F.lit(0).cast("bigint").alias("words"), none.alias("parent_a"), none.alias("parent_b")))
    nodes = stored(inner.unionByName(root).withColumn("node", F.monotonically_increasing_id()), "trie-nodes")
    parents = nodes.select(F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("node").alias("parent"),
                           F.col("conv_id").alias("parent_conv_id"))
    nodes = stored(nodes.join(parents, ["parent_a", "parent_b"], "left").drop("parent_a", "parent_b"), "trie-linked")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    totals = subtree_totals(nodes.select("node", "parent", "depth", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
                                         ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    return (nodes.join(totals, "node").join(_ids_digest(ends), ["key_a", "key_b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The trie of all ``conversations(conv_id, turn, role, text)``."""
    return prefix_trie(turn_sequences(conversations), conversations.select("conv_id"))
