"""The trie and its subtree totals against direct versions, on made-up chat turns."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from briefkit.llm import conversation_trie as trie
from briefkit.llm.tree_totals import subtree_totals

SCHEMA = "conv_id bigint, turn bigint, role string, text string, position string, words string"


def expected_nodes(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {conv_id: [row[2:] for row in sorted(found)] for conv_id, found in turns.items()}
    members, below = defaultdict(list), defaultdict(list)
    for conv_id, found in turns.items():
        for depth in range(len(found) + 1):
            members[tuple(found[:depth])].append(conv_id)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        totals[node] = sum(totals[child][0] for child in below[node]) or 1, own + sum(totals[child][1] for child in below[node])
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(below[node]), *totals[node],
                   hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(turns[i]) == len(node)).encode()).hexdigest())
                  for node, ids in members.items())


def made_up_conversations():
    draw = random.Random(6)
    rows = []
    for conv_id in range(60):
        rows += [(conv_id, turn, "user" if turn % 2 == 0 else "assistant", draw.choice(["yes", "no  way", "tell me more\nplease"]))
                 for turn in range(draw.randint(1, 7))]
    for conv_id in range(100, 140):  # copies of one conversation, and its beginnings
        rows += [(conv_id, turn, "user", f"step {turn}") for turn in range(30 if conv_id % 2 else conv_id - 99)]
    rows += [(200, turn, "user", f"long {turn}") for turn in range(500)]
    rows += [(201, None, None, None), (201, 0, "user", None), (201, 0, None, "same turn"), (201, 0, "user", "same turn"),
             (202, 1, "user", "twice"), (202, 1, "user", "twice"), (None, 1, "user", "no conversation"), (203, 1, "us", "erx"), (204, 1, "user", "x")]
    return rows


@pytest.mark.parametrize("piece", [4096, 7])
def test_equals_a_trie_built_in_memory(spark, monkeypatch, piece):
    monkeypatch.setattr(trie, "PIECE_TURNS", piece)
    rows = made_up_conversations()
    table = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(5)
    found = trie.conversation_trie(table).collect()
    assert sorted((row[0], row[1], -1 if row[2] is None else row[2], *row[3:]) for row in found) == expected_nodes(rows)


def test_members_without_turns_end_at_the_root(spark):
    turns = trie.turn_sequences(spark.createDataFrame([(1, 1, "user", "x", "", "")], SCHEMA))
    found = trie.prefix_trie(turns, spark.createDataFrame([(1,), (5,), (None,), (3,)], "conv_id bigint")).collect()
    root = next(row for row in found if row.depth == 0)
    assert (len(found), root.n_convs, root.n_children, root.ends_sha256) == (2, 3, 1, hashlib.sha256(b"3,5").hexdigest())


def test_no_conversations(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def random_tree(shape, size, draw):
    parents = {0: None}
    for node in range(1, size):
        parents[node] = {"chain": node - 1, "star": 0, "random": draw.randrange(node), "deep": max(node - draw.randint(1, 3), 0),
                         "legs": node - 1 if node % 3 == 1 else max(node - 3, 0)}[shape]
    return parents


@pytest.mark.parametrize("shape", ["chain", "star", "random", "deep", "legs"])
def test_subtree_totals(spark, shape):
    draw = random.Random(shape)
    parents = random_tree(shape, 300, draw) | {1000: None}  # a second tree of one node
    names = dict(zip(parents, draw.sample(range(10 ** 12), len(parents))))
    depth, values = {}, {}
    for node, parent in parents.items():
        depth[node], values[node] = (0 if parent is None else depth[parent] + 1), draw.randint(-5, 50)
    totals = dict(values)
    for node in sorted(parents, reverse=True):
        if parents[node] is not None:
            totals[parents[node]] += totals[node]
    table = spark.createDataFrame([(names[n], names.get(p), depth[n], values[n], 1) for n, p in parents.items()],
                                  "node bigint, parent bigint, depth bigint, value bigint, size int")
    found = {row.node: (row.value, row.size) for row in subtree_totals(table, ["value", "size"]).collect()}
    assert {node: total for node, (total, _) in found.items()} == {names[n]: total for n, total in totals.items()}
    assert found[names[0]][1] == 300
