"""Hard negatives against a search through all pairs, on small made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from briefkit.llm import hard_negatives
from briefkit.llm.hard_negatives import mine_hard_negatives, packed_scores

SCHEMA = "vec_id bigint, label int, embedding array<float>, vector string, place string, ranges int"


def brute_force(rows, every, positives, negatives, low, high):
    usable = [(vec_id, label, np.floor(256 * np.array(np.array(vector, np.float32), np.float64)).astype(np.int64)) for vec_id, label, vector in rows
              if vec_id is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    found = []
    for anchor_id, own, vector in {row[0]: row for row in usable if row[0] % every == 0}.values():
        scored = sorted((-int(vector @ other), vec_id, label) for vec_id, label, other in usable if len(other) == len(vector))
        near = [(-score, vec_id) for score, vec_id, label in scored if label == own and vec_id != anchor_id][:positives]
        for positive_score, positive_id in near:
            far = [(-score, vec_id) for score, vec_id, label in scored
                   if label != own and low * positive_score <= -100 * score <= high * positive_score][:negatives]
            found += [(anchor_id, positive_id, rank, vec_id, positive_score, score) for rank, (score, vec_id) in enumerate(far, 1)]
    return sorted(found)


def made_up_vectors():
    draw = random.Random(2)
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(4)]
    rows = []
    for i in range(600):
        label = 0 if i % 3 == 0 else draw.randrange(4)
        rows.append((i, label, [x * 0.4 + draw.gauss(0, 0.35) for x in centres[draw.randrange(4)]]))
    same = rows[9][2]
    rows += [(1000 + i, i % 2, same) for i in range(80)]                     # ties
    rows += [(2000 + i, i % 2, [draw.gauss(0, 1) for _ in range(3)]) for i in range(40)]  # another length
    rows += [(None, 1, same), (3000, None, same), (3010, 1, None), (3020, 1, [None, *same[1:]]), (3030, 1, [math.nan, *same[1:]]),
             (3040, 1, [-math.inf, *same[1:]]), (3050, 2, [0.0] * 8), (3060, 77, same), (3070, 1, []), rows[11], rows[11]]
    return rows


@pytest.mark.parametrize("sizes", [(8192, 1 << 20), (7, 50)])
def test_equals_a_search_through_all_pairs(spark, monkeypatch, sizes):
    monkeypatch.setattr(hard_negatives, "TEAM_ANCHORS", sizes[0])
    monkeypatch.setattr(hard_negatives, "PART_ROWS", sizes[1])
    rows = made_up_vectors()
    table = spark.createDataFrame([(*row, "x", "y", 1) for row in rows], SCHEMA).repartition(3)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4, band=(20, 95))
    expected = brute_force(rows, 10, 3, 4, 20, 95)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 200


def test_no_vectors_and_no_anchors(spark):
    table = spark.createDataFrame([(1, 1, [0.5], "", "", 1)], SCHEMA)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(table, F.col("vec_id") == 5).count() == 0


@pytest.mark.parametrize("size", [1, 200, 40_000, (1 << 24) - 1])
def test_packed_scores_are_exact(size):
    draw = np.random.default_rng(size)
    for rows in (0, 1, 2, 5, 64):
        left, right = draw.integers(-size, size + 1, (7, 33)), draw.integers(-size, size + 1, (rows, 33))
        assert (packed_scores(left, right).astype(np.int64) == left @ right.T).all()
    extreme = np.full((3, 33), -size), np.full((4, 33), size)
    assert (packed_scores(*extreme) == extreme[0] @ extreme[1].T).all()
