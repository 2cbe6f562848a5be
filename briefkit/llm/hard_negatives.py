"""Hard negatives for contrastive training of embeddings.

An anchor's positives are the vectors of its own label that score highest with
it.  Its hard negatives carry another label and score a given share of what a
positive does: close enough to teach something, not so close that the label is
in doubt.

Scores are exact integer inner products.  The components of several vectors are
biased to be non-negative and packed into separated fields of one wide integer
(Kronecker substitution), so one multiplication per anchor component serves all
of them; the scores are then read back from the fields.

Anchors are a stated set of queries.  They form teams of bounded size, and
every team sees all vectors in parts of bounded size; a task keeps only the best
matches so far, whatever the number of vectors that pass through it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from briefkit.llm.common import stored

TEAM_ANCHORS = 8_192
PART_ROWS = 1 << 20
_LABEL_POOLS = 256
_LARGEST = 1 << 24        # components up to here give scores that fit a long
_ANCHORS_AT_ONCE = 512
_ROWS_AT_ONCE = 8_192
_EXACT_BITS = 53          # integers that a double holds exactly, so the products can use BLAS
MATCHES = "anchor_id {id}, slot int, vec_id {id}, score bigint"


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner product of every anchor with every row (both integer matrices), exactly."""
    bias = -min(int(rows.min(initial=0)), 0)
    largest = int(np.abs(anchors).sum(axis=1, dtype=np.int64).max(initial=0)) * (int(rows.max(initial=0)) + bias)
    width = largest.bit_length() + 1  # one bit for the sign of an anchor's components
    fields = max(_EXACT_BITS // width, 1)
    number = np.float64 if width <= _EXACT_BITS else object
    filled = np.zeros((-(-len(rows) // fields) * fields, rows.shape[1]), np.int64)
    filled[:len(rows)] = rows + bias
    places = np.array([1 << (width * field) for field in range(fields)], np.int64 if number is np.float64 else object)
    wide = (filled.reshape(len(filled) // fields, fields, rows.shape[1]) * places[:, None]).sum(axis=1).astype(number)
    rest = anchors.astype(number) @ wide.T
    scores = np.empty((len(anchors), len(wide), fields), np.float64 if number is np.float64 else np.int64)
    for field in range(fields - 1, 0, -1):
        scores[:, :, field] = np.rint(rest / float(places[field]))
        rest = rest - scores[:, :, field] * float(places[field])
    scores[:, :, 0] = rest
    return scores.reshape(len(anchors), -1)[:, :len(rows)] - bias * anchors.sum(axis=1, dtype=np.int64)[:, None]


class _Team:
    """The best matches so far of a team of anchors, for every score range asked for."""

    def __init__(self, anchors: pa.Table, most: int, same_label: bool):
        self.ids, self.labels, self.vectors = _columns(anchors)
        self.most, self.same_label = most, same_label
        ranges = anchors["ranges"].combine_chunks()
        counts = pc.list_value_length(ranges).to_numpy(zero_copy_only=False)
        ranges = ranges.flatten()
        slots, self.low, self.high = (ranges.field(name).to_numpy(zero_copy_only=False).copy() for name in ("slot", "low", "high"))
        self.slots = slots
        self.begin = np.cumsum(counts) - counts
        self.counts = counts
        self.found = np.zeros((3, 0), np.int64)  # number of the range, score, vec_id
        self.seen = 0

    def add(self, rows: pa.Table) -> None:
        ids, labels, vectors = _columns(rows)
        at = 0
        while at < len(ids):
            # The first looks are short: they set the level that later rows must reach.
            upto = at + min(max(self.seen, 64), _ROWS_AT_ONCE)
            for first in range(0, len(self.ids), _ANCHORS_AT_ONCE):
                self._look(slice(first, first + _ANCHORS_AT_ONCE), ids[at:upto], labels[at:upto], vectors[at:upto])
            self.seen += len(ids[at:upto])
            at = upto

    def _look(self, some: slice, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        begin, counts = self.begin[some], self.counts[some]
        asked = counts > 0
        if not asked.any():
            return
        scores = packed_scores(self.vectors[some], vectors)
        least, top = np.full(len(counts), np.iinfo(np.int64).max), np.full(len(counts), np.iinfo(np.int64).min)
        upto = begin[-1] + counts[-1]
        least[asked] = np.minimum.reduceat(self.low[:upto], begin[asked])
        top[asked] = np.maximum.reduceat(self.high[:upto], begin[asked])
        fits = (scores >= least[:, None]) & (scores <= top[:, None])
        fits &= (self.labels[some][:, None] == labels) == self.same_label
        if self.same_label:
            fits &= self.ids[some][:, None] != ids
        anchor, row = np.nonzero(fits)
        value = scores[anchor, row].astype(np.int64)
        owner = np.repeat(np.arange(len(anchor)), counts[anchor])
        number = np.arange(len(owner)) - np.repeat(np.cumsum(counts[anchor]) - counts[anchor], counts[anchor]) + begin[anchor][owner]
        value, vec_id = value[owner], ids[row][owner]
        inside = (value >= self.low[number]) & (value <= self.high[number])
        if inside.any():
            self._keep(np.stack([number[inside], value[inside], vec_id[inside]]))

    def _keep(self, new: np.ndarray) -> None:
        touched = np.zeros(len(self.low), bool)
        touched[new[0]] = True
        old = touched[self.found[0]]
        both = np.concatenate([self.found[:, old], new], axis=1)
        both = both[:, np.lexsort((both[2], -both[1], both[0]))]
        numbers, starts, sizes = np.unique(both[0], return_index=True, return_counts=True)
        place = np.arange(both.shape[1]) - np.repeat(starts, sizes)
        full = sizes >= self.most
        self.low[numbers[full]] = both[1][starts[full] + self.most - 1]
        self.found = np.concatenate([self.found[:, ~old], both[:, place < self.most]], axis=1)

    def matches(self, schema: pa.Schema) -> pa.RecordBatch:
        number, score, vec_id = self.found
        anchor = np.repeat(self.ids, self.counts)[number]
        return pa.RecordBatch.from_arrays(
            [pa.array(part).cast(field.type) for part, field in zip((anchor, self.slots[number], vec_id, score), schema)], schema=schema)


def _columns(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
    return rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors


def best_matches(anchors: DataFrame, rows: DataFrame, most: int, same_label: bool, pool: Column) -> DataFrame:
    """``(anchor_id, slot, vec_id, score, rank)``: for every range ``(slot, low, high)``
    of every anchor the first ``most`` rows whose score lies in it, higher scores
    first and ties by smaller ``vec_id``.

    Either only rows of the anchor's own label count (but not the anchor) or
    only those of other labels.  Anchors meet the rows of their own ``pool``.
    """
    sizes = (anchors.groupBy(pool.alias("pool")).agg(F.expr(f"count(1) div {TEAM_ANCHORS} + 1").alias("teams"))
             .join(rows.groupBy(pool.alias("pool")).agg(F.expr(f"count(1) div {PART_ROWS} + 1").alias("parts")), "pool"))
    sizes = stored(sizes, "negative-pools")
    tasks = max(sizes.agg(F.sum(F.col("teams") * F.col("parts"))).first()[0] or 1, 1)

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count).cast("int") - 1))

    shared = ["pool", "team", "part", "searched", "vec_id", "label", "vector", "ranges"]
    asking = (anchors.withColumn("pool", pool).join(sizes, "pool").withColumn("part", every("parts"))
              .withColumn("team", F.pmod(F.xxhash64("vec_id"), F.col("teams")).cast("int")).withColumn("searched", F.lit(False)))
    searched = (rows.withColumn("pool", pool).join(sizes, "pool").withColumn("team", every("teams"))
                .withColumn("part", F.pmod(F.xxhash64("place"), F.col("parts")).cast("int"))
                .withColumn("searched", F.lit(True)).withColumn("ranges", F.lit(None).cast(anchors.schema["ranges"].dataType)))
    cell = ["pool", "team", "part"]
    stream = (asking.select(*shared).unionByName(searched.select(*shared))
              .repartition(tasks, *cell).sortWithinPartitions(*cell, "searched"))
    id_type = rows.schema["vec_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        team, waiting, current = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in [*cell, "searched"]])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if begin == end:
                    continue
                *key, is_searched = keys[:, begin].tolist()
                if key != current:
                    if team:
                        yield team.matches(schema)
                    team, waiting, current = None, [], key
                part = pa.Table.from_batches([batch.slice(begin, end - begin)])
                if not is_searched:
                    waiting.append(part)
                    continue
                if waiting:
                    team, waiting = _Team(pa.concat_tables(waiting), most, same_label), []
                if team:
                    team.add(part)
        if team:
            yield team.matches(schema)

    id_arrow = {"bigint": pa.int64(), "int": pa.int32()}[id_type]
    schema = pa.schema([("anchor_id", id_arrow), ("slot", pa.int32()), ("vec_id", id_arrow), ("score", pa.int64())])
    ranked = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return (stream.mapInArrow(search, MATCHES.format(id=id_type))
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most))


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` (as a hash), the scaled and floored ``vector`` and the row's ``place``."""
    limit = F.lit(float(_LARGEST // scale))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < limit, F.lit(False)))
    return stored(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(usable)
                  .select("vec_id", F.xxhash64("label").alias("label"), F.monotonically_increasing_id().alias("place"),
                          F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector")),
                  "negative-vectors")


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                        band: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``
    for every row of ``vectors(vec_id, label, embedding)`` that ``anchors`` selects.

    Components are multiplied by ``scale`` and floored.  Each of the anchor's
    first ``positives`` rows of its label gets the first ``negatives`` rows of
    other labels that score between ``band`` percent of its own score; fewer,
    where there are fewer.  Higher scores come first, ties by smaller id.

    Rows take no part when their id, label, vector or one of its components is
    NULL, or a component is not finite or reaches 2^24 when scaled.  Vectors are
    compared with those of the same length.  Rows that repeat an id count one
    by one as positives and negatives, but never as their own anchor's positive,
    and as one anchor.  Other columns are ignored; an empty table gives an empty result.
    """
    rows = whole_vectors(vectors, scale)
    chosen = (rows.where(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
              .select("vec_id", "row.*"))
    everything = F.array(F.struct(F.lit(0).alias("slot"), F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high")))
    length = F.size("vector").cast("bigint")
    by_label = length * _LABEL_POOLS + F.pmod("label", F.lit(_LABEL_POOLS))
    near = stored(best_matches(chosen.withColumn("ranges", everything), rows, positives, True, by_label)
                  .select("anchor_id", F.col("rank").alias("slot"), F.col("vec_id").alias("positive_id"),
                          F.col("score").alias("positive_score")), "negative-positives")
    low, high = band
    ranges = (near.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.collect_list(F.struct("slot", F.expr(f"({low} * positive_score + 99) div 100").alias("low"),
                                           F.expr(f"{high} * positive_score div 100").alias("high"))).alias("ranges")))
    found = best_matches(chosen.join(ranges, "vec_id"), rows, negatives, False, length)
    return (found.join(near, ["anchor_id", "slot"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
