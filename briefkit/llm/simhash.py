"""Near-duplicate texts by SimHash fingerprints and Hamming balls.

Two fingerprints within ``radius`` bits of each other meet in the middle: if
each flips up to half of the bits, both reach a common value.  Every distinct
fingerprint is sent to the values in its half-radius ball, and only those that
arrive at the same value are compared.  When the radius is odd one differing
bit is left over; then one half of the 64 bits is left out of the meeting
value, once for each half, and the leftover bit is looked up inside that half.

All fingerprints that reach one value lie within the radius of each other, so
each links to one representative: no pairs are enumerated within a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from briefkit.llm.common import corpus_table, small_batches, split_words, stored
from briefkit.operators.components import connected_components

HASH_SEED = 42
_BLOCK = 1 << 15          # hashes whose bits are unpacked at a time
_SLICE = 1 << 20          # bytes of text handled together
_ROWS_PER_TASK = 2_000_000  # meeting values handled together


def fingerprints(texts: pa.Array, shingle: int = 3) -> np.ndarray:
    """64-bit SimHash of each text over its lower-cased word shingles, repeats
    included.  A text of fewer words is one shingle; one without words is 0."""
    offsets, words = split_words(texts, lower=True)
    counts = np.diff(offsets)
    if not len(words):
        return np.zeros(len(counts), np.uint64)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words.cast(pa.string())), " ")[0].as_py().encode()
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    per_text = np.where(counts == 0, 0, np.maximum(counts - shingle + 1, 1))
    owner = np.repeat(np.arange(len(counts)), per_text)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + offsets[owner]
    last = np.minimum(first + shingle, offsets[owner + 1]) - 1
    digest = xxhash.xxh64_intdigest
    ones = np.zeros((len(counts), 64), np.int64)
    for at in range(0, len(owner), _BLOCK):
        part = slice(at, at + _BLOCK)
        spans = zip(begins[first[part]].tolist(), (begins[last[part]] + sizes[last[part]]).tolist())
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, len(owner[part]))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        rows, starts = np.unique(owner[part], return_index=True)
        ones[rows] += np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > per_text[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def row_key() -> list[Column]:
    """Two hashes that name a row by its id and text; NULLs have hashes too."""
    return [F.xxhash64("doc_id", "text").alias("row_key"), F.xxhash64("text", "doc_id").alias("row_check")]


def with_fingerprint(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a signed long) and the row key of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, _SLICE):
            marks = fingerprints(batch.column("text"), shingle).view(np.int64)
            kept = ["doc_id", "row_key", "row_check"]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(marks)], [*kept, "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", *row_key()).mapInArrow(
        run, f"doc_id {kind}, row_key bigint, row_check bigint, fingerprint bigint")


def _flips(bits: list[int], most: int) -> np.ndarray:
    return np.array([sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(bits, n)], np.uint64)


def _open_halves(radius: int) -> list[list[int]]:
    """Bits left out of the meeting value: none, or each half of the 64 in turn."""
    return [list(range(32)), list(range(32, 64))] if radius % 2 else [[]]


def _meeting_links(fps: np.ndarray, values: np.ndarray, free: list[int], radius: int) -> np.ndarray:
    """Links among fingerprints that were sent to the same ``values``."""
    mask = np.uint64(sum(1 << b for b in free))
    order = np.argsort(values, kind="stable")
    fps, values = fps[order], values[order]
    same = values[1:] == values[:-1]
    shared = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    fps, values = fps[shared], values[shared]
    spent = np.bitwise_count((fps ^ values) & ~mask)
    points, owners = [], []
    for used in range(radius // 2 + 1):
        mine = spent == used
        inner = _flips(free, radius // 2 - used)
        points.append(((values[mine] | (fps[mine] & mask))[:, None] ^ inner).ravel())
        owners.append(np.repeat(fps[mine], len(inner)))
    points, owners = np.concatenate(points), np.concatenate(owners)
    order = np.lexsort((owners, points))
    points, owners = points[order], owners[order]
    reached, starts, counts = np.unique(points, return_index=True, return_counts=True)
    heads = owners[starts]
    links = [np.stack([owners, np.repeat(heads, counts)], 1)]
    for bit in free:
        other = reached ^ np.uint64(1 << bit)
        at = np.minimum(np.searchsorted(reached, other), max(len(reached) - 1, 0))
        hit = reached[at] == other if len(reached) else np.zeros(0, bool)
        links.append(np.stack([heads[hit], heads[at[hit]]], 1))
    links = np.concatenate(links)
    near = np.bitwise_count(links[:, 0] ^ links[:, 1])
    return np.unique(links[(links[:, 0] > links[:, 1]) & (near <= radius)], axis=0)


def near_links(marks: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within
    ``radius`` bits of each other, directly or through a shared neighbour."""
    halves = _open_halves(radius)
    distinct = stored(marks.select("fingerprint").where("fingerprint is not null").distinct(), "fingerprints")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 5000):
                fps = whole.column(0).slice(at, 5000).to_numpy(zero_copy_only=False).view(np.uint64)
                for half, free in enumerate(halves):
                    mask = ~np.uint64(sum(1 << b for b in free))
                    flips = _flips([b for b in range(64) if b not in free], radius // 2)
                    values = ((fps & mask)[:, None] ^ flips).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(values), half, np.int8)), pa.array(values.view(np.int64)),
                         pa.array(np.repeat(fps, len(flips)).view(np.int64))], ["half", "value", "fingerprint"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        half, value, fps = (table.column(i).to_numpy() for i in range(3))
        for h, free in enumerate(halves):
            mine = half == h
            links = _meeting_links(fps[mine].view(np.uint64), value[mine].view(np.uint64), free, radius)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, i].copy().view(np.int64)) for i in (0, 1)], ["a", "b"])

    fan_out = sum(len(_flips([b for b in range(64) if b not in free], radius // 2)) for free in halves)
    count = distinct.count()
    tasks = max(int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")), count * fan_out // _ROWS_PER_TASK + 1)
    # The stored fingerprints fill few files; their many meeting values are made by more tasks.
    return (distinct.repartition(count * fan_out // _ROWS_PER_TASK + 1, "fingerprint").mapInArrow(send, "half tinyint, value bigint, fingerprint bigint")
            .repartition(tasks, "half", "value").mapInArrow(meet, "a bigint, b bigint"))


def _grouped(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """Every row's ``doc_id``, row key and ``fingerprint``, the least fingerprint of
    its ``component`` and that component's smallest ``doc_id`` as ``component_id``."""
    marks = stored(with_fingerprint(docs, shingle), "simhash")
    groups = connected_components(near_links(marks, radius)).withColumnRenamed("node", "fingerprint")
    firsts = (marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(groups, "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(firsts.join(smallest, "component").select("fingerprint", "component", "component_id"), "simhash-groups")
    return marks.join(named, "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest ``doc_id`` that links reach (NULL
    only where no document of the group has an id).  NULL and empty texts have
    fingerprint 0 and link like any other.  Repeated rows stay repeated, other
    columns are ignored, and an empty table gives an empty result.
    """
    return _grouped(docs, shingle, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the document
    with the smallest ``doc_id`` stays, once, with all its columns.

    Where that id is repeated, or no document of the group has one, one of
    these rows stays.
    """
    firsts = (_grouped(docs, shingle, radius).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
              .groupBy("component").agg(F.min(F.struct("row_key", "row_check")).alias("row")).select("row.*"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), *row_key())
    return rows.join(firsts, ["row_key", "row_check"], "left_semi").dropDuplicates(["row_key", "row_check"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most three differing bits."""
    return near_duplicate_groups(corpus_table(spark, tables, "documents"), shingle=3, radius=3)
