"""Sharding by histogram sort.

Documents are ordered by a key: the hash of the text, then the hash of the id,
so that equal texts lie together and only a group larger than the tolerance is
split.  The boundaries between shards are found by counting: each round counts
the exact bytes of all key ranges that still hold a boundary, and divides only
those, until every boundary is within the tolerance.  Rows move once, after
the boundaries are known.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from briefkit.llm.common import corpus_table, stored

_DIGITS = 3       # hexadecimal digits of the key that a round adds
_KEY_DIGITS = 32
_CELL_ROWS = 50_000


def sort_key(text: Column, doc_id: Column) -> Column:
    """Order of the documents: equal texts are neighbours, ids order them."""
    return F.concat(*[F.lpad(F.hex(F.xxhash64(part)), 16, "0") for part in (text, doc_id)])


def find_boundaries(keys: DataFrame, shards: int, tolerance: float) -> list[str]:
    """Least key of each shard but the first, from counts over ``(key, size)``.

    At most ``shards`` key ranges are open in a round, each with 4096 counts.
    """
    total = keys.agg(F.sum("size")).first()[0]
    if not total:
        return []
    goals = {n: total * n / shards for n in range(1, shards)}
    open_ranges, bounds, digits = {"": (0, list(goals))}, {}, 0
    while open_ranges and digits < _KEY_DIGITS:
        chosen = keys if not digits else keys.where(F.substring("key", 1, digits).isin(list(open_ranges)))
        digits = min(digits + _DIGITS, _KEY_DIGITS)
        counts = (chosen.groupBy(F.substring("key", 1, digits).alias("range"))
                  .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect())
        following = {}
        for prefix, (before, waiting) in open_ranges.items():
            inside = sorted((row for row in counts if row["range"].startswith(prefix)), key=lambda row: row["range"])
            ends = list(accumulate((row["size"] for row in inside), initial=before))
            for n in waiting:
                at = max(min(bisect_left(ends, goals[n]), len(ends) - 1), 1)
                low, high, row = ends[at - 1], ends[at], inside[at - 1]
                after = inside[at]["range"] if at < len(inside) else row["range"] + "~"
                bounds[n] = row["range"] if goals[n] - low <= high - goals[n] else after
                if min(goals[n] - low, high - goals[n]) > tolerance * total / shards and row["rows"] > 1:
                    following.setdefault(row["range"], (low, []))[1].append(n)
        open_ranges = following
    return list(accumulate((bounds[n] for n in range(1, shards)), max))


def _shard_of(key: Column, bounds: list[str], first: int = 0) -> Column:
    """Binary search of the shard whose boundaries enclose the key."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    return F.when(key < bounds[middle], _shard_of(key, bounds[:middle], first)).otherwise(
        _shard_of(key, bounds[middle + 1:], first + middle + 1))


def assign_shards(rows: DataFrame, shards: int, tolerance: float = 0.002) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 within the shard) to rows with
    ``key`` and ``size``.  ``rows`` must be a written table: it is read for the
    counts and again for the exchange."""
    bounds = find_boundaries(rows, shards, tolerance)
    cells = rows.count() // (shards * _CELL_ROWS) + 1
    placed = (rows.withColumn("shard", _shard_of(F.col("key"), bounds))
              .withColumn("_cell", F.pmod(F.xxhash64("key"), F.lit(cells))))
    counts = placed.groupBy("shard", "_cell").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_cell", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("shard", "_cell").orderBy("key")
    return (placed.withColumn("_at", F.row_number().over(inside) - 1).join(starts, ["shard", "_cell"])
            .withColumn("slot", F.col("_start") + F.col("_at")).drop("_cell", "_at", "_start"))


def balanced_shards(docs: DataFrame, shards: int, tolerance: float = 0.002) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    A document weighs the UTF-8 bytes of its text (NULL: none) plus 8, for its
    id.  Shards hold near equal bytes; equal texts share a shard unless their
    group is larger than the tolerance.  Rows alike in text and id have one
    key and stay together.  Other columns are ignored; an empty table gives an
    empty result.
    """
    text = F.coalesce("text", F.lit(""))
    keys = docs.select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), sort_key(text, F.col("doc_id")).alias("key"))
    return assign_shards(stored(keys, "shard-keys"), shards, tolerance).drop("key")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    return (balanced_shards(corpus_table(spark, tables, "documents"), 24)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
                    F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard")))
