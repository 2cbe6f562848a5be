"""Exact deduplication with Grace hashing.

Texts are divided by a hash into parts (Spark's shuffle files), and each part
is resolved by a hash table that compares complete texts and holds a bounded
amount of them.  Texts that find the table full are written out and divided
again by another hash, until nothing is left over.

Copies are first combined where they are read, with the same bounded table, so
a text that a third of all rows share moves once per reading task, not per row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from briefkit.llm.common import corpus_table, stored

TABLE_BYTES = 48 << 20


def _tally(table: dict[bytes, list], text: bytes, top, rows: int) -> None:
    entry = table.get(text)
    if entry is None:
        table[text] = [top, rows]
    else:
        entry[1] += rows
        if top is not None and (entry[0] is None or top > entry[0]):
            entry[0] = top


def _rows(items: list, id_type: pa.DataType, digest: bool) -> pa.RecordBatch:
    texts = [text for text, _ in items]
    return pa.RecordBatch.from_arrays(
        [pa.array([None if digest else text for text in texts], pa.binary()),
         pa.array([hashlib.sha256(text).hexdigest() if digest else None for text in texts], pa.string()),
         pa.array([entry[0] for _, entry in items], id_type), pa.array([entry[1] for _, entry in items], pa.int64())],
        ["content", "text_sha256", "keep_id", "group_size"])


def _in_slices(items: list, id_type: pa.DataType, digest: bool, most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    begin, size = 0, 0
    for at, (text, _) in enumerate(items):
        size += len(text)
        if size > most:
            yield _rows(items[begin:at + 1], id_type, digest)
            begin, size = at + 1, 0
    if begin < len(items):
        yield _rows(items[begin:], id_type, digest)


def _entries(batch: pa.RecordBatch) -> Iterator[tuple]:
    for at in range(0, batch.num_rows, 1000):
        part = batch.slice(at, 1000)
        yield from zip(*(part.column(name).to_pylist() for name in ("content", "keep_id", "group_size")))


def content_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``(text_sha256, keep_id, group_size)``: one row per different text, with
    the largest ``doc_id`` that has it and the number of rows that do."""
    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held, id_type = {}, 0, None
        for batch in batches:
            id_type = batch.schema.field("keep_id").type
            for text, top, rows in _entries(batch):
                held += 0 if text in table else len(text)
                _tally(table, text, top, rows)
                if held > table_bytes:
                    yield from _in_slices(list(table.items()), id_type, digest=False)
                    table, held = {}, 0
        if table:
            yield from _in_slices(list(table.items()), id_type, digest=False)

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held, id_type = {}, 0, None
        for batch in batches:
            id_type = batch.schema.field("keep_id").type
            left = []
            for text, top, rows in _entries(batch):
                if held <= table_bytes or text in table:
                    held += 0 if text in table else len(text)
                    _tally(table, text, top, rows)
                else:
                    left.append((text, [top, rows]))
            yield from _in_slices(left, id_type, digest=False)
        yield from _in_slices(list(table.items()), id_type, digest=True)

    schema = f"content binary, text_sha256 string, keep_id {docs.schema['doc_id'].dataType.simpleString()}, group_size bigint"
    texts = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("content"),
                        F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))
    total = texts.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    rest, found, division = texts.mapInArrow(combine, schema), None, 0
    while True:
        parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * total // table_bytes + 1)
        divided = rest.repartition(parts, F.xxhash64("content", F.lit(division)))
        resolved = stored(divided.mapInArrow(resolve, schema), "exact-dedup")
        done = resolved.where("content is null").drop("content")
        found = done if found is None else found.unionByName(done)
        rest, division = resolved.where("content is not null"), division + 1
        total = rest.agg(F.sum(F.octet_length("content"))).first()[0]
        if total is None:
            return found


def mark_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Every row of ``docs`` with ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts (NULL counts as empty) the row with the largest ``doc_id``
    is kept.  Where that row is repeated, or no row of the group has an id,
    one of the equal rows is kept.  Columns of ``docs`` with the names added here are replaced.
    An empty table gives an empty result.
    """
    added = ["text_sha256", "keep_id", "group_size", "kept"]
    named = docs.drop(*added).withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    marked = named.join(content_groups(docs, table_bytes), "text_sha256")
    # One key of text and id spreads the rows of a large group over all tasks.
    alike = Window.partitionBy(F.concat_ws(" ", "text_sha256", F.col("doc_id").cast("string"))).orderBy(F.lit(0))
    return marked.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(alike) == 1))


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, the row that stays of all rows with the same text."""
    return (mark_exact_duplicates(corpus_table(spark, tables, "documents"))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))
