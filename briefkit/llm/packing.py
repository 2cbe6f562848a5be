"""Packing documents into training sequences of a fixed length.

Documents are tokenised and cut into pieces no longer than a sequence.  The
pieces are dealt at random into groups of bounded size, and each group is
packed on its own by first-fit decreasing: longest piece first, each into the
first sequence with room.  A tournament tree over the free room finds that
sequence in logarithmic time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from briefkit.llm.common import corpus_table, small_batches, split_words, stored

SEQUENCE = 2048
DOCUMENT_END = 1
GROUP_PIECES = 8_000
_BATCH_BYTES = 4 << 20
_WORDS_AT_ONCE = 2000
_KNOWN_WORDS = 300_000    # words whose ids a Python process remembers
_BETWEEN = "\0"


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Tokenizer.from_file(path)


def _word_ids(words: list[str], tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in one array, and the number of ids of each word.

    Encoding many words as one text costs half of encoding them singly.  A
    character that texts hardly ever hold stands between them; should a word hold it, that
    block is encoded word by word.
    """
    mark = tokenizer.encode(_BETWEEN, add_special_tokens=False).ids
    flat, lengths = [], []
    for at in range(0, len(words), _WORDS_AT_ONCE):
        some = words[at:at + _WORDS_AT_ONCE]
        ids = np.array(tokenizer.encode_batch_fast([f" {_BETWEEN} ".join([*some, ""])], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(ids == mark[0])
        if len(mark) == 1 and len(ends) == len(some):
            flat.append(np.delete(ids, ends))
            lengths.append(np.diff(ends, prepend=-1) - 1)
        else:
            single = [code.ids for code in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            flat.append(np.array([i for word in single for i in word], np.uint32))
            lengths.append(np.array([len(word) for word in single], np.int64))
    return np.concatenate([np.zeros(0, np.uint32), *flat]), np.concatenate([np.zeros(0, np.int64), *lengths])


@lru_cache(maxsize=1)
def _known_words(path: str) -> dict[str, bytes]:
    """Ids of words that earlier batches and tasks of this process have encoded."""
    return {}


def _remembered_ids(words: list[str], tokenizer: Tokenizer, known: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """As ``_word_ids``, but only words that are not ``known`` are encoded."""
    parts = list(map(known.get, words))
    new = [at for at, part in enumerate(parts) if part is None]
    ids, lengths = _word_ids([words[at] for at in new], tokenizer)
    data, ends = ids.tobytes(), 4 * np.cumsum(lengths)
    for at, begin, end in zip(new, (ends - 4 * lengths).tolist(), ends.tolist()):
        parts[at] = data[begin:end]
    if len(known) < _KNOWN_WORDS:
        known.update((words[at], parts[at]) for at in new if len(words[at]) < 50)
    return np.frombuffer(b"".join(parts), np.uint32), np.fromiter(map(len, parts), np.int64, len(parts)) // 4


def token_ids(texts: pa.Array, tokenizer: Tokenizer, known: dict[str, bytes] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, each text closed by the end id, and where each text begins.

    The tokenizer splits at white space and drops it, so a text's ids are those
    of its words, and each distinct word is encoded once.
    """
    offsets, words = split_words(texts)
    words = words.dictionary_encode()
    flat, lengths = _remembered_ids(words.dictionary.to_pylist(), tokenizer, {} if known is None else known)
    flat, lengths = np.append(np.uint32(DOCUMENT_END), flat), np.append(1, lengths)
    codes = np.insert(words.indices.to_numpy().astype(np.int64) + 1, offsets[1:], 0)
    ends = np.concatenate([[0], np.cumsum(lengths[codes])])
    places = np.repeat((np.cumsum(lengths) - lengths)[codes] - ends[:-1], lengths[codes]) + np.arange(ends[-1])
    return flat[places], ends[offsets + np.arange(len(offsets))]


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, longest: int = SEQUENCE) -> DataFrame:
    """``(doc_id, start, length, doc_tokens, ids)``: every document cut into pieces of
    at most ``longest`` ids; ``ids`` holds little-endian unsigned 32-bit numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = _tokenizer(tokenizer_file), _known_words(tokenizer_file)
        for batch in small_batches(batches, _BATCH_BYTES):
            ids, starts = token_ids(batch.column("text"), tokenizer, known)
            tokens = np.diff(starts)
            pieces = -(-tokens // longest)
            owner = np.repeat(np.arange(len(tokens)), pieces)
            start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * longest
            length = np.minimum(tokens[owner] - start, longest)
            edges = np.append(starts[owner] + start, starts[-1]).astype(np.int32) * 4
            data = pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(edges), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)), pa.array(start), pa.array(length), pa.array(tokens[owner]), data],
                ["doc_id", "start", "length", "doc_tokens", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, ids binary")


def first_fit_decreasing(lengths: np.ndarray, room: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length; none may exceed ``room``."""
    leaves = 1 << max(len(lengths) - 1, 1).bit_length()
    free = [room] * (2 * leaves)  # node n holds the most room below it; its children are 2n and 2n + 1
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        bins[item], offsets[item] = node - leaves, room - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            most = max(free[2 * node], free[2 * node + 1])
            if free[node] == most:
                break
            free[node] = most
    return bins, offsets


def pack(pieces: DataFrame, room: int = SEQUENCE, group_pieces: int = GROUP_PIECES, seed: int = 11) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` with a ``length``.

    Groups are drawn by a seeded hash of document and start, so a rerun packs alike.
    Pieces that agree in these would all share a group; a group that grows too large
    by them is split by a random number written with each piece.
    """
    pieces = stored(pieces.withColumn("draw", F.rand(seed)), "packing-pieces")
    groups = pieces.count() // group_pieces + 1
    hashed = pieces.withColumn("group", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start", "length"), F.lit(groups)))
    parts = hashed.groupBy("group").agg(F.expr(f"count(1) div {2 * group_pieces} + 1").alias("parts")).where("parts > 1")
    dealt = (hashed.join(parts, "group", "left")
             .withColumn("group", F.col("group") + groups * F.coalesce(F.floor(F.col("draw") * F.col("parts")), F.lit(0))).drop("draw", "parts"))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        bins, offsets = first_fit_decreasing(table["length"].to_numpy(), room)
        sequence = (table["group"].to_numpy() << 32) + bins
        return table.drop(["group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offsets))

    fields = [f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.drop("draw").schema]
    return dealt.groupBy("group").applyInArrow(run, ", ".join([*fields, "sequence_id bigint", "offset bigint"]))


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pieces of all ``docs`` with their place in a sequence and their ``ids``.

    NULL and empty texts are the end id alone.  Repeated rows are packed as
    often as they occur, other columns are ignored, and an empty table gives an empty result.
    """
    return pack(tokenised_pieces(docs, tokenizer_file))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    pieces = tokenised_pieces(corpus_table(spark, tables, "documents"), default_tokenizer())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
