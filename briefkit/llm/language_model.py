"""Scoring texts by a bigram model with deleted interpolation.

The probability of a word after another mixes the maximum-likelihood estimates
of the pair and of the word with a uniform share for unseen words.  How far the
pair can be trusted depends on how often its first word was seen, so there is
one set of weights per power of two of that count.  The weights come from
expectation-maximisation over a tenth of the training texts, whose own counts
are deleted from the estimates meanwhile.

Counts cover the whole corpus and fit no single machine.  Texts are cut into
chunks; each chunk asks for the counts of its distinct words and pairs in
sorted blocks, one block per range of keys, and gets the totals back in the
same order.  A range therefore sees a key once per chunk, not once per token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briefkit.llm.common import corpus_table, split_words, stored

FOLDS = 10                # fold 0 is never learned from, fold 1 also sets the weights
CHUNK_BYTES = 8 << 20
KEYS_PER_RANGE = 2_000_000
_END = "\n"               # ends a text and precedes its first word; no word contains it
_STEPS = 4                # estimates are tallied in quarters of a power of two
_NONE = -10_000           # tally of an estimate of zero


def _pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).tobytes())


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def _chunks(docs: DataFrame) -> DataFrame:
    """Tokenised texts, many to a row; all texts of a row have the same role."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            folds = np.minimum(batch.column("fold").to_numpy(), 2)
            for role in range(3):
                rows = np.flatnonzero(folds == role)
                part = np.cumsum(sizes[rows]) // CHUNK_BYTES
                for chosen in np.split(rows, np.flatnonzero(np.diff(part)) + 1) if len(rows) else []:
                    some = batch.take(pa.array(chosen))
                    offsets, words = split_words(some.column("text"), lower=True)
                    words = words.dictionary_encode()
                    hashes = np.array([xxhash.xxh64_intdigest(word) for word in [_END, *words.dictionary.to_pylist()]], np.uint64)
                    tokens = np.insert(words.indices.to_numpy().astype(np.uint32) + 1, offsets[1:], 0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number]), pa.array([role], pa.int32()), pa.array([len(tokens)]),
                         pa.array([some.column("doc_id").to_pylist()], pa.list_(some.schema.field("doc_id").type)),
                         pa.array([_pack(tokens)]), pa.array([hashes.tobytes()])],
                        ["chunk", "role", "n_tokens", "doc_ids", "tokens", "hashes"])
                    number += 1

    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(FOLDS)).cast("int")
    return docs.select("doc_id", "text", fold.alias("fold")).mapInArrow(
        encode, f"chunk bigint, role int, n_tokens bigint, doc_ids array<{id_type}>, tokens binary, hashes binary")


def _keys(tokens: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Key of each distinct word (even) and of each token's pair (odd)."""
    now, before = hashes[tokens], hashes[np.concatenate([[0], tokens[:-1]]).astype(np.int64)]
    mixed = before * np.uint64(0x9E3779B97F4A7C15) + now
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return hashes & ~np.uint64(1), mixed | np.uint64(1)


def _key_ranges(keys: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the key ranges that sorted ``keys`` fall into, and where each begins, with the end.

    Ranges without keys are left out: in a huge corpus there are more ranges
    than a chunk has keys.
    """
    owner = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    numbers, starts = np.unique(owner, return_index=True)
    return numbers.astype(np.int64), np.append(starts, len(keys))


def _corpus_counts(chunks: DataFrame, ranges: int) -> DataFrame:
    """Per chunk and key range: corpus counts ``learned`` and ``deleted`` of the
    chunk's distinct keys in sorted order, and once per range its number of words."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_pylist():
                tokens, hashes = _unpack(chunk["tokens"], np.uint32), np.frombuffer(chunk["hashes"], np.uint64)
                words, pairs = _keys(tokens, hashes)
                keys, counts = np.unique(pairs, return_counts=True)
                keys = np.concatenate([words, keys])
                counts = np.concatenate([np.bincount(tokens, minlength=len(words)), counts])
                keys, place = np.unique(keys, return_inverse=True)
                counts = np.bincount(place, counts).astype(np.int64)
                numbers, bounds = _key_ranges(keys, ranges)
                spans = list(zip(bounds[:-1], bounds[1:]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers), pa.array([chunk["chunk"]] * len(numbers)), pa.array([chunk["role"]] * len(numbers), pa.int32()),
                     pa.array([keys[a:b].tobytes() for a, b in spans]), pa.array([_pack(counts[a:b]) for a, b in spans])],
                    ["range", "chunk", "role", "keys", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        blocks = table.select(["keys", "counts"]).to_pylist()
        roles = table["role"].to_pylist()
        asked = [np.frombuffer(block["keys"], np.uint64) for block in blocks]
        counts = [_unpack(block["counts"], np.int64) for block in blocks]
        keys, place = np.unique(np.concatenate(asked), return_inverse=True)
        role = np.repeat(roles, [len(block) for block in asked])
        counts = np.concatenate(counts)
        learned = np.bincount(place, counts * (role > 0), len(keys)).astype(np.int64)
        deleted = np.bincount(place, counts * (role == 1), len(keys)).astype(np.int64)
        ends = np.cumsum([len(block) for block in asked])[:-1]
        known = int(np.count_nonzero(learned[(keys & np.uint64(1)) == 0]))
        return pa.table({
            "chunk": table["chunk"], "range": table["range"], "role": table["role"],
            "learned": pa.array([_pack(part) for part in np.split(learned[place], ends)], pa.binary()),
            "deleted": pa.array([_pack(part) if role == 1 else None for part, role in zip(np.split(deleted[place], ends), roles)], pa.binary()),
            "n_words": pa.array([known] + [0] * (len(blocks) - 1))})

    asked = chunks.mapInArrow(ask, "range bigint, chunk bigint, role int, keys binary, counts binary")
    return asked.groupBy("range").applyInArrow(
        answer, "chunk bigint, range bigint, role int, learned binary, deleted binary, n_words bigint")


def _token_counts(chunk: dict, answers: pa.Table, deleted: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of a chunk with the corpus counts of each token's pair, first word and word."""
    tokens, hashes = _unpack(chunk["tokens"], np.uint32), np.frombuffer(chunk["hashes"], np.uint64)
    answers = answers.sort_by("range")
    counts = np.concatenate([_unpack(part, np.int64) for part in answers["learned"].to_pylist()])
    if deleted:
        counts = counts - np.concatenate([_unpack(part, np.int64) for part in answers["deleted"].to_pylist()])
    words, pairs = _keys(tokens, hashes)
    keys = np.unique(np.concatenate([words, pairs]))
    of_word = counts[np.searchsorted(keys, words)]
    word = of_word[tokens]
    first = np.concatenate([of_word[:1], word[:-1]])
    return tokens, counts[np.searchsorted(keys, pairs)], first, word


def _level(seen: np.ndarray) -> np.ndarray:
    """Bucket of a count: 0, then one per power of two."""
    return np.frexp(seen.astype(np.float64))[1]


def _estimates(pair: np.ndarray, first: np.ndarray, word: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    return pair / np.maximum(first, 1), word / max(total, 1)


def learn_weights(tallies: np.ndarray, uniform: float, rounds: int = 60) -> np.ndarray:
    """Mixture weights ``[level, (pair, word, uniform)]`` from rows of (level,
    log2 pair estimate, log2 word estimate, count), by expectation-maximisation.

    A level with little evidence leans on the weights of all levels together.
    """
    def fit(rows: np.ndarray, prior: np.ndarray) -> np.ndarray:
        parts = np.stack([np.exp2(rows[:, 1] / _STEPS) * (rows[:, 1] > _NONE), np.exp2(rows[:, 2] / _STEPS) * (rows[:, 2] > _NONE),
                          np.full(len(rows), uniform)], 1)
        weights = prior / prior.sum()
        for _ in range(rounds):
            mixed = parts * weights
            weights = prior + (mixed / mixed.sum(1, keepdims=True) * rows[:, 3:]).sum(0)
            weights = weights / weights.sum()
        return weights

    overall = fit(tallies, np.ones(3))
    return np.stack([fit(tallies[tallies[:, 0] == level], 10 * overall) for level in range(65)])


def score_texts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``, both log10 probabilities.

    The model learns from documents whose CRC-32 of the id, as text, is not
    divisible by 10; the others are ``held_out``, and so are documents without
    an id.  NULL and empty texts hold the end of a text alone.  Words are
    lower-cased in A-Z.  Repeated rows count and stay repeated, other columns
    are ignored, and an empty table gives an empty result.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    chunks = stored(_chunks(docs), "lm-chunks")
    tokens, total, deleted = (int(n or 0) for n in chunks.agg(
        F.sum("n_tokens"), F.sum(F.when(F.col("role") > 0, F.col("n_tokens"))), F.sum(F.when(F.col("role") == 1, F.col("n_tokens")))).first())
    counts = stored(_corpus_counts(chunks, tokens // KEYS_PER_RANGE + 1), "lm-counts")
    words = int(counts.agg(F.sum("n_words")).first()[0] or 0)

    def tally(key, left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        for chunk in left.to_pylist():
            _, pair, first, word = _token_counts(chunk, right, deleted=True)
            with np.errstate(divide="ignore"):
                logs = [np.where(part > 0, np.rint(_STEPS * np.log2(part)), _NONE)
                        for part in _estimates(pair, first, word, total - deleted)]
            rows.append(np.stack([_level(first), *logs], 1).astype(np.int64))
        cells, n = np.unique(np.concatenate(rows), axis=0, return_counts=True)
        return pa.table({"level": cells[:, 0], "pair": cells[:, 1], "word": cells[:, 2], "n": n})

    def by_chunk(role: int | None) -> tuple:
        parts = [table if role is None else table.where(F.col("role") == role) for table in (chunks, counts.drop("n_words"))]
        return parts[0].groupBy("chunk").cogroup(parts[1].groupBy("chunk"))

    cells = (by_chunk(1).applyInArrow(tally, "level bigint, pair bigint, word bigint, n bigint")
             .groupBy("level", "pair", "word").agg(F.sum("n").alias("n")).toPandas().to_numpy(np.float64))
    weights, uniform = learn_weights(cells.reshape(-1, 4), 1 / (words + 1)), 1 / (words + 1)

    def score(key, left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for chunk in left.to_pylist():
            tokens, pair, first, word = _token_counts(chunk, right, deleted=False)
            by_pair, by_word = _estimates(pair, first, word, total)
            mix = weights[_level(first)]
            logs = np.log10(mix[:, 0] * by_pair + mix[:, 1] * by_word + mix[:, 2] * uniform)
            base = np.log10((word + 0.1) / (total + 0.1 * (words + 1)))
            starts = np.concatenate([[0], np.flatnonzero(tokens == 0)[:-1] + 1])
            count = len(starts)
            out.append(pa.table({
                "doc_id": pa.array(chunk["doc_ids"], left.schema.field("doc_ids").type.value_type), "held_out": [chunk["role"] == 0] * count,
                "n_tokens": np.diff(np.append(starts, len(tokens))), "n_known": np.add.reduceat((word > 0).astype(np.int64), starts),
                "train_tokens": np.full(count, total), "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(logs, starts)}))
        return pa.concat_tables(out)

    return by_chunk(None).applyInArrow(
        score, f"doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model score of every document, with the unigram baseline."""
    return score_texts(corpus_table(spark, tables, "documents"))
