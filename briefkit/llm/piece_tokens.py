"""SentencePiece tokens of whole texts, for models of merge type (BPE).

Merging joins the best-scored neighbours of a text until none are left.  The same
tokens are found without merging everything: neighbours in a merged text always
stay apart when the two are merged on their own, and only one division of
a text has that property everywhere.  So the encoder takes the longest piece at
each place (an Aho-Corasick automaton lists them), checks it against the token
before by merging these two again, and steps back where nothing fits.  A bit per
position remembers the dead ends.

No piece joins certain characters, so a text falls into units that can be encoded
on their own; most units are words, and a process remembers those it has seen.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from briefkit.llm.common import corpus_table, small_batches

SPACE = "▁"          # stands for a space in pieces
_KNOWN_UNITS = 600_000    # units whose ids a Python process remembers
_KNOWN_PAIRS = 400_000
_LONGEST_KNOWN = 40
_IDS_AT_ONCE = 1 << 20
_UNKNOWN = " ⁇ "


class PieceModel(dict):
    """A SentencePiece merge model; as a mapping, it gives the ids of a unit as bytes."""

    def __init__(self, file: str):
        super().__init__()
        self.library = SentencePieceProcessor(model_file=file)
        ids = range(self.library.get_piece_size())
        names = [self.library.id_to_piece(i) for i in ids]
        self.bytes = {int(names[i][3:5], 16): i for i in ids if self.library.is_byte(i)}
        if len(self.bytes) < 256 or any(map(self.library.is_unused, ids)):
            raise ValueError("the model needs a piece for every byte and no unused pieces")
        self.pieces = {names[i]: i for i in ids
                       if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.pieces.items()}
        self.longer_pieces = ahocorasick.Automaton()  # with the number of characters after the first
        for piece, i in self.pieces.items():
            if len(piece) > 1:
                self.longer_pieces.add_word(piece, (len(piece) - 1, i))
        self.longer_pieces.make_automaton()
        self.apart: dict[tuple[int | None, int], bool] = {}
        self.control = np.array([self.library.is_control(i) for i in ids])
        self.unit = self._unit_pattern()
        self.text_of = self._texts(names)

    def _unit_pattern(self) -> re.Pattern:
        """Longest parts of a text between which no piece can reach.

        In most models no piece has a mark or a space after a letter, so marks open
        a unit and letters close it.  Characters of no longer piece stand alone.
        """
        pairs = {pair for piece in self.pieces for pair in zip(piece, piece[1:])}
        joined = {char for pair in pairs for char in pair}
        closing = {char for char in joined if char.isalpha()}
        while more := {after for before, after in pairs if before in closing} - closing:
            closing |= more
        opening = joined - closing
        spaces = "" if any(after == SPACE != before for before, after in pairs) else f"{SPACE}+"
        if spaces:
            opening -= {SPACE}
        first, last = (f"[{''.join(map(re.escape, sorted(chars)))}]" if chars else "(?!)" for chars in (opening, closing))
        return re.compile("|".join([*([f"{spaces}{first}*{last}*"] if spaces else []), f"{first}+{last}*", f"{last}+", "."]), re.DOTALL)

    def _texts(self, names: list[str]) -> pa.Array:
        """What each id stands for, then the same for the first token of a text, without its leading space."""
        whole = [names[i].replace(SPACE, " ").encode() for i in range(len(names))]
        for byte, i in self.bytes.items():
            whole[i] = bytes([byte])
        for i in range(len(names)):
            if self.library.is_control(i) or self.library.is_unknown(i):
                whole[i] = _UNKNOWN.encode() if self.library.is_unknown(i) else b""
        first = [text[1:] if name.startswith(SPACE) else text for name, text in zip(names, whole)]
        return pa.array(whole + first, pa.binary())

    def merged(self, text: str) -> list[str]:
        """``text`` merged step by step: the best-scored neighbours first, ties from the left."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(left + right, -np.inf) for left, right in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, left: str, right: str, key: tuple[int | None, int]) -> bool:
        if len(self.apart) >= _KNOWN_PAIRS:
            self.apart.clear()
        answer = self.apart[key] = self.merged(left + right) == [part for part in (left, right) if part]
        return answer

    def tokens(self, unit: str) -> list[tuple[int, int]]:
        """Begin and piece id of each token; characters that are no piece have a negative id."""
        size = len(unit)
        longer: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]  # from each place, shortest first
        for last, match in self.longer_pieces.iter(unit):
            longer[last - match[0]].append(match)
        found, dead = [], bytearray(size // 8 + 1)
        at, before, begin, untried = 0, None, 0, [len(longer[0])]
        while at < size:
            left = untried[-1]
            while left >= 0:
                left -= 1
                if left >= 0:
                    reach, piece = longer[at][left]
                else:
                    reach, piece = 0, self.pieces.get(unit[at], -1 - ord(unit[at]))
                end = at + reach + 1
                if dead[end >> 3] >> (end & 7) & 1:
                    continue
                fits = self.apart.get((before, piece))
                if fits is None:
                    fits = self._stay_apart(unit[begin:at], unit[at:end], (before, piece))
                if fits:
                    break
            else:
                dead[at >> 3] |= 1 << (at & 7)
                untried.pop()
                at, _ = found.pop()
                begin, before = found[-1] if found else (0, None)
                continue
            untried[-1] = left
            found.append((at, piece))
            begin, at, before = at, end, piece
            untried.append(len(longer[at]))
        return found

    def __missing__(self, unit: str) -> bytes:
        ids = []
        for _, piece in self.tokens(unit):
            ids += [piece] if piece >= 0 else [self.bytes[byte] for byte in chr(-1 - piece).encode()]
        data = np.array(ids, np.int32).tobytes()
        if len(self) < _KNOWN_UNITS and len(unit) <= _LONGEST_KNOWN:
            self[unit] = data
        return data

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as 32-bit numbers."""
        return b"".join(map(self.__getitem__, self.unit.findall(self.library.normalize(text))))

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        """Texts of the ids between each of ``starts`` and the next."""
        ids = ids.astype(np.int64)
        begins, ends = starts[:-1], starts[1:]
        while len(begins):  # control tokens do not count as the first one
            begins, ends = begins[begins < ends], ends[begins < ends]
            control = self.control[ids[begins]]
            ids[begins[~control]] += len(self.control)
            begins, ends = begins[control] + 1, ends[control]
        parts = self.text_of.take(pa.array(ids))
        _, ends, data = parts.buffers()
        ends = np.frombuffer(ends, np.int32)[starts]
        texts = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(ends), data])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode(errors="each-byte") for text in texts.to_pylist()], pa.string())


codecs.register_error("each-byte", lambda error: ("�" * (error.end - error.start), error.end))


@lru_cache(maxsize=1)
def piece_model(file: str) -> PieceModel:
    return PieceModel(file)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, ids)``: every text as the ids of the model's tokens, without begin or end ids.

    NULL and empty texts have no ids.  Repeated rows stay repeated, other
    columns are ignored, and an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in small_batches(batches):
            parts = [model.encode(text) if text else b"" for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, parts)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``text`` instead of ``ids``.  NULL ids stand for an empty text;
    bytes that are no valid text become replacement characters."""
    kept = [name for name in encoded.columns if name not in ("ids", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in batches:
            counts = pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            cuts = np.flatnonzero(np.diff(np.cumsum(counts) // _IDS_AT_ONCE)) + 1
            for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                some = batch.slice(begin, end - begin)
                starts = np.concatenate([[0], np.cumsum(counts[begin:end])])
                texts = model.decode(some.column("ids").flatten().to_numpy(zero_copy_only=False), starts)
                yield pa.RecordBatch.from_arrays([*(some.column(name) for name in kept), texts], [*kept, "text"])

    fields = [f"`{name}` {encoded.schema[name].dataType.simpleString()}" for name in kept]
    return encoded.select(*kept, "ids").mapInArrow(run, ", ".join([*fields, "text string"]))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded and decoded again, with checksums of the ids and the decoded text."""
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    encoded = encode_documents(corpus_table(spark, tables, "documents"), default_model()).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), "ids")
    return decode_documents(encoded, default_model()).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
