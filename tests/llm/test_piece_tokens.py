"""The encoder and decoder against the library that defines the model."""

import hashlib
import os
import random

import numpy as np
import pytest

from briefkit.llm import piece_tokens
from briefkit.llm.piece_tokens import piece_model

ODD_TEXTS = ["", " ", "a", "  a  b ", "▁a", "▁▁▁ b", "\t x\n\ny", "ﬁ ½ ①", "é é", "a\0b", "　x y", "😀🏳️‍🌈", "a" * 99,
             "<s> hello </s> <unk> <0x41>", "\r\n", " " * 57, "x" + " " * 33 + "y", "====----====", "ab" * 500, "ist.Er", "zu:Hause,nicht"]


@pytest.fixture(scope="module")
def model():
    return piece_model(piece_tokens.default_model())


def ids_of(model, text):
    return np.frombuffer(model.encode(text), np.int32).tolist()


def decoded(model, ids):
    return model.decode(np.array(ids, np.int32), np.array([0, len(ids)]))[0].as_py()


def random_texts(model, count):
    draw, names = random.Random(3), list(model.pieces)
    alphabets = ["ab \n▁éin tео的是 ", "aeinrst", "ab", " .,-x1"]
    for i in range(count):
        yield "".join(draw.choice(names) for _ in range(draw.randint(1, 6)))
        yield "".join(draw.choice(alphabets[i % 4]) for _ in range(draw.randint(1, 40)))
        yield "".join(chr(draw.choice([draw.randint(32, 126), draw.randint(160, 0x2fff), draw.randint(0x4e00, 0x5000)])) for _ in range(12))


def test_ids_and_texts_equal_those_of_the_library(model):
    for text in [*ODD_TEXTS, *random_texts(model, 1500)]:
        expected = model.library.encode(text)
        assert ids_of(model, text) == expected, text
        assert decoded(model, expected) == model.library.decode(expected), text


def test_long_text_without_spaces(model):
    text = "".join(random.Random(5).choice("enrstai") for _ in range(40_000))
    assert ids_of(model, text) == model.library.encode(text)


def test_any_ids_decode_as_in_the_library(model):
    draw = random.Random(4)
    for _ in range(2000):
        ids = [draw.choice([draw.randint(0, 262), draw.randint(0, 31_999)]) for _ in range(draw.randint(1, 9))]
        assert decoded(model, ids) == model.library.decode(ids), ids


def test_memory_of_pairs_can_be_dropped_at_any_time(model, monkeypatch):
    monkeypatch.setattr(piece_tokens, "_KNOWN_PAIRS", 3)
    monkeypatch.setattr(piece_tokens, "_KNOWN_UNITS", 0)
    own = piece_tokens.PieceModel(piece_tokens.default_model())
    for text in random_texts(own, 50):
        assert ids_of(own, text) == own.library.encode(text)


def test_documents_come_back_whole(spark, odd_documents, odd_rows, model):
    file = piece_tokens.default_model()
    encoded = piece_tokens.encode_documents(odd_documents, file)
    rows = sorted(((row.doc_id or -1), tuple(row.ids)) for row in encoded.collect())
    assert rows == sorted(((doc_id or -1), tuple(model.library.encode(text or ""))) for doc_id, text, *_ in odd_rows)
    back = sorted(((row.doc_id or -1), row.text) for row in piece_tokens.decode_documents(encoded, file).collect())
    assert back == sorted(((doc_id or -1), text or "") for doc_id, text, *_ in odd_rows)


def test_checksums_of_the_whole_table(spark, model):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    found = piece_tokens.round_trip(spark, tables).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = model.library.encode(texts[row.doc_id])
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(model.library.decode(ids).encode()).hexdigest()


def test_no_documents(no_documents):
    file = piece_tokens.default_model()
    assert piece_tokens.decode_documents(piece_tokens.encode_documents(no_documents, file), file).count() == 0
