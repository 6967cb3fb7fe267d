"""Subword pieces against the sentencepiece library."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dealerflow.llm import pieces
from dealerflow.llm.queries import text_pieces
from dealerflow.llm.tokens import tokenizer_file
from tests.llm.rows import ODD, documents, prose


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel(tokenizer_file("piece_bpe_32k.model"))


def invented(seed: int) -> str:
    """Made-up text of words, repeated letters, runs of spaces and letters of many scripts."""
    rng = random.Random(seed)
    parts = ["  ", " ", "   ", "\n", "\t", "▁", "the ", "ing", "an", "ana", "a", "aa", "e", "er", "ere", "ss", "=", "==", "--", "7", "é", "é",
             "字", "漢", "😀", "і", "ї", "в", "\u0000", "<s>", "<0x0A>", ".", "://www.", "http", " ", "�", "นี้", "हिन्दी"]
    return "".join(rng.choices(parts, k=rng.randint(0, 60)))


def test_ids_and_texts_equal_the_library(model, library):
    texts = [invented(i) for i in range(3000)] + [prose(300, 1), " " * 700, "a" * 3001, "ab" * 2000, "=-" * 999 + " x",
                                                  "".join(random.Random(3).choices("abcdefghij", k=20_000)), "", " ", "\n"]
    for text, ids in zip(texts, model.encode(texts)):
        assert ids.tolist() == library.encode(text), text[:200]
        assert model.decode(ids.tolist()) == library.decode(ids.tolist())


def test_any_ids_decode_like_the_library(model, library):
    rng = random.Random(5)
    for _ in range(2000):
        ids = [rng.choice((rng.randrange(3, 259), rng.randrange(32_000), rng.randrange(3))) for _ in range(rng.randrange(8))]
        assert model.decode(ids) == library.decode(ids), ids


def test_forgotten_words_are_merged_again(library, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 300)
    model = pieces.PieceModel(tokenizer_file("piece_bpe_32k.model"))
    for i in range(40):
        text = prose(60, i % 7)
        assert model.encode([text, None])[0].tolist() == library.encode(text)
        assert len(model.known) <= 200


def test_tables_round_trip(spark, library, tmp_path):
    docs = documents(spark, ODD).withColumn("ids", F.lit("taken"))
    path = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_texts(docs, path)
    assert encoded.columns == ["doc_id", "lang", "source", "n_chars", "kept", "size", "row", "ids"]
    back = pieces.decode_ids(encoded, path).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in back) == sorted((str(i), text or "") for i, text in ODD)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {(r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for r in text_pieces(spark, str(tmp_path)).collect()}
    assert got == {(len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256((text or "").encode()).hexdigest())
                   for _, text in ODD for ids in [library.encode(text or "")]}
    assert pieces.encode_texts(docs.limit(0), path).count() == 0
