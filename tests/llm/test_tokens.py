"""Token ids of words against the tokenizers library."""

from __future__ import annotations

import random

from dealerflow.llm import tokens
from dealerflow.llm.tokens import WordEncoder, tokenizer_file

#: Made up: words, marks and letters that change when written small or composed, and tokens of the model itself.
PARTS = ["İ", "İstanbul", "Σ", "ß", "ŉ", "ǅ", "K", "é", "é", "क़", "क़", "יִ", "̇", "fi", "ﬁ", "Straße", "IT'S", "we'll", "12", "²", "...", "!",
         ")", " ", " ", "\n", " ", " ", " ", "<|", "|>", "<|endoftext|>", "<|STARTOFTEXT|>", "<|startoftext|>", "漢字", "в", "😀", "Hello", "wörld"]


def test_ids_equal_the_tokenizer():
    encoder = WordEncoder(tokenizer_file("word_bpe_49k.json"))
    rng = random.Random(4)
    texts = ["one <|endoftext|> two", "İstanbul", "İ.", "क़!", *("".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(6000))]
    texts += ["".join(rng.choices([p for p in PARTS if "|" not in p], k=12)) for _ in range(6000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    monkeypatch.setattr(tokens, "TOGETHER", 2)
    encoder = WordEncoder(tokenizer_file("word_bpe_49k.json"))
    texts = [" ".join(f"word{random.Random(i).randrange(90)}." for _ in range(40)) for i in range(60)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
