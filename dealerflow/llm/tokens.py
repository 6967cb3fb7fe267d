"""Token ids of texts, through a bounded memory of words.

For a tokenizer whose tokens never span white space, a text's ids are its words' ids
in a row, and most words of a text have been met before.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

#: Words remembered by one Python worker, about 200 bytes each, and as many met before them.
REMEMBERED = 300_000
#: Texts whose words are looked up together.
TOGETHER = 200
#: Below this code point letters have no parts that other letters could join.
LATIN = 0x250
_ENDS = b".,;:!?*$%&#|()\""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, or in the folder that TOKENIZER_DIR names.  Workers need the same path."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts by ``tokenizer``; ids are unsigned 32-bit numbers.

    New words go through the tokenizer's normalizer, splitter and model one by one,
    which is several times faster than encoding them as texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = self.tokenizer = Tokenizer.from_file(path)
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.tokenize = tokenizer.model.tokenize
        self.wide = tokenizer.get_vocab_size() > 1 << 16
        #: Whether letters are never split and change one by one, whatever stands beside them.
        self.plain = self.normalize("Ab") == "ab" and [piece for piece, _ in self.split("ab")] == ["ab"]
        latin = {c: [piece for piece, _ in self.split(self.normalize(c))] for c in map(chr, range(LATIN)) if c.isalpha()} if self.plain else {}
        self.latin = {ord(c): pieces[0] for c, pieces in latin.items() if len(pieces) == 1}
        #: Letters that change into a letter and a mark, which is split off.
        self.parted = {c for c, pieces in latin.items() if len(pieces) > 1}
        added = tokenizer.get_added_tokens_decoder().values()
        self.added = [token.content for token in added if not token.normalized]
        self.added_later = [token.content for token in added if token.normalized]
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}

    def _has_added(self, text: str) -> bool:
        """Whether ``text`` holds a token that the tokenizer finds before it splits words."""
        if any(token in text for token in self.added):
            return True
        return bool(self.added_later) and any(token in self.normalize(text) for token in self.added_later)

    def _stays_letters(self, word: str) -> bool:
        """Whether the tokenizer takes ``word`` for nothing but letters, so that marks behind it stand alone."""
        if not word.isalpha():
            return False
        return self.parted.isdisjoint(word) if ord(max(word)) < LATIN else self.normalize(word).isalpha()

    def _ids(self, word: str) -> bytes:
        if self.plain and word.isalpha() and ord(max(word)) < LATIN and self.parted.isdisjoint(word):
            return array("I", [token.id for token in self.tokenize(word.translate(self.latin))]).tobytes()
        pieces = [piece for piece, _ in self.split(self.normalize(word))]
        return array("I", [token.id for piece in pieces for token in self.tokenize(piece)]).tobytes()

    def _meet(self, words: set[bytes]) -> None:
        """Know all ``words``: letters followed by punctuation share one entry for the letters."""
        if len(self.known) + len(words) > REMEMBERED:
            self.known, self.before = {}, self.known
        known, before = self.known, self.before
        for word in [word for word in words if word not in known]:
            if word in before:
                known[word] = before[word]
                continue
            core = word.rstrip(_ENDS)
            end = word[len(core):]
            if end and self.plain and self._stays_letters(core.decode()):
                core = core.lower()
                for part in (core, end):
                    if part not in known:
                        known[part] = self._ids(part.decode())
                known[word] = known[core] + known[end]
            else:
                lower = word.lower() if self.plain else word
                if lower not in known:
                    known[lower] = self._ids(lower.decode())
                known[word] = known[lower]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; none for a null text."""
        texts = list(texts)
        for first in range(0, len(texts), TOGETHER):
            some = [text or "" for text in texts[first:first + TOGETHER]]
            split = [None if self._has_added(text) else text.encode().split() for text in some]
            self._meet(set().union(*filter(None, split)))
            for text, words in zip(some, split):
                if words is None:
                    yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
                else:
                    yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype="<u4")

    def packed(self, ids: np.ndarray) -> bytes:
        return ids.astype("<u4" if self.wide else "<u2").tobytes()

    @staticmethod
    def crc32(ids: np.ndarray) -> int:
        return zlib.crc32(ids.astype("<u4", copy=False))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder for each file and Python process."""
    return WordEncoder(path)
