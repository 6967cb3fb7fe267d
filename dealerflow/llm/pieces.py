"""Encoding of texts into the subword pieces of a SentencePiece model, and back.

Byte-pair merging joins, again and again, the two neighbours in a text whose joint piece
ranks best.  No piece crosses from one word into the next, so words are merged by
themselves, all new words of a batch at once: their symbols lie in one flat array, and
each round finds the best pair of every word, joins it wherever that is what merging
one by one would do, and closes the gaps, until no word has a pair left.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from dealerflow.llm.text import together

#: Stands for a space in pieces.
SPACE = "▁"
#: Characters of the words that one Python worker remembers, and as many of words met before them.
REMEMBERED = 2_000_000
#: Pairs of letters below this code point are looked up in a square table.
LATIN = 0x250
_NONE = np.int64(1 << 40)

codecs.register_error("each byte", lambda error: ("�" * (error.end - error.start), error.end))


class PieceModel:
    """A byte-pair SentencePiece model with byte fallback that leaves texts as they are."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules, kinds = model.normalizer_spec, model.SentencePiece.Type
        self.names = [piece.piece for piece in model.pieces]
        kind = [piece.type for piece in model.pieces]
        joined = {name: i for i, name in enumerate(self.names) if kind[i] == kinds.NORMAL}
        if (model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not rules.escape_whitespaces
                or {kinds.UNUSED, kinds.USER_DEFINED} & set(kind) or any(SPACE in name.lstrip(SPACE) for name in joined)):
            raise ValueError(f"{path} is no byte-pair model with byte fallback and without text changes")
        self._pair_up(joined, [piece.score for piece in model.pieces])
        self.bytes = np.array([self.names.index(f"<0x{value:02X}>") for value in range(256)])
        said = {kinds.CONTROL: "", kinds.UNKNOWN: model.trainer_spec.unk_surface}
        self.said = [bytes([int(name[1:-1], 16)]) if k == kinds.BYTE else said.get(k, name.replace(SPACE, " ")).encode()
                     for name, k in zip(self.names, kind)]
        self.silent = {i for i, k in enumerate(kind) if k == kinds.CONTROL}
        self.spaced = {i for name, i in joined.items() if name[0] == SPACE}
        self.words = self._cutter(joined)
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.held = 0

    @staticmethod
    def _cutter(joined: Iterable[str]) -> re.Pattern:
        """Cuts texts where no piece reaches across, so that words repeat often and are remembered.

        Digits, line ends and what else no piece joins to anything stand alone.  Other
        words begin with their spaces, or with marks that follow no letter in any piece.
        """
        beside = {pair for name in joined for pair in zip(name, name[1:])}
        letters = {letter for pair in beside for letter in pair} - {SPACE}
        alone = set(map(chr, range(128))) - letters - {" "}
        marks = {letter for letter in letters if not letter.isalpha()}
        while joining := {mark for letter, mark in beside if mark in marks and letter not in marks and letter != SPACE}:
            marks -= joining
        single, mark = (re.escape("".join(sorted(some))) for some in (alone, marks))
        begin = f"{SPACE}*[{mark}]*" if marks else f"{SPACE}*"
        return re.compile("|".join([f"{begin}[^{SPACE}{single}{mark}]+", *[f"[{single}]"] * bool(alone), *[f"{SPACE}*[{mark}]+"] * bool(marks), f"{SPACE}+"]))

    def _pair_up(self, joined: dict[str, int], scores: list[float]) -> None:
        """List all pairs of symbols that a piece joins, ordered by their numbers, with piece and rank."""
        symbols = dict(joined)
        for letter in sorted({letter for name in joined for letter in name} - set(joined)):
            symbols[letter] = len(self.names) + len(symbols)  # a letter that is no piece by itself
        self.letters = np.arange(-1, -0x110001, -1)
        for name, number in symbols.items():
            if len(name) == 1:
                self.letters[ord(name)] = number
        self.span = max(symbols.values()) + 1
        ranks = {score: rank for rank, score in enumerate(sorted({scores[i] for i in joined.values()}, reverse=True))}
        pairs = sorted((symbols[name[:cut]] * self.span + symbols[name[cut:]], number, ranks[scores[number]])
                       for name, number in joined.items() for cut in range(1, len(name)) if name[:cut] in symbols and name[cut:] in symbols)
        self.pairs, self.pieces, self.ranks = np.ascontiguousarray(np.array([*pairs, (np.iinfo(np.int64).max, 0, _NONE)]).T)
        latin = self.letters[:LATIN]
        self.latin = self.rank(latin[:, None], latin[None, :])[0]
        self.lone = {number: name for name, number in symbols.items() if number >= len(self.names)}

    def rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How each pair of symbols ranks, the best first, and the piece it makes."""
        pair = left * self.span + right
        at = np.searchsorted(self.pairs, pair)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.ranks[at], _NONE), self.pieces[at]

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word's pieces, four bytes each."""
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self.letters[letters]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        ranks = np.full(len(symbols), _NONE)
        near = np.maximum(letters[:-1], letters[1:]) < LATIN
        ranks[:-1][near] = self.latin[letters[:-1][near], letters[1:][near]]
        ranks[:-1][~near] = self.rank(symbols[:-1][~near], symbols[1:][~near])[0]
        ranks[:-1][word[:-1] != word[1:]] = _NONE
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(starts, append=len(symbols))
            if (best == _NONE).any():
                open_ = np.repeat(best < _NONE, sizes)
                done.append((word[~open_], symbols[~open_]))
                symbols, word, ranks = symbols[open_], word[open_], ranks[open_]
                continue
            at = self._next_merges(symbols, word, ranks, np.repeat(best, sizes))
            symbols[at] = self.rank(symbols[at], symbols[at + 1])[1]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            at = at - np.arange(len(at))
            symbols, word, ranks = symbols[stays], word[stays], ranks[stays]
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(symbols) - 1)
                inside = (left < right) & (word[left] == word[right])
                ranks[left] = np.where(inside, self.rank(symbols[left], symbols[right])[0], _NONE)
        word, symbols = self._with_bytes(*map(np.concatenate, zip(*done))) if done else (word, symbols)
        order = np.argsort(word, kind="stable")
        ids, ends = symbols[order].astype("<i4").tobytes(), 4 * np.cumsum(np.bincount(word, minlength=len(words)))
        return [ids[start:end] for start, end in zip([0, *ends.tolist()], ends.tolist())]

    def _next_merges(self, symbols: np.ndarray, word: np.ndarray, ranks: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Places of the pairs to join now: each word's leftmost best one, and further ones of its rank up to
        where a joined pair makes a new one that would come before the rest."""
        at = np.flatnonzero(ranks == best)
        # Of best pairs that overlap, every other one is joined.
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
        if (np.diff(word[at]) != 0).all():
            return at
        made = self.rank(symbols[at], symbols[at + 1])[1]
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, len(symbols) - 1)
        left = np.where(np.diff(at, prepend=-3) == 2, np.roll(made, 1), symbols[before])
        early = ((self.rank(left, made)[0] <= best[at]) & (word[before] == word[at]) & (at > 0)
                 | (self.rank(made, symbols[after])[0] <= best[at]) & (word[after] == word[at]) & (after == at + 2))
        first = np.flatnonzero(np.diff(word[at], prepend=-1))
        earlier = np.cumsum(early) - early
        return at[earlier == np.repeat(earlier[first], np.diff(first, append=len(at)))]

    def _with_bytes(self, word: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same with letters that are no piece as the pieces of their bytes."""
        strange = (symbols < 0) | (symbols >= len(self.names))
        if not strange.any():
            return word, symbols
        letters = [chr(-1 - s) if s < 0 else self.lone[s] for s in symbols[strange].tolist()]
        sizes = np.ones(len(symbols), np.int64)
        sizes[strange] = [len(letter.encode()) for letter in letters]
        out = np.repeat(symbols, sizes)
        out[np.repeat(strange, sizes)] = self.bytes[np.frombuffer("".join(letters).encode(), np.uint8)]
        return np.repeat(word, sizes), out

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for a null text."""
        split = [self.words.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        words = set().union(*split)
        new = [w for w in words if w not in self.known]
        self.held += sum(map(len, new))
        if self.held > REMEMBERED:
            self.known, self.before = {w: self.known[w] for w in words if w in self.known}, self.known
            self.held = sum(map(len, words))
        self.known.update((w, self.before[w]) for w in new if w in self.before)
        new = [w for w in new if w not in self.known]
        self.known.update(zip(new, self.merge(new)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), "<i4") for own in split]

    def decode(self, ids: Iterable[int]) -> str:
        """The text that pieces spell; bytes that make no letter become replacement characters."""
        ids = list(ids)
        runs = [ids]
        if not self.silent.isdisjoint(ids):
            # Bytes on both sides of a mark make no letter together.
            runs = [list(run) for silent, run in groupby(ids, self.silent.__contains__) if not silent]
        text = "".join(b"".join(map(self.said.__getitem__, run)).decode("utf-8", "each byte") for run in runs)
        return text[1 if runs and runs[0] and runs[0][0] in self.spaced else 0:]


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """One model for each file and Python process."""
    return PieceModel(path)


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ``ids``, the pieces of each text, in place of column ``text``.

    ``model`` is the path of a SentencePiece file that every worker can read: a byte-pair
    model with byte fallback that leaves texts as they are; another is an error.  Ids are those of the
    sentencepiece library without marks for begin and end.  A null or empty text has no
    pieces.  All rows and other columns stay, but an earlier column ``ids`` is replaced.
    """
    kept = [name for name in docs.columns if name.lower() not in ("text", "ids")]
    schema = to_arrow_schema(docs.select(*kept).schema).append(pa.field("ids", pa.list_(pa.int32())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(kept)).to_pylist()
            for part in together(texts):
                ids = piece_model(model).encode(texts[part])
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                rows = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], column], names=schema.names)

    return docs.select(*kept, "text").mapInArrow(run, from_arrow_schema(schema))


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the column ``text`` that the pieces in column ``ids`` spell.

    Inputs are those of ``encode_texts``.  Null ids, like no ids, give an empty text;
    an earlier column ``text`` is replaced.
    """
    kept = [name for name in encoded.columns if name.lower() not in ("text", "ids")]
    schema = to_arrow_schema(encoded.select(*kept, "ids").schema).append(pa.field("text", pa.string()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(len(kept))
            for first in range(0, len(batch), 100):
                rows = batch.slice(first, 100)
                texts = [piece_model(model).decode(own or ()) for own in ids.slice(first, 100).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=schema.names)

    return encoded.select(*kept, "ids").mapInArrow(run, from_arrow_schema(schema))
