"""Language identification by character models.

For each language an interpolated Kneser-Ney model of four letters is counted over all
training texts, word by word.  A text belongs to the language whose model needs the
fewest bits for each letter.  If it needs more than nearly all training texts of that
language do, the text is marked as not accepted.

Letters are numbered below 64 (a to z exactly, all others by remainder), so a model has
at most 2**24 entries however large the corpus; real languages fill a small part.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerflow.llm.labels import fold
from dealerflow.llm.text import together
from dealerflow.session import materialize

_WORD = re.compile(r"[^\W\d_]+")
_BITS, _LETTERS = 6, 64
_SEEN = _LETTERS ** 3
#: Words remembered by one Python worker.
REMEMBERED = 300_000

#: Numbers of characters: 0 before a word, 1 after it.
_NUMBERS = (28 + np.arange(1 << 16) % 36).astype(np.int32)
_NUMBERS[[ord(" "), ord("\n")]] = 0, 1
_NUMBERS[ord("a"):ord("z") + 1] = np.arange(2, 28)


def letter_groups(words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every letter and word end with the three characters before it as one number; and its word's place."""
    text = "".join(f"   {word}\n" for word in words)
    numbers = _NUMBERS[np.frombuffer(text.encode("utf-32-le"), np.uint32) & 0xFFFF]
    groups = numbers.copy()
    for back in (1, 2, 3):
        groups[back:] |= numbers[:-back] << (_BITS * back)
    word = np.cumsum(numbers == 1) - (numbers == 1)
    return groups[numbers > 0], word[numbers > 0]


def _discounted(counts: np.ndarray, context: np.ndarray, contexts: int) -> tuple[np.ndarray, np.ndarray]:
    """Discounted shares of ``counts`` in their contexts, and what is left for shorter groups."""
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    discount = once / (once + 2 * twice) if once and twice else 0.5
    total = np.bincount(context, counts, contexts)
    kinds = np.bincount(context, counts > 0, contexts)
    left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
    return np.maximum(counts - discount, 0) / np.maximum(total[context], 1), left


class LetterModel:
    """Log-probabilities of letters after three characters, in arrays sorted by group."""

    def __init__(self, groups: np.ndarray, counts: np.ndarray):
        order = np.argsort(groups)
        self.groups = groups[order]
        chance, kinds = np.full(_LETTERS, 1 / _LETTERS), self.groups
        shorter = []  # how many different characters stand before each shorter group
        for size in (3, 2, 1):
            seen = np.bincount(kinds & (_LETTERS ** size - 1), minlength=_LETTERS ** size)
            shorter.append(seen)
            kinds = np.flatnonzero(seen)
        for size, seen in zip((1, 2, 3), reversed(shorter)):
            every = np.arange(len(seen))
            share, left = _discounted(seen, every >> _BITS, max(1, len(seen) >> _BITS))
            chance = share + left[every >> _BITS] * chance[every & (max(_LETTERS, len(seen) >> _BITS) - 1)]
        share, left = _discounted(counts[order], self.groups >> _BITS, _SEEN)
        self.known = np.log(share + left[self.groups >> _BITS] * chance[self.groups & (_SEEN - 1)])
        self.left, self.chance = np.log(left), np.log(chance)

    def __call__(self, groups: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.groups, groups), len(self.groups) - 1)
        return np.where(self.groups[at] == groups, self.known[at], self.left[groups >> _BITS] + self.chance[groups & (_SEEN - 1)])


def count_groups(texts: DataFrame) -> DataFrame:
    """How often each group of letters occurs in each ``lang``: columns lang, letters and n."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, pd.Series] = {}
        for part in (batch.iloc[run] for batch in batches for run in together(batch["text"].tolist())):
            words: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(part["lang"], part["text"]):
                words[lang].update(_WORD.findall(text.lower()))
            for lang, often in words.items():
                groups, word = letter_groups(often)
                new = pd.Series(np.fromiter(often.values(), np.int64, len(often))[word]).groupby(groups).sum()
                totals[lang] = totals[lang].add(new, fill_value=0) if lang in totals else new
        for lang, total in totals.items():
            yield pd.DataFrame({"lang": lang, "letters": total.index, "n": total.to_numpy(np.int64)})

    return (texts.select("lang", "text").where("lang is not null and text is not null")
            .mapInPandas(count, "lang string, letters int, n long").groupBy("lang", "letters").agg(F.sum("n").alias("n")))


class Identifier:
    """Finds the language of texts by a model for each."""

    def __init__(self, models: dict[str, LetterModel]):
        self.languages, self.models = sorted(models), models
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.costs = np.zeros((1024, len(self.languages) + 1))

    def _meet(self, words: list[str]) -> None:
        """Cost of each new word in every language, and its number of letters."""
        groups, word = letter_groups(words)
        first, end = len(self.place), len(self.place) + len(words)
        if end > len(self.costs):
            self.costs = np.concatenate((self.costs, np.zeros((end - len(self.costs) + len(self.costs) // 2, self.costs.shape[1]))))
        for column, language in enumerate(self.languages):
            self.costs[first:end, column] = -np.bincount(word, self.models[language](groups), len(words))
        self.costs[first:end, -1] = np.bincount(word, minlength=len(words))
        self.place.update(zip(words, range(first, end)))

    def identify(self, texts: Iterable[str | None]) -> pd.DataFrame:
        """lang_pred, score and cost (of a letter in the language found) for each text."""
        texts = list(texts)
        found = [row for run in together(texts) for row in self._identify(texts[run])]
        return pd.DataFrame(found, columns=["lang_pred", "score", "cost"])

    def _identify(self, texts: list[str | None]) -> list[tuple]:
        split = [_WORD.findall((text or "").lower()) for text in texts]
        if len(self.place) > REMEMBERED:
            self._forget()
        if self.languages:
            self._meet([word for word in set().union(*split) if word not in self.place])
        found = []
        for words in split:
            if not self.languages or not any(letter.isalpha() for word in words for letter in word):
                found.append(("und", 0.0, None))
                continue
            total = self.costs[np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))].sum(axis=0)
            each = total[:-1] / total[-1]
            best = int(np.argmin(each))
            # Neighbouring letters depend on each other, so a letter counts for less than it costs.
            odds = np.exp(np.maximum(-0.3 * (total[:-1] - total[best]), -700))
            found.append((self.languages[best], 1 / odds.sum(), each[best]))
        return found


def _by(identifier: Identifier):
    def identify(texts: pd.Series) -> pd.DataFrame:
        return identifier.identify(texts)

    return identify


def identify_languages(docs: DataFrame, folds: int = 4, held_fold: int = 2, tolerated: float = 0.002) -> DataFrame:
    """The language of each text.

    Needs doc_id, text and lang; other columns are not read.  Models are counted over
    all texts with a known lang that are not held out, which are those in fold
    ``held_fold`` of ``folds``.  Returns a row for each row: doc_id, held_out,
    lang_pred (``und`` if the text is null or has no letter, or nothing was learned),
    score (0 to 1) and accepted: false for texts that cost more by letter than all but
    the share ``tolerated`` of that language's training texts.  Ties go to the first
    language in code-point order.
    """
    held_out = F.coalesce(fold("doc_id", folds) == held_fold, F.lit(False))
    taught = docs.where(~held_out & F.col("lang").isNotNull())
    counts = count_groups(taught).toPandas()
    models = {lang: LetterModel(own["letters"].to_numpy(np.int64), own["n"].to_numpy(np.int64)) for lang, own in counts.groupby("lang")}

    found = materialize(docs.select("doc_id", "lang", held_out.alias("held_out"), F.pandas_udf(
        _by(Identifier(models)), "lang_pred string, score double, cost double")("text").alias("found")).select(
        "doc_id", "lang", "held_out", "found.*"))
    limits = found.where(~F.col("held_out") & (F.col("lang") == F.col("lang_pred"))).groupBy(F.col("lang").alias("of_lang")).agg(
        (F.percentile_approx("cost", 1 - tolerated) * 1.05).alias("limit"))
    # One row for each language.
    return found.join(F.broadcast(limits), F.col("lang_pred") == F.col("of_lang"), "left").select(
        "doc_id", "held_out", "lang_pred", "score",
        (F.col("cost").isNotNull() & F.coalesce(F.col("cost") <= F.col("limit"), F.lit(True))).alias("accepted"))
