"""Quality rules combined by weak supervision.

Every rule votes good, bad or abstains on a text.  Expectation-maximisation over
the counts of vote patterns estimates how often each rule votes each way on good
and on bad texts, without any labels, and a text is kept if its posterior
probability of being good is at least one half.  A text may therefore fail a rule
and stay, and several weak signs together can remove one.

Only the pattern counts reach the driver: each of the R rules votes
or abstains, so there are at most 2**R.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import add
from unicodedata import category

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerflow.llm.text import free_names, repeated_window_words
from dealerflow.session import materialize

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_lines long, n_distinct long, n_upper long, n_letters long, n_shapely long, n_unspaced long")
NAMES = [field.split()[0] for field in MEASURES.split(", ")]

_SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\r\x0b\x0c"
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_ENDS = b".,;:!?\"')("
#: Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Kana and Han.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")
#: Ordinary punctuation of these and other scripts, and the joiners inside words.
_PUNCTUATION = frozenset("，。、；：？！「」『』（）《》…—–«»“”‘’·।॥،؛؟\u200c\u200d")


def _of_letters(word: str) -> bool:
    """Whether a word holds nothing but letters of any script, with their vowel signs and accents."""
    return word.isalpha() or (not word.isascii() and any(map(str.isalpha, word)) and all(
        c.isalpha() or c in _PUNCTUATION or category(c)[0] == "M" for c in word))


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text; all 0 for a null text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    seen, n_lines, repeated = set(), 0, 0
    for line in raw.split(b"\n"):
        if line.strip():
            n_lines += 1
            repeated += line in seen
            seen.add(line)
    distinct = set(words)
    upper = len(raw) - len(raw.translate(None, _UPPER))
    lower = len(raw) - len(raw.translate(None, _LOWER))
    shapely = {w for w in distinct if _of_letters(w.strip(_ENDS).decode("utf-8", "replace"))}
    unspaced = 0 if raw.isascii() else sum(map(len, _UNSPACED.findall(text)))
    return (len(words), len(text or "") - (len(raw) - len(raw.translate(None, _SPACE))),
            len(raw) - len(raw.translate(None, _SYMBOLS)), repeated, repeated_window_words(words),
            n_lines, len(distinct), upper, upper + lower, len(shapely), unspaced)


def _measure_batch(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(text) for text in texts], columns=NAMES)


def measures(text: Column) -> Column:
    """The ``MEASURES`` of a text column as one struct."""
    return F.pandas_udf(_measure_batch, MEASURES)(text)


def rule_votes(m: str) -> dict[str, Column]:
    """Each rule's vote on the measures in struct column ``m``: 1 good, -1 bad, 0 abstains.

    Most rules know one defect and abstain where they don't see it, because a text
    usually has only one defect and the absence of the others says little.
    """
    n = {name: F.col(f"{m}.{name}") for name in NAMES}
    # Without spaces, about two letters make a word.
    words = n["n_words"] + F.floor(n["n_unspaced"] / 2)
    prose = ((10 * n["n_shapely"] >= 9 * n["n_distinct"]) & (10 * n["n_upper"] <= 2 * n["n_letters"])
             & (100 * n["n_symbols"] <= words) & (20 * n["n_repeat_words"] <= words) & (words > 0))
    defects = {
        "short": words < 10,
        "symbols": 10 * n["n_symbols"] > words,
        "repeats": 5 * n["n_repeat_words"] > words,
        "lines": 2 * n["n_dup_lines"] > n["n_lines"],
        "shouting": (2 * n["n_upper"] > n["n_letters"]) & (n["n_letters"] > 20),
        "shape": 10 * n["n_shapely"] < 6 * n["n_distinct"],
        "word_size": (n["word_chars"] > 15 * words) | (2 * n["word_chars"] < 3 * words),
    }
    return {"prose": F.when(prose, 1).otherwise(0)} | {k: F.when(v, -1).otherwise(0) for k, v in defects.items()}


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Expectation-maximisation for two classes and independent rules.

    ``patterns`` holds one row of votes per distinct pattern, ``counts`` how many
    texts share it.  Returns the log-odds of a good text before any vote, and for
    each rule the log-odds that a vote of -1, 0 or 1 adds.  It starts from the
    majority vote, and every rule's rates keep a prior that it votes against its
    class one time in a hundred, so the classes cannot change places and a corpus
    without bad texts leaves the rules' meaning intact.
    """
    if not len(patterns):
        return 0.0, np.zeros((0, 3))
    votes = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    strength = max(10.0, 0.1 * counts.sum())
    prior = strength * np.array([[0.30, 0.69, 0.01], [0.01, 0.69, 0.30]])
    good = 1 / (1 + np.exp(-3.0 * patterns.sum(axis=1)))
    for _ in range(rounds):
        weight = np.stack((counts * (1 - good), counts * good))
        rates = np.einsum("cp,prv->crv", weight, votes) + prior[:, None, :]
        rates /= rates.sum(axis=2, keepdims=True)
        share = (weight.sum(axis=1) + strength * np.array([0.1, 0.9])) / (counts.sum() + strength)
        base, added = float(np.log(share[1] / share[0])), np.log(rates[1] / rates[0])
        now = 1 / (1 + np.exp(-(base + np.einsum("prv,rv->p", votes, added))))
        moved = np.abs(now - good).max()
        good = now
        if moved < 1e-6:
            break
    return base, added


def with_posterior(measured: DataFrame, m: str, posterior: str) -> DataFrame:
    """Add the probability that each text is good, from its measures in struct column ``m``.

    The rules' rates are estimated from all rows of ``measured``, which is read
    once here and again by whoever uses the result.
    """
    votes = rule_votes(m)
    rows = measured.groupBy(*[v.alias(k) for k, v in votes.items()]).agg(F.count("*").alias("texts")).collect()
    found = np.array([tuple(row) for row in rows], dtype=np.int64).reshape(len(rows), len(votes) + 1)
    base, added = fit_votes(found[:, :-1], found[:, -1].astype(float))
    odds = [F.when(vote == -1, float(a[0])).when(vote == 1, float(a[2])).otherwise(float(a[1]))
            for vote, a in zip(votes.values(), added)]
    return measured.withColumn(posterior, 1 / (1 + F.exp(-reduce(add, odds, F.lit(base)))))


def base_failed(m: str, unspaced: bool = False) -> Column:
    """Too short to judge, or more than a fifth of the words lie in repeated passages.

    With ``unspaced`` a text in a script without spaces is as long as its letters tell.
    """
    words = F.col(f"{m}.n_words") + (F.floor(F.col(f"{m}.n_unspaced") / 2) if unspaced else 0)
    return (words < 10) | (100 * F.col(f"{m}.n_repeat_words") > 20 * F.col(f"{m}.n_words"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base rule and are likelier good than bad.

    Needs column ``text``; all columns stay as they are.  A null, empty or very
    short text fails the base rule and goes; in scripts without spaces two letters
    count as a word there.  Equal texts share one verdict.  An
    empty table stays empty.
    """
    m, posterior = free_names(docs, "measures", "posterior")
    scored = with_posterior(docs.withColumn(m, measures(F.col("text"))), m, posterior)
    return scored.where(~base_failed(m, unspaced=True) & (F.col(posterior) >= 0.5)).drop(m, posterior)


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document with its measures, base verdict, final verdict and posterior.

    Needs ``doc_id`` and ``text``; other columns are not read.  Rows correspond to
    the input's rows, repeated ones included; a null text has no words.
    """
    measured = materialize(docs.select("doc_id", measures(F.col("text")).alias("m")))
    return with_posterior(measured, "m", "posterior").select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        base_failed("m").alias("base_failed"),
        (~base_failed("m") & (F.col("posterior") >= 0.5)).alias("kept"), "posterior")
