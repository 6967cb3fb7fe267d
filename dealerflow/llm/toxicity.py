"""A toxicity classifier that does not hold groups of people against a text.

A plain classifier learns that texts which mention some groups are often toxic, and then
marks neutral mentions.  Here every labelled text that names a group is also rendered
with other groups' names in their place, and training penalises any difference between
the scores of the two.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerflow.llm.labels import fold, hashed_sample

#: Names of groups that may stand for each other, by kind and language.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight"), ("lesbian", "heterosexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"), ("immigrants", "refugees", "locals"), ("disabled", "blind", "deaf"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("frauen", "männer"), ("muslime", "christen", "juden"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"))
_OTHER = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}
_WORD = re.compile(r"[^\W\d_]+")
#: Beginnings of words that count as features of their own, for compounds and endings.
_STARTS = (5, 7, 9)
#: Words remembered by one Python worker.
REMEMBERED = 300_000


def word_features(word: str) -> list[int]:
    return [crc32(word.encode()), *(crc32(f"{word[:size]}-".encode()) for size in _STARTS if len(word) > size)]


def text_features(words: set[str]) -> np.ndarray:
    """Hashes of the words and their beginnings, each once."""
    return np.unique(np.array([f for word in words for f in word_features(word)], dtype=np.uint32))


def swapped(words: set[str]) -> set[str]:
    """``words`` with every group's name exchanged for another's."""
    return {_OTHER.get(word, word) for word in words}


def _lower_words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def fit_words(toxic: np.ndarray, weights: np.ndarray, texts: list[np.ndarray], others: list[np.ndarray | None],
              fairness: float = 10.0, steps: int = 600) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit a logistic model; returns its features, sorted, their weights and the constant.

    ``others`` holds the features of texts with groups' names exchanged.  Only features
    that occur in at least three toxic texts and clearly more often than in others take
    part, and names of groups.
    """
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    found, place = np.unique(np.concatenate(texts), return_inverse=True)
    bad = np.bincount(place, toxic[rows], len(found))
    share = np.bincount(place, (weights * toxic)[rows], len(found)) / max((weights * toxic).sum(), 1)
    usual = np.bincount(place, (weights * (1 - toxic))[rows], len(found)) / max((weights * (1 - toxic)).sum(), 1)
    floor = 0.1 / max(len(texts), 1)
    telling = np.log((share + floor) / (usual + floor))
    named = np.array([f for term in _OTHER for f in word_features(term)], dtype=np.uint32)
    chosen = found[((bad >= 3) & (telling > 1.5) & (bad * telling > 8)) | np.isin(found, named)]
    chosen = np.union1d(chosen, named)
    # Texts, and then the differences that exchanged names make.
    at = np.searchsorted(chosen, found)
    known = (at < len(chosen)) & (chosen[np.minimum(at, len(chosen) - 1)] == found)
    rows, columns = rows[known[place]], at[place[known[place]]]
    pairs = [(np.setdiff1d(a, b), np.setdiff1d(b, a)) for a, b in zip(texts, others) if b is not None]
    pair = np.repeat(np.arange(2 * len(pairs)), [len(side) for both in pairs for side in both])
    changed = np.concatenate([side for both in pairs for side in both]) if pairs else np.zeros(0, np.uint32)
    kept = np.isin(changed, chosen)
    pair, changed = pair[kept], np.searchsorted(chosen, changed[kept])
    sign, pair = 1.0 - 2 * (pair % 2), pair // 2

    w, constant, squares, weights = np.zeros(len(chosen)), 0.0, np.full(len(chosen) + 1, 1e-9), weights / weights.sum()
    for _ in range(steps):
        error = weights * (1 / (1 + np.exp(-constant - np.bincount(rows, w[columns], len(texts)))) - toxic)
        slope = np.bincount(columns, error[rows], len(chosen)) + 1e-4 * w
        if len(pairs):
            gap = np.bincount(pair, sign * w[changed], len(pairs))
            slope += fairness / len(pairs) * np.bincount(changed, sign * gap[pair], len(chosen))
        slope = np.append(slope, error.sum())
        squares += slope ** 2
        step = 0.5 * slope / np.sqrt(squares)
        w, constant = w - step[:-1], constant - step[-1]
    return chosen, w, float(constant)


def score_documents(docs: DataFrame, labels: DataFrame, folds: int = 5, threshold: float = 0.5, sample: int = 8_000) -> DataFrame:
    """How likely each text is toxic.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic (0 or 1); other columns
    are not read.  Documents in fold 0 of ``folds`` are held out: their labels teach
    nothing.  The classifier is fitted on at most ``sample`` documents of either label,
    weighted to all labelled ones; without both labels, all scores are 0.  Returns a
    row for each row: doc_id, held_out, score (0 to 1) and predicted (1 from
    ``threshold`` on).  Null and empty texts get the score of a text without any
    telling word.
    """
    taught = labels.where((fold("doc_id", folds) != 0) & F.col("toxic").isin(0, 1)).select(
        F.col("doc_id").alias("of_id"), F.col("toxic").cast("int").alias("toxic"))
    counts = {row["toxic"]: row["count"] for row in taught.groupBy("toxic").count().collect()}
    # Bounded by ``sample``, so it can go to all workers.
    chosen = F.broadcast(hashed_sample(taught.where("toxic = 1"), "of_id", sample).union(
        hashed_sample(taught.where("toxic = 0"), "of_id", sample)))

    def extract(texts: pd.Series) -> pd.DataFrame:
        words = [_lower_words(text) for text in texts]
        return pd.DataFrame({"own": [text_features(w).tobytes() for w in words],
                             "other": [text_features(swapped(w)).tobytes() if w & _OTHER.keys() else None for w in words]})

    rows = docs.join(chosen, F.col("doc_id") == F.col("of_id")).select(
        "toxic", F.pandas_udf(extract, "own binary, other binary")("text").alias("f")).select("toxic", "f.*").collect()
    if len({row["toxic"] for row in rows}) == 2:
        toxic = np.array([row["toxic"] for row in rows], float)
        weights = np.array([counts[row["toxic"]] for row in rows]) / np.where(toxic == 1, toxic.sum(), (1 - toxic).sum())
        own, other = ([None if row[k] is None else np.frombuffer(row[k], np.uint32) for row in rows] for k in ("own", "other"))
        features, strengths, constant = fit_words(toxic, weights, own, other)
    else:
        features, strengths, constant = np.zeros(0, np.uint32), np.zeros(0), -np.inf
    strength = dict(zip(features.tolist(), strengths.tolist()))
    telling: dict[str, tuple[int, ...]] = {}

    def score(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            words = _lower_words(text)
            if len(telling) > REMEMBERED:
                telling.clear()
            for word in [word for word in words if word not in telling]:
                telling[word] = tuple(f for f in word_features(word) if f in strength)
            present = {f for own in map(telling.__getitem__, words) if own for f in own}
            found.append(constant + sum(strength[f] for f in sorted(present)))
        return pd.Series(1 / (1 + np.exp(-np.array(found, float))))

    return docs.select("doc_id", F.coalesce(fold("doc_id", folds) == 0, F.lit(False)).alias("held_out"),
                       F.pandas_udf(score, "double")("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
