"""A quality classifier learned from good examples only.

Some texts are known to be good; the rest of the corpus is unlabelled and holds good and
bad ones.  The classifier minimises the non-negative unbiased risk: the risk of taking
unlabelled texts for bad, less the part due to the good ones among them, which the known
good texts and the share of good texts tell.  That share is estimated from the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerflow.llm.labels import fold, hashed_sample
from dealerflow.llm.quality_rules import NAMES, measures
from dealerflow.session import materialize


#: Adds up, over many texts, what a function makes of the features of some of them.
Sums = Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]


def features(m: pd.DataFrame) -> np.ndarray:
    """Shares between 0 and 1 of what can be wrong with a text; 0 for an empty text but for its first."""
    n = {name: m[name].to_numpy(float) for name in NAMES}
    # Without spaces, about two letters make a word.
    words, share = np.maximum(n["n_words"] + n["n_unspaced"] // 2, 1), lambda part, whole: np.clip(part / np.maximum(whole, 1), 0, 1)
    upper = share(n["n_upper"], n["n_letters"])
    # A vocabulary grows with a power of the length, about 0.8 or more in prose of any length.
    growth = np.log1p(n["n_distinct"] + n["n_unspaced"] // 2) / np.log1p(words)
    return np.stack([
        n["n_words"] == 0,
        share(n["n_symbols"], words), np.minimum(10 * share(n["n_symbols"], words), 1),
        share(n["n_repeat_words"], words), np.minimum(3 * share(n["n_repeat_words"], words), 1),
        share(n["n_dup_lines"], n["n_lines"]),
        upper, np.minimum(3 * np.maximum(upper - 0.1, 0), 1),
        1 - share(n["n_shapely"], n["n_distinct"]) * (n["n_words"] > 0),
        np.clip(0.75 - growth, 0, 1) * (n["n_words"] > 0),
        np.clip(n["word_chars"] / words / 20, 0, 1),
        1 / np.sqrt(words)], axis=1)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def with_constant(m: pd.DataFrame) -> np.ndarray:
    """Features with a last column of ones."""
    x = features(m)
    return np.column_stack((x, np.ones(len(x))))


def summed(measured: DataFrame, of_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``of_rows``, which turns features of some texts into sums over them, added up over all texts."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum((of_rows(with_constant(batch)) for batch in batches if len(batch)), np.zeros(1))
        yield pd.DataFrame({"place": range(len(total)), "part": total})

    # One row for each sum and task.
    parts = measured.select("m.*").mapInPandas(add, "place int, part double")
    return np.array([row[1] for row in sorted(parts.groupBy("place").agg(F.sum("part")).collect())])


def loss_of_bad(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Summed log loss of calling rows bad, with its first and second derivatives, and the number of rows."""
    z = x @ weights
    p = _sigmoid(z)
    return np.concatenate(([np.logaddexp(0, z).sum()], x.T @ p, ((x.T * (p * (1 - p))) @ x).ravel(), [len(x)]))


def _newton(size: int, risk: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]], ridge: float = 1e-5, steps: int = 25) -> np.ndarray:
    """The weights with the least ``risk``, a convex function with its derivatives; infinite where weights may not go."""
    def penalised(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        value, slope, bend = risk(w)
        return value + ridge / 2 * w @ w, slope + ridge * w, bend + ridge * np.eye(size)

    weights, (value, slope, bend), part = np.zeros(size), penalised(np.zeros(size)), 1.0
    for _ in range(steps):
        step = np.linalg.solve(bend, slope)
        tried = weights - part * step
        now = penalised(tried)
        if now[0] <= value:
            gain, weights, (value, slope, bend), part = value - now[0], tried, now, min(1.0, 2 * part)
            if gain < 1e-7:
                break
        else:
            part /= 4
    return weights


def _means(sums: np.ndarray, size: int) -> tuple[float, np.ndarray, np.ndarray]:
    sums = sums[:-1] / sums[-1]
    return sums[0], sums[1:size + 1], sums[size + 1:].reshape(size, size)


def good_share(good: np.ndarray, mixed_sums: Sums) -> float:
    """The share of good texts among those that ``mixed_sums`` adds up.

    A plain classifier is taught to tell known ``good`` texts from all texts.  Among those that
    it ranks highest there are hardly any bad ones, so there the two sets differ only
    by that share; the smallest ratio, with room for chance, is the estimate.
    """
    def risk(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        mixed = _means(mixed_sums(lambda x: loss_of_bad(x, w)), len(w))
        own = _means(loss_of_bad(-good, w), len(w))
        return (mixed[0] + own[0]) / 2, (mixed[1] + own[1]) / 2, (mixed[2] + own[2]) / 2

    w = _newton(good.shape[1], risk)
    ranks = np.sort(good @ w)
    cuts = np.unique(ranks[np.linspace(0, 0.9 * (len(ranks) - 1), 50).astype(int)])

    def above(x: np.ndarray) -> np.ndarray:
        return np.append((x @ w >= cuts[:, None]).sum(axis=1), len(x)).astype(float)

    *of_mixed, texts = mixed_sums(above)
    of_mixed, of_good = np.array(of_mixed) / texts, above(good)[:-1] / len(good)
    best = np.argmin((of_mixed + 1 / np.sqrt(len(good)) + 1 / np.sqrt(texts)) / of_good)
    return float(np.clip(of_mixed[best] / of_good[best], 0.01, 0.99))


def fit_good(good: np.ndarray, mixed_sums: Sums) -> np.ndarray:
    """Weights, the constant last, of the classifier with the least non-negative unbiased risk.

    The risk of calling a text bad is averaged over all texts that ``mixed_sums`` adds up, less the part
    due to good ones.  Weights that would bring it below 0, which no true risk is, are refused.
    """
    share = good_share(good, mixed_sums)

    def risk(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, slope, bend = _means(mixed_sums(lambda x: loss_of_bad(x, w)), len(w))
        if loss < share * loss_of_bad(good, w)[0] / len(good):
            return np.inf, slope, bend
        # Log losses of calling a row good and bad differ by its score, so the good ones' part is linear.
        return loss - share * (good @ w).mean(), slope - share * good.mean(axis=0), bend

    return _newton(good.shape[1], risk)


def score_documents(docs: DataFrame, labels: DataFrame, folds: int = 5, threshold: float = 0.3, sample: int = 20_000) -> DataFrame:
    """How likely each text is of good quality.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (1 is good); other
    columns are not read.  Documents in fold 0 of ``folds`` are held out: they teach
    nothing.  The classifier is fitted on at most ``sample`` known good documents and on
    all others, which teach it as unlabelled ones; without good ones all scores are 0.5.  Returns a row for each
    row: doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on).
    Null and empty texts are scored like any other, and equal texts score the same.
    """
    measured = materialize(docs.select("doc_id", measures(F.col("text")).alias("m")))
    held_out = F.coalesce(fold("doc_id", folds) == 0, F.lit(False))
    taught = measured.where(~held_out)
    good = taught.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id")
    good = with_constant(hashed_sample(good, "doc_id", sample).select("m.*").toPandas())
    weights = fit_good(good, partial(summed, taught)) if len(good) else np.zeros(good.shape[1])

    def score(m: pd.DataFrame) -> pd.Series:
        return pd.Series(_sigmoid(with_constant(m) @ weights))

    scored: Column = F.pandas_udf(score, "double")("m")
    return measured.select("doc_id", held_out.alias("held_out"), scored.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
