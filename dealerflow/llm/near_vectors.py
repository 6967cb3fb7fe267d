"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction, and a vector passes it if they are close enough.  The
directions form product codes: after a random rotation, one codeword for the first
half of the dimensions goes with one for the second half, so all filters that a vector
passes are found from two short lists of scores.  Vectors that pass a common filter and
have equal labels are compared exactly.  With the default numbers a vector passes some
40 of 86,400 filters, and of pairs at cosine 0.93 fewer than 1 in 1000 share none.

Comparison is by block of bounded size and leaves only each vector's number of links
and a spanning forest; pairs are never written out.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerflow.llm.components import component_ids
from dealerflow.session import materialize

#: Vectors of one filter that are compared with each other at a time.
BLOCK = 2000
#: Vectors, counted once for each filter, that a task compares.
TASK = 40_000
#: Vectors of fewer dimensions all share one filter, as too many near pairs would pass none in common.
FEW_DIMENSIONS = 40


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, whatever their size."""
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@lru_cache(maxsize=8)
def _codes(size: int, codes: int, codewords: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each code the codewords of both halves, rotated back to the vectors' axes."""
    rng, half = np.random.default_rng([11, size]), (size + 1) // 2
    found = []
    for _ in range(codes):
        turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
        found.append(tuple(part @ unit(rng.standard_normal((part.shape[1], codewords)).T).T
                           for part in (turn[:, :half], turn[:, half:]) if part.shape[1]))
    return found


def passed_filters(vectors: np.ndarray, codes: int, codewords: int, deviations: float) -> list[np.ndarray]:
    """For each unit vector the numbers of all filters it passes.

    A random vector passes a filter if it is ``deviations`` standard deviations closer
    to its direction than the mean.
    """
    size = vectors.shape[1]
    if size < FEW_DIMENSIONS:
        return [np.zeros(1, np.int64)] * len(vectors)
    least = deviations * np.sqrt(2 / size)
    rows, filters = [], []
    for number, (first, second) in enumerate(_codes(size, codes, codewords)):
        first, second = vectors @ first, vectors @ second
        row, one = np.nonzero(first >= least - second.max(axis=1, keepdims=True))
        at, two = np.nonzero(second[row] >= (least - first[row, one])[:, None])
        rows.append(row[at])
        filters.append((number * codewords + one[at]) * codewords + two)
    row, found = np.concatenate(rows), np.concatenate(filters)
    order = np.lexsort((found, row))
    return np.split(found[order], np.searchsorted(row[order], np.arange(1, len(vectors))))


def compare_block(vectors: np.ndarray, weights: np.ndarray, own: np.ndarray, this: int, threshold: float,
                  code: tuple[int, int, float]) -> tuple[np.ndarray, np.ndarray] | None:
    """Links among vectors that pass filter ``this`` of ``code``; None if there are none.

    Returns each vector's linked weight and the first vector that it reaches.  A pair
    adds to the weights only in the first filter that both pass.  If ``own`` has two
    values, only pairs across them count.
    """
    near = vectors @ vectors.T >= threshold
    np.fill_diagonal(near, False)
    if own[0] != own[-1] or (own != own[0]).any():
        near &= own[:, None] != own[None, :]
    if not near.any():
        return None
    lower = [each[each < this] for each in passed_filters(vectors, *code)]
    found, place = np.unique(np.concatenate(lower), return_inverse=True)
    passes = np.zeros((len(vectors), len(found)), np.float32)
    passes[np.repeat(np.arange(len(vectors)), [len(each) for each in lower]), place] = 1
    links = (near & (passes @ passes.T == 0)) @ weights
    root = np.arange(len(vectors))
    while True:
        least = np.minimum(root, np.where(near, root[None, :], len(root)).min(axis=1))
        if (least == root).all():
            return links, root
        root = least


def vector_classes(vectors: DataFrame, threshold: float = 0.93,
                   code: tuple[int, int, float] = (24, 60, 3.2)) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``threshold``.

    Needs ``vec_id``, ``embedding`` and ``label``; other columns are not read.  Returns
    a row for each row: vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id reachable by links) and kept (whether that is the row's own).
    Rows without label, and embeddings that are null, empty, all zero or hold a null,
    NaN or infinite number, link with nothing; nor do embeddings of unequal length.
    Equal embeddings are compared once.  ``code`` holds the
    number of product codes, their codewords and the filters' threshold in deviations.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    rows = vectors.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("embedding"))
    distinct = materialize(rows.where("embedding is not null").groupBy("label", "embedding")
                           .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))

    def decode(embeddings: pd.Series) -> pd.Series:
        out: list[np.ndarray | None] = [None] * len(embeddings)
        for _, places in embeddings.map(len).groupby(embeddings.map(len)).indices.items():
            same = unit(np.stack(embeddings.iloc[places]))
            for place, own in zip(places, passed_filters(same, *code)):
                out[place] = own
        return pd.Series(out)

    passed = distinct.withColumn("filter", F.explode(F.pandas_udf(decode, "array<int>")("embedding"))).withColumn(
        "size", F.size("embedding"))
    key = ["label", "size", "filter"]
    sizes = passed.groupBy(*key).agg(F.count("*").alias("n"))
    crowded = sizes.where(F.col("n") > BLOCK).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")).drop("n")
    tasks = distinct.count() * 40 // TASK + 1
    passed = passed.join(crowded, key, "left").fillna(1, ["blocks"])
    own = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    placed = passed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    block = F.xxhash64(*key, "low", "high")
    placed = placed.withColumn("task", F.when(F.col("blocks") == 1, F.pmod(block, F.lit(tasks))).otherwise(block))

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values([*key, "low", "high", "own"], ignore_index=True)
        new = batch[[*key, "low", "high"]].ne(batch[[*key, "low", "high"]].shift()).any(axis=1).to_numpy()
        starts = np.append(np.flatnonzero(new), len(batch))
        ids, copies, side = (batch[name].to_numpy() for name in ("first", "copies", "own"))
        found = []
        for start, end in zip(starts[:-1], starts[1:]):
            if end - start > 1:
                at = slice(start, end)
                links = compare_block(unit(np.stack(batch["embedding"].iloc[at])), copies[at], side[at],
                                      batch["filter"].iat[start], threshold, code)
                if links:
                    found.append(pd.DataFrame({"node": ids[at], "links": links[0], "root": ids[at][links[1]]}))
        if not found:
            return pd.DataFrame({"node": [], "links": [], "root": []})
        return pd.concat(found).groupby(["node", "root"], as_index=False)["links"].sum()

    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = materialize(placed.groupBy("task").applyInPandas(compare, f"node {kind}, links long, root {kind}"))
    links = found.groupBy(F.col("node").alias("linked")).agg(F.sum("links").alias("links"))
    classes = component_ids(found.select("node", "root"))
    merged = (distinct.join(links, F.col("first") == F.col("linked"), "left")
              .join(classes, F.col("first") == F.col("node"), "left")
              .select(F.col("label").alias("of_label"), F.col("embedding").alias("of_embedding"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "first").alias("component")))
    same = (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of_embedding"))
    component = F.coalesce("component", "vec_id")
    return rows.join(merged, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
