"""Mixing of sources to target weights.

The words of each source form one long row, cut into blocks of equal length.  Output
shards draw how many blocks they take from each source; a source's draws, counted
through all shards, run through its blocks in a pseudorandom order, and start anew in
the same order when all are used.  So every block is taken equally often, give or take
one, and any part of the output holds the sources in their target shares.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerflow.llm.ranks import running_total
from dealerflow.llm.text import WORD, free_names, word_count
from dealerflow.session import materialize


def source_targets(sizes: Sequence[float], weights: Sequence[float], share: float, most: float) -> np.ndarray:
    """Words to take from each source: ``share`` of all words, dealt by weight.

    No source gives over ``most`` times its size; what it would have given above
    that is dealt to the others by weight.
    """
    size, weight = np.asarray(sizes, float), np.asarray(weights, float)
    limit, target = most * size, np.zeros(len(size))
    full = np.zeros(len(size), bool)
    while not full.all():
        rest = min(share, most) * size.sum() - limit[full].sum()
        target = np.where(full, limit, rest * weight / weight[~full].sum())
        over = ~full & (target > limit)
        if not over.any():
            break
        full |= over
    return np.minimum(target, limit)


def draw_shards(slots: np.ndarray, shard_blocks: int, seed: int) -> np.ndarray:
    """How many blocks each shard (row) takes from each source (column).

    Each shard is a multinomial draw by what the sources still have to give, so
    the columns add up to ``slots``.
    """
    rng, left = np.random.default_rng(seed), slots.astype(np.int64)
    shards = []
    while left.sum() > shard_blocks:
        drawn = np.zeros_like(left)
        while missing := shard_blocks - drawn.sum():
            room = left - drawn
            drawn += np.minimum(rng.multinomial(missing, room / room.sum()), room)
        left = left - drawn
        shards.append(drawn)
    return np.array([*shards, left])


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)`` sends each ``index``.

    A four-round Feistel network on the next even power of two, applied again to
    results outside the range.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, open_ = index.astype(np.uint64), np.ones(len(index), bool)
    while open_.any():
        h, m, s = half[open_], mask[open_], seed[open_].astype(np.uint64)
        left, right = out[open_] >> h, out[open_] & m
        for turn in range(1, 5):
            mixed = (right + s * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed ^= mixed >> np.uint64(31)
            mixed *= np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(20)) & m)
        out[open_] = (left << h) | right
        open_[open_] = out[open_] >= size[open_].astype(np.uint64)
    return out.astype(np.int64)


def _permute_batch(index: pd.Series, size: pd.Series, seed: pd.Series) -> pd.Series:
    return pd.Series(permuted(index.to_numpy(), size.to_numpy(), seed.to_numpy()))


def take_blocks(docs: DataFrame, weights: Sequence[float], share: float, most: float, block_words: int,
                shard_blocks: int, seed: int) -> DataFrame:
    """One row for each stretch of a document that the mix takes.

    Columns: row (doc_id and copy), doc_id, copy (number of the row among those with its
    doc_id), size, source_size, target, turn (how often the source had been used up
    before) and the first and the end of the taken words.  A document that gives
    nothing has one row with nulls in the last three.
    """
    spark = docs.sparkSession
    same_id = Window.partitionBy("doc_id").orderBy("digest", "source")
    light = materialize(docs.select("doc_id", "source", word_count("text").alias("size"),
                                    F.xxhash64("text").alias("digest"))
                        .withColumn("copy", F.row_number().over(same_id)).drop("digest"))
    # Rows lie in an order of their own, however the table is cut into tasks.
    light = light.withColumn("row", F.struct("doc_id", "copy"))
    found = light.groupBy("source").agg(F.sum("size").alias("words")).collect()
    found = sorted(found, key=lambda r: (r["source"] is None, r["source"] or ""))
    words = np.array([r["words"] for r in found], np.int64)
    target = source_targets(words, np.resize(np.asarray(weights, float), len(words)), share, most)
    blocks = -(-words // block_words)
    slots = np.minimum(np.rint(target * blocks / np.maximum(words, 1)), np.floor(most * blocks)).astype(np.int64)
    # Arrow tables, unlike lists of rows, need no Python workers of another kind.
    sources = spark.createDataFrame(pa.table({
        "of_source": pa.array([r["source"] for r in found], pa.string()), "number": pa.array(range(len(found)), pa.int32()),
        "source_size": pa.array(words, pa.int64()), "target": pa.array(target, pa.float64())}))
    laid = running_total(light, ["source"], "size", "row", "start")
    laid = laid.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).drop("source", "of_source")

    draws = draw_shards(slots, shard_blocks, seed)
    first = np.cumsum(draws, axis=0) - draws
    shard, source = np.nonzero(draws)
    runs = spark.createDataFrame(pa.table({
        "number": pa.array(source, pa.int32()), "blocks": pa.array(blocks[source], pa.int64()),
        "first": pa.array(first[shard, source], pa.int64()),
        "last": pa.array(first[shard, source] + draws[shard, source] - 1, pa.int64())}))
    drawn = runs.select("number", "blocks", F.explode(F.sequence("first", "last")).alias("slot"))
    drawn = drawn.select("number", (F.col("slot") / F.col("blocks")).cast("int").alias("turn"),
                         F.pandas_udf(_permute_batch, "long")(F.col("slot") % F.col("blocks"), "blocks",
                                                              F.col("number") + F.lit(seed)).alias("block"))
    in_block = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / block_words),
                                                    F.floor((F.col("start") + F.col("size") - 1) / block_words)))
    begin = F.greatest(F.lit(0), F.col("block") * block_words - F.col("start"))
    end = F.least(F.col("size"), (F.col("block") + 1) * block_words - F.col("start"))
    # The draws grow with the corpus, so they are shuffled; Spark would judge their size by the few rows they come from.
    return (laid.withColumn("block", F.explode_outer(in_block)).join(drawn.hint("merge"), ["number", "block"], "left")
            .select("row", "doc_id", "copy", "size", "source_size", "target", "turn",
                    F.when(F.col("turn").isNotNull(), begin).alias("begin"),
                    F.when(F.col("turn").isNotNull(), end).alias("end")))


def cut_words(text: str | None, spans: list) -> list[str]:
    """The stretches of ``text`` that the (turn, begin, end) word spans cover, neighbours joined."""
    runs: list[list[int]] = []
    for turn, begin, end in sorted(spans):
        if runs and runs[-1][0] == turn and runs[-1][2] == begin:
            runs[-1][2] = end
        else:
            runs.append([turn, begin, end])
    places = None
    found = []
    for _, begin, end in runs:
        if places is None:
            places = np.array([m.span() for m in re.finditer(WORD, text or "")])
        whole = begin == 0 and end == len(places)
        found.append(text if whole else text[places[begin, 0]:places[end - 1, 1]])
    return found


def mix_report(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
               block_words: int = 256, shard_blocks: int = 16384, seed: int = 7) -> DataFrame:
    """How many words the mix takes from each document.

    Sources in code-point order, null last, get ``weights`` in turn; the mix holds
    ``share`` times all words, and no document gives over ``most`` times its own.
    Needs doc_id, text and source; other columns are not read.  Returns one row for
    each row: doc_id, size, source_size, target (of its source) and taken.  A null or
    empty text has size 0 and gives nothing.  Reruns agree.  The driver holds one
    number for each source and shard of ``shard_blocks`` blocks: raise ``block_words``
    with the corpus.
    """
    taken = take_blocks(docs, weights, share, most, block_words, shard_blocks, seed)
    return (taken.groupBy("row", "doc_id", "size", "source_size", "target")
            .agg(F.coalesce(F.sum(F.col("end") - F.col("begin")), F.lit(0)).alias("taken")).drop("row"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                  block_words: int = 256, shard_blocks: int = 16384, seed: int = 7) -> DataFrame:
    """The mix itself, with the columns of ``docs``: one row for each unbroken stretch taken.

    Parameters and rules are those of ``mix_report``.  A document taken twice comes
    twice, and one taken in part comes as its parts; the other columns repeat, except
    that a column ``n_chars`` gets the length of the new text.
    """
    taken = take_blocks(docs, weights, share, most, block_words, shard_blocks, seed).where(F.col("turn").isNotNull())
    spans, copy, digest, of_doc = free_names(docs, "spans", "copy", "digest", "of_doc")
    taken = taken.groupBy(F.col("doc_id").alias(of_doc)).agg(
        F.collect_list(F.struct("copy", "turn", "begin", "end")).alias(spans))
    same_id = Window.partitionBy("doc_id").orderBy(digest, "source")
    numbered = docs.withColumn(digest, F.xxhash64("text")).withColumn(copy, F.row_number().over(same_id))
    own = F.transform(F.filter(spans, lambda s: s["copy"] == F.col(copy)),
                      lambda s: F.struct(s["turn"], s["begin"], s["end"]))
    cut = F.pandas_udf(_cut_batch, "array<string>")
    mixed = (numbered.join(taken, F.col("doc_id").eqNullSafe(F.col(of_doc)))
             .withColumn("text", F.explode(cut("text", own))).drop(spans, copy, digest, of_doc))
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else mixed


def _cut_batch(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([cut_words(text, [tuple(s.values()) for s in own]) for text, own in zip(texts, spans)])
