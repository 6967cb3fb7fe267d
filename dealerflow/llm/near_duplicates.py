"""Near-duplicate texts.

Two texts are linked if the weighted Jaccard similarity of their five-word windows,
each weighted by how often it occurs, is at least a threshold; classes are the
connected components of the links.

Equal texts are joined first, by digest.  The rest get signatures of earliest darts
(``darts``).  Texts that agree in all rows of a band share a bucket, and buckets that
share texts form a family, found without listing pairs.  Inside a family all texts are
compared exactly, in blocks of bounded size, and only a spanning forest of the links
leaves a block.  Two texts at the threshold miss each other in every band with a
probability of 1 in 3,800; more similar ones far more rarely.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerflow.llm.components import component_ids
from dealerflow.llm.darts import dart_signatures, mixed
from dealerflow.llm.text import free_names, together, window_hashes
from dealerflow.session import materialize

#: Words of the texts that one task compares at a time, at least.
BLOCK_WORDS = 400_000


def shingles(words: list[bytes], size: int) -> np.ndarray:
    """Hashes of all windows of ``size`` words; of the whole text if it is shorter."""
    return window_hashes(words, min(size, len(words)))


def _sign(texts: list[list[bytes]], size: int, bands: int, rows: int) -> list[np.ndarray]:
    """The band hashes of each text, none of them empty."""
    if not texts:
        return []
    found = [np.unique(shingles(words, size), return_counts=True) for words in texts]
    elements, weights = (np.concatenate([each[i] for each in found]) for i in (0, 1))
    owner = np.repeat(np.arange(len(texts)), [len(each[0]) for each in found])
    signature = dart_signatures(elements, weights.astype(float), owner, len(texts), bands * rows)
    signature = signature.reshape(len(texts), bands, rows)
    hashes = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(texts), bands)).copy()
    for row in range(rows):
        hashes = mixed(hashes + signature[:, :, row])
    return list(hashes.view(np.int64))


def signatures(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """doc_id, text_hash, digest of the words, their number and band hashes; nulls for a text without words."""
    def sign(texts: pd.Series) -> pd.DataFrame:
        texts, signed = texts.tolist(), []
        for run in together(texts):
            split = [(text or "").encode().split() for text in texts[run]]
            hashes = iter(_sign([words for words in split if words], size, bands, rows))
            signed += [(blake2b(b" ".join(words), digest_size=16).digest(), len(words), next(hashes)) if words else (None, 0, None)
                       for words in split]
        return pd.DataFrame(signed, columns=["digest", "n_words", "bands"])

    signatures_of = F.pandas_udf(sign, "digest binary, n_words long, bands array<long>")
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), signatures_of("text").alias("s")).select(
        "doc_id", "text_hash", "s.*")


def link_texts(ids: np.ndarray, texts: list[str], threshold: float, size: int) -> list[tuple]:
    """A spanning forest, as (id, smallest id reached), of the links between ``texts``."""
    sets = []
    for text in texts:
        hashes = np.sort(shingles(text.encode().split(), size))
        nth = np.arange(len(hashes)) - np.searchsorted(hashes, hashes)  # a window's repetitions are elements of their own
        sets.append(mixed(hashes + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    sizes = np.array([len(own) for own in sets])
    ends = np.cumsum(sizes)
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    holder = np.repeat(np.arange(len(sets)), sizes)[order]
    new = np.append(True, every[order][1:] != every[order][:-1])
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(every)))
    run = np.empty(len(every), np.int64)
    run[order] = np.cumsum(new) - 1
    root = np.arange(len(sets))
    for i in range(len(sets)):
        own = run[ends[i] - sizes[i]:ends[i]]
        own = own[lengths[own] > 1]
        if not len(own):
            continue
        held = lengths[own]
        at = np.repeat(starts[own] - (np.cumsum(held) - held), held) + np.arange(held.sum())
        common = np.bincount(holder[at], minlength=len(sets))
        near = np.flatnonzero(common >= threshold * (sizes + sizes[i] - common) - 1e-9)
        met = np.unique(root[near])
        if len(met) > 1:
            root[np.isin(root, met)] = met[0]
    least = {}
    for place, top in enumerate(root.tolist()):
        least[top] = min(least.get(top, ids[place]), ids[place])
    return [(ids[place], least[top]) for place, top in enumerate(root.tolist()) if ids[place] != least[top]]


def text_classes(docs: DataFrame, threshold: float = 0.8, size: int = 5, bands: int = 35, rows: int = 7) -> DataFrame:
    """The class of near-duplicate texts that each row of ``docs`` belongs to.

    Needs ``doc_id`` and ``text``; other columns are not read.  Returns a row for each
    row: doc_id, text_hash (xxhash64 of the text), component_id (the smallest doc_id
    of the class) and kept (whether that is the row's own).  Texts that differ in
    white space only are equal.  A text without words, or a row without doc_id, is
    in a class of its own.  Rows that share a doc_id count as one document.
    """
    signed = materialize(signatures(docs, size, bands, rows))
    usable = signed.where("doc_id is not null and digest is not null")
    first = usable.groupBy(F.col("digest").alias("of")).agg(F.min("doc_id").alias("text_id"))
    member = signed.join(first, F.col("digest") == F.col("of"), "left")
    texts = member.where("doc_id = text_id")

    same_bucket = Window.partitionBy("bucket")
    buckets = texts.select("text_id", F.explode("bands").alias("bucket"))
    starred = buckets.withColumn("least", F.min("text_id").over(same_bucket)).where("text_id != least")
    family = component_ids(starred.select("text_id", "least"))

    words = materialize(family.join(texts.select("text_id", "n_words"), F.col("node") == F.col("text_id"))
                        .select("node", "component", "n_words").distinct())
    loads = words.groupBy(F.col("component").alias("family")).agg(F.sum("n_words").alias("words"))
    loads = loads.withColumn("blocks", F.ceil(F.col("words") / BLOCK_WORDS).cast("int"))
    tasks = (words.agg(F.sum("n_words")).first()[0] or 0) // BLOCK_WORDS + 1
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = words.join(loads, F.col("component") == F.col("family")).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(tasks)))
        .otherwise(F.xxhash64("family", F.least("own", "other"), F.greatest("own", "other"))).alias("task"))

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        links = [link for _, block in batch.groupby(["family", "low", "high"], sort=False) if len(block) > 1
                 for link in link_texts(block["node"].to_numpy(), block["text"].tolist(), threshold, size)]
        return pd.DataFrame(links, columns=["a", "b"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    compared = placed.join(docs.select("doc_id", "text").where("text is not null"), F.col("node") == F.col("doc_id"))
    links = compared.drop("doc_id").groupBy("task").applyInPandas(compare, f"a {kind}, b {kind}")
    classes = component_ids(links)
    component = F.coalesce("component", "text_id", "doc_id")
    return member.join(classes, F.col("text_id") == F.col("node"), "left").select(
        "doc_id", "text_hash", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without near-duplicates: of each class the document with the smallest doc_id stays.

    All columns stay as they are; ``options`` are those of ``text_classes``.  Of rows
    equal in doc_id and text, one stays.
    """
    text_hash, of_id, of_text = free_names(docs, "text_hash", "of_id", "of_text")
    gone = text_classes(docs, **options).where("not kept").select(F.col("doc_id").alias(of_id), F.col("text_hash").alias(of_text))
    hashed = docs.withColumn(text_hash, F.xxhash64("text"))
    left = hashed.join(gone, (F.col("doc_id") == F.col(of_id)) & (F.col(text_hash) == F.col(of_text)), "left_anti")
    return left.dropDuplicates(["doc_id", text_hash]).drop(text_hash)
