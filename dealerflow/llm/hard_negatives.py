"""Mining of hard negatives: vectors of another label that score nearly as high as a true match.

Vectors are rotated at random and coded by the signs of their components, one bit each.
With the code goes its alignment: how far the vector reaches along the code's direction.
What the code leaves over is coded the same way again, a few times, and of the last
remainder only the length is kept.  Counting common bits then estimates a score with an
anchor, and by the Cauchy-Schwarz inequality the true score lies no farther from it than
the lengths of remainder and anchor allow.  Vectors whose interval cannot reach the best
ones are passed over; the scores of the others are computed exactly, in whole numbers.

Anchors and vectors lie in blocks, and each block of anchors meets each block of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerflow.session import materialize

#: Vectors and anchors of one block.
BLOCK, ANCHORS = 4096, 512
#: Anchors scored at a time, to keep their estimates in a processor's cache.
TOGETHER = 32
#: One-bit codes of each vector, and bits of each component of an anchor.
CODES, PRECISION = 4, 6
#: Components are held within this distance of 0, so that scores are longs.
FARTHEST = 1 << 27


@lru_cache(maxsize=8)
def _rotations(size: int) -> list[np.ndarray]:
    rng = np.random.default_rng([23, size])
    return [np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(CODES)]


def _padded(vectors: np.ndarray) -> np.ndarray:
    """With zeros up to the next multiple of 64 components."""
    return np.pad(vectors.astype(float), ((0, 0), (0, -vectors.shape[1] % 64)))


def _words(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little").view("<u8")


class Codes:
    """One-bit codes of some vectors (rows), their alignments, and the lengths of what they leave over."""

    def __init__(self, vectors: np.ndarray):
        left = _padded(vectors)
        size = left.shape[1]
        self.length, self.bits, self.ones, self.alignment = np.linalg.norm(left, axis=1), [], [], []
        for turn in _rotations(size):
            turned = left @ turn
            signs = np.where(turned > 0, 1.0, -1.0) / np.sqrt(size)
            aligned = (turned * signs).sum(axis=1)
            self.bits.append(_words(turned > 0))
            self.ones.append((turned > 0).sum(axis=1))
            self.alignment.append(aligned)
            left = left - aligned[:, None] * (signs @ turn.T)
        self.left = np.linalg.norm(left, axis=1)

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Between which numbers each anchor's (row) score with each vector (column) lies."""
        anchors = _padded(anchors)
        size, length = anchors.shape[1], np.linalg.norm(anchors, axis=1)
        estimate = np.zeros((len(anchors), len(self.left)))
        error = np.outer(length, self.left)
        for turn, bits, ones, aligned in zip(_rotations(size), self.bits, self.ones, self.alignment):
            turned = anchors @ turn
            most = np.maximum(np.abs(turned).max(axis=1, keepdims=True), 1e-30)
            step = 2 * most / ((1 << PRECISION) - 1)
            levels = np.rint((turned + most) / step).astype(np.int64)
            common = np.zeros(estimate.shape, np.int32)
            for bit in range(PRECISION):
                plane = _words(levels >> bit & 1 > 0)
                for word in range(size // 64):
                    common += np.bitwise_count(plane[:, word, None] & bits[None, :, word]).astype(np.int32) << bit
            # The sum of levels under the signs, from those under the set bits alone.
            signed = step * (2 * common - levels.sum(axis=1, keepdims=True)) - most * (2 * ones - size)
            estimate += aligned * signed / np.sqrt(size)
            error += np.outer(np.linalg.norm(turned - (levels * step - most), axis=1), aligned)
        error += 1e-9 * np.outer(length, self.length) + 1e-6
        return estimate - error, estimate + error


def best_matches(anchors: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, allowed: np.ndarray,
                 least: np.ndarray, most: np.ndarray, ids: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor its ``number`` highest-scoring allowed vectors with a score from ``least`` to ``most``.

    ``low`` and ``high`` bound the scores.  Ties go to the smaller id.  Returns the
    places of anchors and vectors, and the scores.
    """
    open_ = allowed & (high >= least[:, None]) & (low <= most[:, None])
    sure = np.where(open_ & (low >= least[:, None]) & (high <= most[:, None]), low, -np.inf)
    if sure.shape[1] > number:
        # So many surely score this or more; nothing below can be among the best.
        open_ &= high >= np.partition(sure, -number, axis=1)[:, -number, None]
    anchor, vector = np.nonzero(open_)
    scores = np.concatenate([np.zeros(0, np.int64)] + [
        (anchors[anchor[i:i + BLOCK]].astype(np.int64) * vectors[vector[i:i + BLOCK]]).sum(axis=1) for i in range(0, len(anchor), BLOCK)])
    right = (scores >= least[anchor]) & (scores <= most[anchor])
    anchor, vector, scores = anchor[right], vector[right], scores[right]
    order = np.lexsort((ids[vector], -scores, anchor))
    anchor, vector, scores = anchor[order], vector[order], scores[order]
    rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
    return anchor[rank < number], vector[rank < number], scores[rank < number]


def scaled_vectors(embedding: Column | str, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null for a vector with a null, NaN or infinite component."""
    embedding = F.col(embedding) if isinstance(embedding, str) else embedding
    fine = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(embedding, lambda x: F.floor(F.greatest(F.lit(-float(FARTHEST)), F.least(
        F.lit(float(FARTHEST)), x.cast("double") * scale))).cast("int")))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Lists of whole numbers as rows of equal length, zeros behind short ones."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), size), np.int32)
    out[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _in_blocks(rows: DataFrame, fields: list[str], size: int, block: int) -> DataFrame:
    """Rows of numbers ``fields`` and a ``vector`` as blocks: each field as the bytes of longs, and the vectors'."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), block):
                part = batch.slice(first, block)
                values = [part[name].to_numpy(zero_copy_only=False).astype("<i8").tobytes() for name in fields]
                values.append(_matrix(part["vector"], size).tobytes())
                yield pa.RecordBatch.from_arrays([pa.array([v], pa.binary()) for v in values], names=[*fields, "vector"])

    return rows.select(*fields, "vector").mapInArrow(pack, ", ".join(f"{name} binary" for name in [*fields, "vector"]))


def _meet(anchors: DataFrame, blocks: DataFrame, parts: int, size: int, number: int, same_label: bool) -> DataFrame:
    """Each anchor's best vectors of its own label or of other ones, from each block.

    ``anchors`` hold blocks of anchor, nth, label, least and most.  Columns: anchor, nth, found and score.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, codes = None, None
        for batch in batches:
            for row in batch.to_pylist():
                asked = {name: np.frombuffer(row[name], "<i8") for name in ("anchor", "nth", "label", "least", "most")}
                wanted = np.frombuffer(row["vector"], "<i4").reshape(-1, size)
                ids, labels = np.frombuffer(row["vec_id"], "<i8"), np.frombuffer(row["of_label"], "<i8")
                if place != row["of_vector"]:
                    place, vectors = row["of_vector"], np.frombuffer(row["of_vector"], "<i4").reshape(-1, size)
                    codes = Codes(vectors)
                for first in range(0, len(wanted), TOGETHER):
                    at = slice(first, first + TOGETHER)
                    own = asked["anchor"][at]
                    allowed = ((asked["label"][at, None] == labels) == same_label) & (own[:, None] != ids)
                    # Rows that differ only in their bounds share their estimates.
                    once, back = np.unique(own, return_index=True)[1], np.unique(own, return_inverse=True)[1]
                    low, high = (bound[back] for bound in codes.intervals(wanted[at][once]))
                    anchor, vector, scores = best_matches(wanted[at], vectors, low, high, allowed, asked["least"][at],
                                                          asked["most"][at], ids, number)
                    yield pa.RecordBatch.from_arrays([pa.array(own[anchor]), pa.array(asked["nth"][at][anchor]),
                                                      pa.array(ids[vector]), pa.array(scores)], names=["anchor", "nth", "found", "score"])

    # Anchors are few beside the vectors, but grow with them: they go to every part by a shuffle.
    asked = anchors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    met = asked.hint("merge").join(blocks, "part").drop("part")
    found = met.mapInArrow(search, "anchor long, nth long, found long, score long")
    best = Window.partitionBy("anchor", "nth").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= number)


def hard_negatives(embeddings: DataFrame, is_anchor: str = "vec_id % 100 = 0", positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring vectors of other labels that score less.

    Needs vec_id, embedding and label (a whole number); other columns are not read.
    Anchors are the rows that ``is_anchor``, a condition on vec_id, holds for.  Components
    become whole numbers, ``scale`` to 1, rounded down, and a score is an inner product
    of such vectors.  An anchor's positives are the ``positives`` best other rows of its
    label; negatives are rows of other labels scoring ``least_percent`` to
    ``most_percent`` percent of the positive.  Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Rows without vec_id, label or embedding take no part, nor do
    embeddings with a null, NaN or infinite component.  Short vectors count as if they
    ended in zeros; components beyond 2**27 after scaling count as 2**27.  A row that
    repeats an anchor's vec_id is no match for it; other repeated rows each count.  An
    empty table gives an empty table.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long").alias("of_label"),
                             scaled_vectors("embedding", scale).alias("vector")).dropna()
    size = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    blocks = materialize(_in_blocks(rows, ["vec_id", "of_label"], size, BLOCK).withColumnRenamed("vector", "of_vector"))
    parts = max(blocks.count(), 1)
    blocks = blocks.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    anchors = rows.where(is_anchor).groupBy(F.col("vec_id").alias("anchor")).agg(
        F.min(F.struct(F.col("of_label").alias("label"), "vector")).alias("of")).select("anchor", "of.*")

    fields = ["anchor", "nth", "label", "least", "most"]
    any_score = anchors.select("anchor", F.lit(0).alias("nth"), "label", F.lit(-(1 << 62)).alias("least"),
                               F.lit(1 << 62).alias("most"), "vector")
    matches = materialize(_meet(_in_blocks(any_score, fields, size, ANCHORS), blocks, parts, size, positives, True).select(
        F.col("anchor").alias("anchor_id"), F.col("rank").alias("positive"), F.col("found").alias("positive_id"),
        F.col("score").alias("positive_score")))
    bounded = matches.join(anchors, F.col("anchor_id") == F.col("anchor")).select(
        "anchor", F.col("positive").alias("nth"), "label", "vector", F.expr(f"(positive_score * {least_percent} + 99) div 100").alias("least"),
        F.expr(f"positive_score * {most_percent} div 100").alias("most")).where("positive_score >= 0 and least <= most")
    found = _meet(_in_blocks(bounded.sortWithinPartitions("anchor"), fields, size, ANCHORS), blocks, parts, size, negatives, False)
    return found.join(matches, (F.col("anchor") == F.col("anchor_id")) & (F.col("nth") == F.col("positive"))).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
