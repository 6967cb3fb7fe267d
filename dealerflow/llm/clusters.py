"""Clustering of embeddings around centroids, with exact integer results.

Vectors lie in blocks of a few thousand.  In each block every cluster keeps a heap of
its vectors, ordered by the gap between the distances to the second-nearest centroid
and to their own.  When centroids move, a gap shrinks by no more than its own centroid
and the farthest-moved other one went.  That drift is added up for each cluster and
compared with the tops of the heaps: only vectors whose gap may be used up are taken out
and measured against all centroids again; all others keep their cluster unseen.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dealerflow.session import materialize

#: Vectors of one block.
BLOCK = 4096
#: Components are held within this distance of 0, so that squared distances are longs.
FARTHEST = 1 << 27
#: More than the rounding errors of distances and of added-up drifts.
SLACK = 1e-3

_BLOCKS = pa.schema([
    ("ids", pa.binary()), ("vectors", pa.binary()), ("width", pa.int32()),
    ("heaps", pa.list_(pa.struct([("gaps", pa.binary()), ("members", pa.binary())]))),
    ("moved", pa.list_(pa.struct([("cluster", pa.int32()), ("members", pa.int64()), ("sums", pa.list_(pa.int64()))])))])
_PLACES = pa.schema([("vec_id", pa.int64()), ("cluster", pa.int32()), ("distance", pa.int64())])


def whole_vectors(embedding: Column | str, length: int, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null for a vector of another length or with a
    null, NaN or infinite component."""
    embedding = F.col(embedding) if isinstance(embedding, str) else embedding
    fine = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    held = F.transform(embedding, lambda x: F.floor(F.greatest(F.lit(-float(FARTHEST)), F.least(
        F.lit(float(FARTHEST)), x.cast("double") * scale))).cast("int"))
    return F.when((F.size(embedding) == length) & fine, held)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of each vector (row) to each centroid (column)."""
    vectors = vectors.astype(np.int64)
    return (vectors ** 2).sum(axis=1)[:, None] - 2 * vectors @ centroids.T + (centroids ** 2).sum(axis=1)


class Block:
    """The vectors of one block in the heaps of their clusters."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, heaps: list[list[tuple[float, int]]]):
        self.ids, self.vectors, self.heaps = ids, vectors, heaps
        self.owner = np.full(len(ids), -1)
        for cluster, heap in enumerate(heaps):
            self.owner[[member for _, member in heap]] = cluster

    def reassign(self, centroids: np.ndarray, drift: np.ndarray) -> list[dict]:
        """Bring every vector to its nearest centroid, the first of equally near ones.

        ``drift`` is what each cluster's gaps have lost since the start.  Returns for
        each cluster that changed how many members it won and their summed components.
        """
        expired = [] if self.heaps else list(range(len(self.ids)))
        self.heaps = self.heaps or [[] for _ in centroids]
        for heap, lost in zip(self.heaps, drift):
            while heap and heap[0][0] <= lost + SLACK:
                expired.append(heappop(heap)[1])
        if not expired:
            return []
        rows, before = np.array(expired), self.owner[expired]
        squares = squared_distances(self.vectors[rows], centroids)
        nearest = squares.argmin(axis=1)
        own = np.sqrt(squares[np.arange(len(rows)), nearest])
        squares[np.arange(len(rows)), nearest] = np.iinfo(np.int64).max
        gaps = np.sqrt(squares.min(axis=1)) - own + drift[nearest]
        for cluster, gap, member in zip(nearest.tolist(), gaps.tolist(), expired):
            heappush(self.heaps[cluster], (gap, member))
        self.owner[rows] = nearest
        changes = []
        for cluster in range(len(centroids)):
            won, lost = rows[(nearest == cluster) & (before != cluster)], rows[(before == cluster) & (nearest != cluster)]
            if len(won) + len(lost):
                sums = self.vectors[won].sum(axis=0, dtype=np.int64) - self.vectors[lost].sum(axis=0, dtype=np.int64)
                changes.append({"cluster": cluster, "members": len(won) - len(lost), "sums": sums.tolist()})
        return changes

    def stored(self, moved: list[dict]) -> pa.RecordBatch:
        """The block and its last changes as one row."""
        heaps = [{"gaps": np.array([gap for gap, _ in heap], "<f8").tobytes(),
                  "members": np.array([member for _, member in heap], "<i4").tobytes()} for heap in self.heaps]
        return pa.RecordBatch.from_pylist([{"ids": self.ids.tobytes(), "vectors": self.vectors.tobytes(),
                                            "width": self.vectors.itemsize, "heaps": heaps, "moved": moved}], _BLOCKS)

    def places(self, centroids: np.ndarray) -> pa.RecordBatch:
        """Each vector's cluster and squared distance to its centroid."""
        away = ((self.vectors - centroids[self.owner]) ** 2).sum(axis=1)
        return pa.RecordBatch.from_arrays([pa.array(self.ids), pa.array(self.owner.astype(np.int32)), pa.array(away)], schema=_PLACES)


def _narrow(vectors: np.ndarray) -> np.ndarray:
    """The same numbers in as few bytes as hold them."""
    most = max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)))
    return vectors.astype("<i1" if most < 128 else "<i2" if most < 1 << 15 else "<i4")


def _new_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for first in range(0, len(batch), BLOCK):
            part = batch.slice(first, BLOCK)
            values = part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
            yield Block(part["vec_id"].to_numpy(zero_copy_only=False).astype("<i8"), _narrow(values), [])


def _stored_blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[Block]:
    for batch in batches:
        for row in batch.to_pylist():
            heaps = [list(zip(np.frombuffer(heap["gaps"], "<f8").tolist(), np.frombuffer(heap["members"], "<i4").tolist()))
                     for heap in row["heaps"]]
            yield Block(np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["vectors"], f"<i{row['width']}").reshape(-1, length), heaps)


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids, behind the seed, hash lowest; fewer if there are fewer."""
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")).cast("binary"), 256)
    return np.array([row["vector"] for row in vectors.orderBy(order, "vector").limit(clusters).collect()], np.int64)


def cluster_vectors(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, length: int = 64, scale: int = 64,
                    seed: int = 1) -> DataFrame:
    """Cluster embeddings around ``clusters`` centroids.

    Needs vec_id and embedding; other columns are not read.  Components become whole
    numbers, ``scale`` to 1, and everything after that is exact, so results do not depend
    on how the table is cut.  Each of ``rounds`` rounds brings every vector to its nearest
    centroid (the one with the smaller number if two are equally near) and then moves
    each centroid to its members' mean, rounded down; one without members stays.

    Returns a row for each row: vec_id, cluster, distance (squared, to the final
    centroid), cluster_inertia and inertia (distances summed over the cluster and over
    all) and centroid_sha256 (of the final centroid's components joined by commas).
    Vectors of another length, null ones and those with a null, NaN or infinite component
    are left out, and so are rows without vec_id.  Components beyond 2**27 after scaling count
    as 2**27.  Repeated rows all stay.  With fewer vectors than clusters every
    vector starts a cluster.  An empty table gives an empty table.
    """
    spark = embeddings.sparkSession
    vectors = embeddings.select("vec_id", whole_vectors("embedding", length, scale).alias("vector")).where(
        "vec_id is not null and vector is not null")
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    number = len(centroids)
    drift, sums, sizes = np.zeros(number), np.zeros((number, length), np.int64), np.zeros(number, np.int64)

    def assign(stored: DataFrame | None, schema: pa.Schema) -> DataFrame:
        """All blocks after each vector has been brought to its nearest centroid."""
        first = stored is None

        def run(batches: Iterator[pa.RecordBatch], now=centroids, lost=drift) -> Iterator[pa.RecordBatch]:
            for block in _new_blocks(batches) if first else _stored_blocks(batches, length):
                moved = block.reassign(now, lost)
                yield block.stored(moved) if schema is _BLOCKS else block.places(now)

        return (vectors if first else stored).mapInArrow(run, from_arrow_schema(schema))

    blocks = None
    for _ in range(rounds):
        blocks = materialize(assign(blocks, _BLOCKS))
        total = [F.sum(F.col("sums")[i]) for i in range(length)]
        for cluster, members, *change in blocks.select(F.inline("moved")).groupBy("cluster").agg(F.sum("members"), *total).collect():
            sizes[cluster] += members
            sums[cluster] += change
        means = np.where(sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], centroids)
        way = np.sqrt(((means - centroids) ** 2).sum(axis=1))
        drift = drift + way + [np.delete(way, own).max(initial=0) for own in range(number)]
        centroids = means

    placed = materialize(assign(blocks, _PLACES))
    digest = [sha256(",".join(map(str, each)).encode()).hexdigest() for each in centroids.tolist()]
    inertia = placed.groupBy(F.col("cluster").alias("of")).agg(F.try_sum("distance").alias("cluster_inertia"))
    inertia = inertia.withColumns({"inertia": F.try_sum("cluster_inertia").over(Window.partitionBy()),
                                   "centroid_sha256": F.element_at(F.array(*map(F.lit, digest)), F.col("of") + 1)})
    # One row for each cluster.
    return placed.join(F.broadcast(inertia), F.col("cluster") == F.col("of")).drop("of")
