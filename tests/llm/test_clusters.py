"""Clustering of embeddings against a plain version that compares every vector with every centroid."""

from __future__ import annotations

from hashlib import sha256

import numpy as np

from dealerflow.llm import clusters


def plain(rows: dict[int, np.ndarray], number: int, rounds: int) -> dict[int, tuple]:
    ids = sorted(rows, key=lambda i: sha256(f"1:{i}".encode()).hexdigest())
    vectors = np.array([rows[i] for i in ids])
    centroids = vectors[:number].copy()
    for turn in range(rounds + 1):
        squares = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        own = squares.argmin(axis=1)
        for c in range(len(centroids) if turn < rounds else 0):
            if (own == c).any():
                centroids[c] = vectors[own == c].sum(axis=0) // (own == c).sum()
    away = squares.min(axis=1)
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return {i: (int(c), int(d), int(away[own == c].sum()), int(away.sum()), digests[c]) for i, c, d in zip(ids, own, away)}


def test_clusters_equal_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(clusters, "BLOCK", 64)
    rng = np.random.default_rng(4)
    points = rng.standard_normal((700, 8)) + 2 * rng.integers(-1, 2, (700, 1))
    points[100:400] = points[100]  # a third are equal
    points[400:420] = np.round(points[400:420])  # ties
    points = points.astype(np.float32)
    odd = [(9000, None, "x"), (9001, [1.0] * 7, "x"), (9002, [None] + [1.0] * 7, "x"), (9003, [float("nan")] * 8, "x"),
           (9004, [float("inf")] + [0.0] * 7, "x"), (9005, [], "x"), (None, [1.0] * 8, "x")]
    table = spark.createDataFrame([(i, p.tolist(), "x") for i, p in enumerate(points)] + odd, "vec_id long, embedding array<float>, cluster string")
    for number, rounds in [(16, 3), (5, 12), (1, 2)]:
        got = {row[0]: tuple(row[1:]) for row in clusters.cluster_vectors(table, number, rounds, 8).collect()}
        assert got == plain({i: np.floor(64 * p.astype(float)).astype(int) for i, p in enumerate(points)}, number, rounds)


def test_only_expired_vectors_are_measured_again():
    rng = np.random.default_rng(1)
    centroids = np.array([[0, 0], [10_000, 0]])
    vectors = np.concatenate((rng.integers(-50, 50, (100, 2)), [[4990, 0]]))
    block = clusters.Block(np.arange(101), vectors, [])
    block.reassign(centroids, np.zeros(2))
    measured = []
    real = clusters.squared_distances
    clusters.squared_distances = lambda v, c: measured.append(len(v)) or real(v, c)
    try:
        moved = block.reassign(centroids - [30, 0], np.array([60.0, 60.0]))
    finally:
        clusters.squared_distances = real
    assert measured == [1] and [change["members"] for change in moved] == [-1, 1]


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1e30]), (2, [0.25, -1.0]), (2, [0.25, -1.0])], "vec_id long, embedding array<double>")
    got = sorted(map(tuple, clusters.cluster_vectors(table, length=2).select("vec_id", "distance").collect()))
    assert got == [(1, 0), (2, 0), (2, 0)]
    empty = clusters.cluster_vectors(table.limit(0), length=2)
    assert empty.count() == 0 and empty.columns == clusters.cluster_vectors(table, length=2).columns
