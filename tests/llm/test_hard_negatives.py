"""Hard negatives against a plain version that scores every vector."""

from __future__ import annotations

import numpy as np

from dealerflow.llm import hard_negatives
from dealerflow.llm.hard_negatives import Codes

KIND = "vec_id long, embedding array<float>, label int, rank string"


def plain(rows: list[tuple], every: int) -> list[tuple]:
    """rows hold vec_id, whole vector and label."""
    found = []
    for a, vector, label in rows:
        if a % every:
            continue
        scored = sorted((-int(vector @ v), i, other) for i, v, other in rows if i != a)
        for ps, p, _ in [row for row in scored if row[2] == label][:5]:
            fits = [(-ns, n) for ns, n, other in scored if other != label and -30 * ps <= -100 * ns <= -90 * ps]
            found += [(a, p, rank, n, -ps, ns) for rank, (ns, n) in enumerate(fits[:10], 1)]
    return sorted(found)


def test_negatives_equal_full_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 100)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((600, 64)) / 8
    vectors[200:260] = vectors[20]  # many equal scores
    vectors[300:340] = vectors[40] + rng.standard_normal((40, 64)) / 40
    labels = np.where(rng.random(600) < 0.4, 1, rng.integers(0, 10, 600))
    vectors = vectors.astype(np.float32)
    # Made-up odd rows: no vector, no label, numbers that are none.
    odd = [(1000, None, 1, "x"), (1020, vectors[0].tolist(), None, "x"), (1040, [None] * 64, 1, "x"), (None, vectors[1].tolist(), 1, "x"),
           (1060, [float("nan")] * 64, 1, "x"), (1080, [float("inf")] * 64, 1, "x")]
    table = spark.createDataFrame([(i, v.tolist(), int(c), "x") for i, (v, c) in enumerate(zip(vectors, labels))] + odd, KIND)
    got = hard_negatives.hard_negatives(table, "vec_id % 20 = 0")
    whole = [(i, np.floor(256 * v.astype(float)).astype(int), int(c)) for i, (v, c) in enumerate(zip(vectors, labels))]
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == plain(whole, 20)


def test_scores_lie_in_their_intervals_and_most_vectors_are_passed_over():
    rng = np.random.default_rng(2)
    for size in (3, 64, 100):
        vectors, anchors = (np.rint(256 * rng.standard_normal((n, size)) / np.sqrt(size)) for n in (2000, 20))
        vectors[:5], anchors[0] = 0, 0
        vectors[5:25] = anchors
        low, high = Codes(vectors).intervals(anchors)
        scores = anchors @ vectors.T
        assert ((low <= scores) & (scores <= high)).all()
        if size == 64:
            assert (high[1:] >= 0.9 * (anchors[1:] ** 2).sum(axis=1)[:, None]).mean() < 0.01


def test_odd_tables(spark):
    table = spark.createDataFrame([(0, [1.0, 0.5], 1, ""), (1, [1.0], 1, ""), (2, [0.5], 2, ""), (2, [0.5], 2, ""), (3, [], 2, ""),
                                   (0, [1.0, 0.5], 1, "")], KIND)
    got = sorted(map(tuple, hard_negatives.hard_negatives(table).collect()))
    assert got == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 2, 65536, 32768)]
    assert hard_negatives.hard_negatives(table.limit(0)).count() == 0
