"""Weighted minhash signatures by throwing darts.

Every element of a weighted set owns a half-open strip of weights from 0 to its
weight.  Darts fall on the strip at random weights, in order of rising rank, fixed by
hashes of the element alone.  Each dart belongs to one coordinate of the signature,
and the earliest dart of each coordinate is its value.  Two sets agree in a coordinate
with a probability equal to their weighted Jaccard similarity.  A set needs about
k * log(k) darts in all, however many elements it has.
"""

from __future__ import annotations

import numpy as np

_GOLD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _strips(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut strips at 1, 2, 4, ...: the element, lower end and width of each part."""
    parts = np.maximum(0, np.ceil(np.log2(weights))).astype(np.int64) + 1
    element = np.repeat(np.arange(len(weights)), parts)
    nth = np.arange(len(element)) - np.repeat(np.cumsum(parts) - parts, parts)
    low = np.where(nth == 0, 0.0, 2.0 ** (nth - 1))
    return element, low, np.where(nth == 0, 1.0, low)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, owners: int, k: int) -> np.ndarray:
    """Signatures of ``owners`` sets, a row of ``k`` numbers each.

    ``elements`` are 64-bit hashes with positive ``weights``, each belonging to set
    ``owner``.  Every set needs at least one element.
    """
    total = np.bincount(owner, weights, owners)
    reach = k * (np.log(k) + 4) / total
    best = np.full(owners * k, np.iinfo(np.uint64).max, np.uint64)
    element, low, width = _strips(weights)
    missing = np.ones(owners, bool)
    while missing.any():
        at = np.flatnonzero(missing[owner[element]])
        state = mixed(elements[element[at]] + low[at].astype(np.uint64) * _GOLD)
        rank = np.zeros(len(at))
        while len(at):
            state = state + _GOLD
            h = mixed(state)
            rank = rank - np.log((np.right_shift(h, np.uint64(11)).astype(float) + 1) / 2.0 ** 53) / width[at]
            near = rank <= reach[owner[element[at]]]
            at, state, rank, h = at[near], state[near], rank[near], mixed(h[near] ^ _GOLD)
            weight = low[at] + width[at] * ((h & np.uint64(0xFFFFF)).astype(float) / 2.0 ** 20)
            hit = weight < weights[element[at]]
            slot = owner[element[at][hit]] * k + ((h[hit] >> np.uint64(20)) % np.uint64(k)).astype(np.int64)
            dart = (rank[hit].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (mixed(h[hit]) >> np.uint64(32))
            np.minimum.at(best, slot, dart)
        missing = (best.reshape(owners, k) == np.iinfo(np.uint64).max).any(axis=1)
        reach = np.where(missing, 2 * reach, reach)
    return best.reshape(owners, k)
