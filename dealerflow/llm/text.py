"""Text measures shared by the operators.

A word is a maximal run of characters other than the six ASCII white-space
characters, which is exactly how ``bytes.split()`` cuts UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of words as a long; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def together(texts: Sequence[str | None], characters: int = 1_000_000) -> Iterator[slice]:
    """Cut a batch into runs of texts of about so many characters, to bound what a worker holds."""
    first, held = 0, 0
    for place, text in enumerate(texts):
        held += len(text or "")
        if held >= characters or place == len(texts) - 1:
            yield slice(first, place + 1)
            first, held = place + 1, 0


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """Column names like ``wanted`` that ``df`` does not have yet."""
    taken = {name.lower() for name in df.columns}
    found = []
    for name in wanted:
        while name in taken:
            name = f"_{name}"
        taken.add(name)
        found.append(name)
    return found


def window_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of each window of ``size`` words, the same in every process."""
    n = len(words)
    if n < size:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(crc32, words), np.uint64, n)
    out = np.zeros(n - size + 1, np.uint64)
    for k in range(size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += each[k:n - size + 1 + k]
        out ^= out >> np.uint64(29)
    return out


def repeated_window_words(words: list[bytes], size: int = 5) -> int:
    """Words that lie in a ``size``-word window occurring twice or more."""
    hashes = window_hashes(words, size)
    if len(hashes) < 2:
        return 0
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return 0
    suspects = np.unique(np.concatenate((order[1:][same], order[:-1][same])))
    # Hashes can collide: compare the suspected windows themselves.
    seen: dict[tuple, int] = {}
    windows = [tuple(words[i:i + size]) for i in suspects.tolist()]
    for window in windows:
        seen[window] = seen.get(window, 0) + 1
    edges = np.zeros(len(words) + 1, np.int64)
    repeated = suspects[[seen[window] > 1 for window in windows]]
    edges[repeated] += 1
    edges[repeated + size] -= 1
    return int((np.cumsum(edges) > 0).sum())
