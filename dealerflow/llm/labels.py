"""Labelled rows for training, kept apart from those held out for testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column | str, folds: int) -> Column:
    """A number below ``folds`` that depends on nothing but the key, read as text; null for a null key."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string").cast("binary")) % folds


def hashed_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, the same ones on every run: those whose keys hash lowest.

    Rows whose hash leaves little hope of being among them are dropped where they are read.
    """
    place = F.xxhash64(key)
    number = rows.count()
    hoped = 2 * most + 100
    if number > hoped:
        # Over twice as many as asked for pass on average, so fewer practically never do.
        rows = rows.where(place <= int(-2 ** 63 + 2 ** 64 * hoped / number))
    return rows.orderBy(place, key).limit(most)
