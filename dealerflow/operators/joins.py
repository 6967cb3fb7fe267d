"""Equi-joins between aggregates.

The analyses avoid joins where a window over an aggregate gives the same
result, but these operators remain for callers that combine their own tables.
Both sides are usually aggregates; a broadcast is only used when the caller
asserts the small side is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_group_stats(df: DataFrame, stats: DataFrame, keys: Sequence[str],
                       broadcast_stats: bool = False) -> DataFrame:
    """Inner equi-join of a fine aggregate to a coarser one; NULL keys drop out."""
    right = F.broadcast(stats) if broadcast_stats else stats
    return df.join(right, list(keys), "inner")


def join_with_default(df: DataFrame, other: DataFrame, keys: Sequence[str],
                      default=0, columns: Sequence[str] | None = None) -> DataFrame:
    """Left outer equi-join, then fill the right side's NULLs with ``default``."""
    joined = df.join(other, list(keys), "left")
    fill = list(columns) if columns is not None else [c for c in other.columns if c not in keys]
    return joined.na.fill(default, subset=fill)

