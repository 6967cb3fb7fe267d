"""Window operators, sorting and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                name: str = "rank") -> DataFrame:
    """Position of each row within its partition, from 1."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  n: int = 1, rank_name: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group under ``order``.

    Spark plans ``row_number() <= n`` as a window group limit, so each task
    keeps at most ``n`` rows per group before the final window.
    """
    name = rank_name or "_rank"
    ranked = number_rows(df, keys, order, name).where(F.col(name) <= n)
    return ranked if rank_name else ranked.drop(name)


def with_group_mean(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
                    prefix: str = "avg_") -> DataFrame:
    """Each row with the mean of ``measures`` over its partition."""
    w = Window.partitionBy(*keys)
    return df.withColumns({f"{prefix}{m}": F.avg(m).over(w) for m in measures})


def sort_result(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Global ascending sort, NULLs first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() if isinstance(k, str) else k for k in keys])
