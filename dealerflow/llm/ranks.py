"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerflow.llm.text import free_names


def running_total(df: DataFrame, by: list[str], size: str, key: str, out: str, slices: int = 1024) -> DataFrame:
    """Add ``out``: the sum of ``size`` over the earlier rows of the same ``by`` group.

    A group is cut into ``slices`` by a hash of ``key``, so that one holding a third
    of all rows is summed by many tasks.  Order within a group is by slice, then by
    ``key`` and ``size``; it is the same on every run.  Rows of one slice that share
    key and size are interchangeable.  Nulls in ``by`` form a group of their own.
    """
    part, before, *keys = free_names(df, "slice", "before", *[f"group{i}" for i in range(len(by) + 1)])
    cut = df.withColumn(part, F.pmod(F.xxhash64(key), F.lit(slices)).cast("int"))
    groups = [*by, part]
    sums = cut.groupBy(*[F.col(name).alias(k) for name, k in zip(groups, keys)]).agg(F.sum(size).alias(before))
    earlier = Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    within = Window.partitionBy(*groups).orderBy(key, size).rowsBetween(Window.unboundedPreceding, -1)
    cut = cut.withColumn(out, F.coalesce(F.sum(size).over(within), F.lit(0)))
    same = [F.col(name).eqNullSafe(F.col(k)) for name, k in zip(groups, keys)]
    return cut.join(sums, same).withColumn(out, (F.col(out) + F.col(before)).cast("long")).drop(part, before, *keys)
