"""Grouped aggregates.

Every aggregate here is built from Spark's declarative aggregate functions, so
the physical plan gets a partial (map-side) aggregate before the shuffle: a hot
key is reduced to one row per partition before it is exchanged, which keeps
skewed groups from landing as raw rows on one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Row count per group; NULL keys form groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def summarize_by(df: DataFrame, keys: Sequence[str], measure: str,
                 prefix: str | None = None, count_name: str = "count") -> DataFrame:
    """Mean, minimum, maximum and row count of ``measure`` per group."""
    p = prefix if prefix is not None else measure
    return df.groupBy(*keys).agg(
        F.avg(measure).alias(f"avg_{p}"),
        F.min(measure).alias(f"min_{p}"),
        F.max(measure).alias(f"max_{p}"),
        F.count(F.lit(1)).alias(count_name),
    )


def global_max(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """One-row table with the largest value of ``column`` (NaN is largest)."""
    return df.agg(F.max(column).alias(name or f"max_{column}"))


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct projection."""
    return df.select(*columns).distinct()


def rate_by(df: DataFrame, keys: Sequence[str], condition: Column, scale: int = 2,
            total: str = "total_count", matched: str = "matched_count",
            rate: str = "percentage") -> DataFrame:
    """Rows, rows meeting ``condition`` and their rounded percentage, per group."""
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(total),
        F.count_if(F.coalesce(condition, F.lit(False))).alias(matched),
    )
    return out.withColumn(rate, F.round(F.col(matched) * 100.0 / F.col(total), scale))


def share_by(df: DataFrame, parent: Sequence[str], count_col: str = "count",
             name: str = "share", scale: int | None = None) -> DataFrame:
    """Each row's ``count_col`` as a percentage of its parent group's total.

    ``df`` is already aggregated (one row per category within the parent), so
    the window only sees as many rows as there are categories.
    """
    total = F.sum(count_col).over(Window.partitionBy(*parent))
    share = F.try_divide(F.col(count_col) * 100.0, total)
    if scale is not None:
        share = F.round(share, scale)
    return df.withColumn(name, share)


def pivot_observed(df: DataFrame, keys: Sequence[str], category: str, value: str,
                   values: Sequence | None = None) -> DataFrame:
    """Pivot ``category`` into columns holding ``sum(value)``.

    With ``values`` omitted the distinct categories are found first, in one
    small aggregate job; pass them when they are known to skip that job.
    """
    grouped = df.groupBy(*keys)
    pivoted = grouped.pivot(category, list(values)) if values is not None else grouped.pivot(category)
    return pivoted.agg(F.sum(value))


def pivot_counts(df: DataFrame, keys: Sequence[str], category: str,
                 values: Sequence[str]) -> DataFrame:
    """Counts of each listed category value as columns, zero when absent.

    Written as one aggregate of conditional counts rather than a pivot: there
    is no discovery job and no NULL cells to fill.
    """
    return df.groupBy(*keys).agg(
        *[F.count_if(F.col(category) == F.lit(v)).alias(v) for v in values]
    )


def unpivot_counts(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                   category: str, count_col: str = "count") -> DataFrame:
    """Turn one column per category back into (category, count) rows."""
    return df.unpivot(list(keys), list(values), category, count_col)


def segment_sums(df: DataFrame, parent: Sequence[str], segment: Sequence[str],
                 measures: Mapping[str, str]) -> DataFrame:
    """Sum and non-NULL count of each measure per (parent, segment) group.

    ``measures`` maps a source column to an output stem; the columns are
    ``_sum_<stem>`` and ``_n_<stem>``.  Mergeable, so a stream can keep it.
    """
    aggs = []
    for src, stem in measures.items():
        aggs += [F.sum(src).alias(f"_sum_{stem}"), F.count(src).alias(f"_n_{stem}")]
    return df.groupBy(*parent, *segment).agg(*aggs)


def compare_segments(sums: DataFrame, parent: Sequence[str], measures: Mapping[str, str]) -> DataFrame:
    """From :func:`segment_sums`, each segment's mean and its parent's mean.

    The parent mean is over the parent's rows (total sum over total count,
    not a mean of segment means); its totals are window sums over the few
    aggregated rows, so no join or second scan is needed.
    """
    w = Window.partitionBy(*parent)
    cols = {}
    for stem in measures.values():
        cols[f"avg_{stem}_by_segment"] = F.try_divide(F.col(f"_sum_{stem}"), F.col(f"_n_{stem}"))
        cols[f"avg_{stem}_all"] = F.try_divide(F.sum(f"_sum_{stem}").over(w),
                                               F.sum(f"_n_{stem}").over(w))
    out = sums.withColumns(cols)
    return out.drop(*[c for c in sums.columns if c.startswith("_")])


def compare_to_group(df: DataFrame, parent: Sequence[str], segment: Sequence[str],
                     measures: Mapping[str, str]) -> DataFrame:
    """Per segment mean against the parent mean, for each measure.

    ``measures`` maps a source column to an output stem.  The result has, per
    (parent, segment) row, ``avg_<stem>_by_segment`` and ``avg_<stem>_all``.
    """
    return compare_segments(segment_sums(df, parent, segment, measures), parent, measures)
