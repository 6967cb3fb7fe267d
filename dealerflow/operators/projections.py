"""Row filters and column projections."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names not present are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present)


def project(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Keep exactly ``columns``, in that order."""
    return df.select(*columns)


def require_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows where any listed column is NULL (or a NaN double)."""
    return df.na.drop(how="any", subset=list(columns))


def all_present(columns: Iterable[str]) -> Column:
    """AND of not-NULL tests; NaN counts as present."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(name).isNotNull()
    return cond


def filter_present(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where every listed column is non-NULL (NaN is kept)."""
    return df.where(all_present(columns))


def filter_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Keep rows whose ``column`` equals one of ``values`` (case-sensitive)."""
    return df.where(F.col(column).isin(list(values)))


def filter_since(df: DataFrame, column: str, bound) -> DataFrame:
    """Keep rows with ``column >= bound`` (inclusive lower bound)."""
    return df.where(F.col(column) >= F.lit(bound))


def fill_missing(df: DataFrame, value, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NULLs with ``value`` in ``columns`` (all of a matching type if None)."""
    return df.na.fill(value, subset=list(columns) if columns is not None else None)


def coerce_types(df: DataFrame, conversions: Mapping[str, Column]) -> DataFrame:
    """Replace columns by converted expressions in one projection."""
    return df.withColumns(dict(conversions))
