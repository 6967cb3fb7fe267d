"""Dashboard views derived from silver: body-type shares and vehicle age."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerflow.functions.parsing import listing_year
from dealerflow.operators.aggregates import count_by, pivot_counts, share_by, unpivot_counts
from dealerflow.plans.analyses import _BODY_ROWS, _LISTING_YEAR, _SILVER, CITY_BODY_TYPES, body_type_rows


def body_type_share(silver: DataFrame, by_city: bool = False,
                    types: Sequence[str] = CITY_BODY_TYPES) -> DataFrame:
    """Percentage of each counted body type among a listing year's listings of
    those types, over all cities or per city.

    Counts are one conditional-count aggregate (one row per year or city and
    year), unpivoted to one row per body type so that absent types appear with
    count 0; the share's denominator is a window over those few rows.
    """
    keys = ["city", "year"] if by_city else ["year"]
    wide = pivot_counts(body_type_rows(silver, types), keys, "body_type", types)
    long = unpivot_counts(wide, keys, types, "body_type", "count")
    return share_by(long, keys, "count", "share").select(*keys, "body_type", "count", "share")


def _aged(silver: DataFrame) -> DataFrame:
    rows = silver.withColumn("listing_year", listing_year())
    rows = rows.where(F.col("listing_year").isNotNull() & F.col("year").isNotNull())
    return rows.withColumn("age", F.col("listing_year") - F.col("year"))


def average_age(silver: DataFrame) -> DataFrame:
    """Mean vehicle age at listing (listing year minus model year) per listing year."""
    return _aged(silver).groupBy("listing_year").agg(
        F.count(F.lit(1)).alias("listing_count"), F.avg("age").alias("avg_age"))


def age_distribution(silver: DataFrame) -> DataFrame:
    """Count and share of listings per listing year and vehicle age."""
    counts = count_by(_aged(silver), ["listing_year", "age"])
    return share_by(counts, ["listing_year"], "count", "share")


def _grid(keys: str, source: str) -> str:
    """Every (keys, body type) row: one select per counted type, unioned."""
    return "\n  UNION ALL\n".join(f"SELECT {keys}, '{t}' AS body_type FROM {source}"
                                   for t in CITY_BODY_TYPES)


BODY_TYPE_SHARE_SQL = _BODY_ROWS + f"""
, years AS (SELECT DISTINCT year FROM body_rows)
, counts AS (SELECT year, body_type, count(*) AS n FROM body_rows GROUP BY 1, 2)
, grid AS (
  {_grid("year", "years")}
), filled AS (
  SELECT g.year, g.body_type, coalesce(c.n, 0) AS n
  FROM grid g LEFT JOIN counts c ON c.year = g.year AND c.body_type = g.body_type
)
SELECT year, body_type, CAST(n AS BIGINT) AS count,
  n * 100e0 / sum(n) OVER (PARTITION BY year) AS share
FROM filled
"""

BODY_TYPE_SHARE_BY_CITY_SQL = _BODY_ROWS + f"""
, cells AS (SELECT DISTINCT city, year FROM body_rows)
, counts AS (SELECT city, year, body_type, count(*) AS n FROM body_rows GROUP BY 1, 2, 3)
, grid AS (
  {_grid("city, year", "cells")}
), filled AS (
  SELECT g.city, g.year, g.body_type, coalesce(c.n, 0) AS n
  FROM grid g
  LEFT JOIN counts c ON c.city = g.city AND c.year = g.year AND c.body_type = g.body_type
)
SELECT city, year, body_type, CAST(n AS BIGINT) AS count,
  n * 100e0 / sum(n) OVER (PARTITION BY city, year) AS share
FROM filled
"""

_AGED = _SILVER + f"""
, aged AS (
  SELECT CAST({_LISTING_YEAR} AS INTEGER) AS listing_year, year,
         CAST({_LISTING_YEAR} AS INTEGER) - year AS age
  FROM silver WHERE {_LISTING_YEAR} IS NOT NULL AND year IS NOT NULL
)
"""

AVERAGE_AGE_SQL = _AGED + """
SELECT listing_year, CAST(count(*) AS BIGINT) AS listing_count, avg(age) AS avg_age
FROM aged GROUP BY 1
"""

AGE_DISTRIBUTION_SQL = _AGED + """
, counts AS (SELECT listing_year, age, count(*) AS n FROM aged GROUP BY 1, 2)
SELECT listing_year, age, CAST(n AS BIGINT) AS count,
  n * 100e0 / sum(n) OVER (PARTITION BY listing_year) AS share
FROM counts
"""
