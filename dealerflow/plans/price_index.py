"""How asking prices move from month to month, whatever is on offer."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerflow.functions.parsing import calendar_date

INDEX_SCHEMA = "month string, listing_count bigint, price_index double"
_KIND = ["make_name", "model_name", "age"]


def _month_cells(silver: DataFrame) -> DataFrame:
    """Listings and the sum of their log prices, for each kind of vehicle and month."""
    dated = silver.withColumn("day", calendar_date("listed_date")).where(
        F.col("day").isNotNull() & F.col("year").isNotNull() & (F.col("price") > 0) & (F.col("price") < float("inf")))
    return dated.groupBy("make_name", "model_name", (F.year("day") - F.col("year")).alias("age"), F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("n"), F.sum(F.log("price")).alias("logs"))


def _joined_to(base: int, weights: np.ndarray) -> np.ndarray:
    """Which months a chain of positive weights joins to ``base``."""
    found = np.zeros(len(weights), bool)
    found[base] = True
    while True:
        more = found | (weights[found] > 0).any(axis=0)
        if (more == found).all():
            return found
        found = more


def price_index(silver: DataFrame) -> DataFrame:
    """Monthly price index; 100 is the month with the most listings, the earliest if tied.

    Each vehicle's log price is taken as that of its kind (make, model and age) plus that
    of the month, fitted by least squares to all listings with a price above 0, a model year
    and a calendar date.  A kind's own price level drops out of the equations, which
    leaves one for each month.  Their coefficients are sums over kinds that Spark adds up; only
    these, a number for each two months, come to the driver to be solved.  Months that
    share no kind with the others, not even through further months, have a null index.
    """
    spark = silver.sparkSession
    kinds = _month_cells(silver).groupBy(*_KIND).agg(
        F.sum("n").alias("total"), (F.sum("logs") / F.sum("n")).alias("mean"),
        F.sort_array(F.collect_list(F.struct("month", "n", "logs"))).alias("months"))  # one entry for a month at most
    one = kinds.select("total", "mean", "months", F.explode("months").alias("a"))
    later = F.filter("months", lambda m: m["month"] > F.col("a.month"))
    # The first entry of each month stands for the month itself, the others for its links to later months.
    links = F.concat(F.array(F.struct(F.lit(None).cast("string").alias("month"), F.col("a.n").alias("n"), (F.col("a.logs") - F.col("a.n") * F.col("mean")).alias("value"))),
                     F.transform(later, lambda m: F.struct(m["month"].alias("month"), m["n"].alias("n"), (F.col("a.n") * m["n"] / F.col("total")).alias("value"))))
    sums = one.select(F.col("a.month").alias("month"), F.explode(links).alias("b")).groupBy("month", F.col("b.month").alias("other")).agg(
        F.sum("b.n").alias("n"), F.sum("b.value").alias("value")).collect()
    months = sorted((row["month"], row["n"], row["value"]) for row in sums if row["other"] is None)
    if not months:
        return spark.createDataFrame([], INDEX_SCHEMA)
    place = {month: i for i, (month, _, _) in enumerate(months)}
    weights = np.zeros((len(months), len(months)))
    for row in sums:
        if row["other"] is not None:
            a, b = place[row["month"]], place[row["other"]]
            weights[a, b] = weights[b, a] = row["value"]
    base = max(range(len(months)), key=lambda i: (months[i][1], -i))
    joined = _joined_to(base, weights)
    free = joined.copy()
    free[base] = False
    levels = np.zeros(len(months))
    equations = np.diag(weights.sum(axis=1)) - weights
    levels[free] = np.linalg.solve(equations[np.ix_(free, free)], np.array([excess for _, _, excess in months])[free])
    rows = [(month, n, float(100 * np.exp(levels[i])) if joined[i] else None) for i, (month, n, _) in enumerate(months)]
    return spark.createDataFrame(rows, INDEX_SCHEMA)
