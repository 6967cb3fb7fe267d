"""What a vehicle should cost: estimates learned from earlier listings, and live
offers against comparable ones."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerflow.functions.parsing import calendar_date
from dealerflow.operators.aggregates import summarize_by
from dealerflow.operators.joins import join_with_default
from dealerflow.operators.projections import filter_present, rename_columns, require_values

# Everything a listing says that may move its price, but for the price itself.
_TEXTS = ["make_name", "model_name", "body_type", "fuel_type", "transmission"]
_FLAGS = ["frame_damaged", "has_accidents"]


def _price_features(listings: DataFrame) -> DataFrame:
    """Features without nulls: texts alone and together, and numbers brought near 1."""
    text = {name: F.coalesce(name, F.lit("?")) for name in _TEXTS}
    flags = {name: F.coalesce(name, F.lit(False)).cast("string") for name in _FLAGS}

    def number(value: Column) -> Column:
        return F.when(value.isNotNull() & ~F.isnan(value), value).otherwise(0.0)

    age = F.greatest(F.lit(-2.0), F.least(F.lit(40.0), 2020.0 - F.col("year").cast("double")))
    miles = F.greatest(F.lit(0.0), F.least(F.lit(5e5), F.col("mileage").cast("double")))
    power = F.greatest(F.lit(0.0), F.least(F.lit(1500.0), F.col("horsepower").cast("double")))
    return listings.withColumns({f"f_{k}": v for k, v in {**text, **flags}.items()} | {
        "f_make_model": F.concat_ws("|", text["make_name"], text["model_name"]),
        "f_year": F.coalesce(F.col("year").cast("string"), F.lit("?")),
        "f_age": number(age) / 10, "f_miles": number(miles) / 1e5, "f_power": number(power) / 200,
        "f_no_miles": F.col("mileage").isNull().cast("double"), "f_no_power": F.col("horsepower").isNull().cast("double")})


def estimate_prices(listings: DataFrame, since: str = "2020-09-01") -> DataFrame:
    """Estimated asking prices of the listings from day ``since`` on.

    ``listings`` is silver with ``listing_id``.  A linear model of the price's
    logarithm is fitted to all earlier listings with a price above 0; texts enter it
    by their hashes, so new makes or models still get an estimate.  Estimates are
    held within the range of prices learned from.  Without any earlier price there
    is nothing to learn, and the estimate is 1.  Rows whose listing date is no
    calendar date are left out; repeated rows stay.
    """
    dated = _price_features(listings.withColumn("day", calendar_date("listed_date")))
    known = require_values(dated, ["price"]).where(
        (F.col("day") < F.lit(since).cast("date")) & (F.col("price") > 0) & (F.col("price") < float("inf"))).withColumn("log_price", F.log("price"))
    asked = dated.where(F.col("day") >= F.lit(since).cast("date"))
    least, most = known.agg(F.min("log_price"), F.max("log_price")).first()
    if least is None:
        return asked.select("listing_id", "price", F.lit(1.0).alias("estimated_price"))
    names = [name for name in dated.columns if name.startswith("f_")]
    model = Pipeline(stages=[
        FeatureHasher(inputCols=names, outputCol="features", numFeatures=1 << 14),
        LinearRegression(labelCol="log_price", regParam=1e-3, maxIter=50, solver="l-bfgs"),
    ]).fit(known.select(*names, "log_price"))
    estimate = F.exp(F.greatest(F.lit(least), F.least(F.lit(most), F.col("prediction"))))
    return model.transform(asked.select("listing_id", "price", *names)).select(
        "listing_id", "price", estimate.alias("estimated_price"))


def live_price_check(current: DataFrame, silver: DataFrame) -> DataFrame:
    """Each live listing's asking price against the mean of comparable silver listings.

    ``current`` holds each listing's latest state.  Comparable are silver rows with a
    price and the same make, model and model year.  Listings without a price are left
    out; those without comparables have a count of 0 and nulls.
    """
    key = ["make", "model", "year"]
    priced = rename_columns(filter_present(silver, ["price"]), {"make_name": "make", "model_name": "model"})
    means = summarize_by(priced, key, "price", count_name="comparable_count").select(*key, "comparable_count", "avg_price")
    offers = filter_present(current, ["price"]).select("id", *key, "price")
    return join_with_default(offers, means, key, 0, ["comparable_count"]).select(
        "id", *key, "price", "comparable_count", "avg_price",
        F.try_divide(100 * (F.col("price") - F.col("avg_price")), F.col("avg_price")).alias("percent_diff"))


# Reference SQL (DuckDB) over views current_listings and silver.
LIVE_PRICE_CHECK_SQL = """
SELECT c.id, c.make, c.model, c.year, c.price, count(s.price) AS comparable_count, avg(s.price) AS avg_price,
  CASE WHEN avg(s.price) <> 0 THEN 100 * (c.price - avg(s.price)) / avg(s.price) END AS percent_diff
FROM current_listings c LEFT JOIN silver s
  ON s.make_name = c.make AND s.model_name = c.model AND s.year = c.year
WHERE c.price IS NOT NULL
GROUP BY c.id, c.make, c.model, c.year, c.price
"""
