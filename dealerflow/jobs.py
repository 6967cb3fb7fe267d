"""Runnable jobs: each takes a session and the folder holding the source
tables (``listings_raw``, ``api_pages``, ``feed_lines`` as Parquet) and
returns the job's result as a DataFrame, unevaluated.

These are the entry points a scheduler or notebook calls; the logic lives in
``dealerflow.plans``, ``dealerflow.sources`` and ``dealerflow.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerflow.functions.json import utc_timestamp
from dealerflow.plans import analyses, cleaning, dashboards, names, nearby, pricing, reports
from dealerflow.plans import feed as feed_plan
from dealerflow.plans import price_index as index_plan
from dealerflow.sources import feed as feed_source
from dealerflow.sources import pages as page_source
from dealerflow.sources.tables import read_silver, write_version
from dealerflow.session import result_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One source table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw listings as landed (all text)."""
    return read_table(spark, tables_dir, "listings_raw")


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned listings, computed from bronze."""
    return cleaning.clean_listings(bronze(spark, tables_dir))


def _kept(spark: SparkSession, result: DataFrame, job: str, tables_dir: str) -> DataFrame:
    """``result`` in place of what the job's table held, read back from it."""
    return spark.read.parquet(write_version(result, result_dir(spark, job, tables_dir)))


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed silver listings from the raw listing text, written as the newest
    version of the silver table in the shared folder and read back from it."""
    return _kept(spark, silver(spark, tables_dir), "silver", tables_dir)


def listing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw listings that cleaning drops, with the first missing required value,
    written to a reject table in the shared folder and read back from it."""
    return _kept(spark, cleaning.listing_rejects(bronze(spark, tables_dir)), "listing-rejects", tables_dir)


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per converted column: kept rows with raw text, and those whose text does not read."""
    return cleaning.cleaning_report(bronze(spark, tables_dir))


def popular_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most-listed make and model per city, body type and listing year."""
    return analyses.popular_models(silver(spark, tables_dir))


def popular_models_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most-listed make and model pairs per city, body type and listing year."""
    return analyses.popular_models_ranked(silver(spark, tables_dir), 3)


def consumption_by_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fuel consumption of gasoline vehicles per model year and horsepower."""
    return analyses.consumption_by_power(silver(spark, tables_dir), "Gasoline")


def daily_model_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean asking price per make, model, model year and listing day."""
    return analyses.daily_model_price(silver(spark, tables_dir))


def monthly_fuel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of each month's listings per fuel type, one column per fuel seen."""
    return analyses.monthly_fuel_mix(silver(spark, tables_dir))


def damage_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of damaged vehicles per footprint band."""
    return analyses.damage_by_size(silver(spark, tables_dir))


def price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per model year and 1000-dollar price bucket."""
    return analyses.price_histogram(silver(spark, tables_dir))


def overall_price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per 1000-dollar price bucket over all model years."""
    return analyses.overall_price_histogram(silver(spark, tables_dir))


def market_days_by_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days-on-market mean, extremes and count per number of previous owners."""
    return analyses.market_days_by_owners(silver(spark, tables_dir))


def color_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each colour's mean price and days on market against its model's mean."""
    return analyses.color_impact(silver(spark, tables_dir))


def body_types_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of six body types per city and listing year, one column each."""
    return analyses.body_types_by_city(silver(spark, tables_dir))


def model_year_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per listing year and model year, with the mean model year."""
    return analyses.model_year_profile(silver(spark, tables_dir))


def max_listing_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest asking price."""
    return analyses.max_listing_price(silver(spark, tables_dir))


def body_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of each of six body types per listing year."""
    return dashboards.body_type_share(silver(spark, tables_dir))


def body_type_share_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of each of six body types per city and listing year."""
    return dashboards.body_type_share(silver(spark, tables_dir), by_city=True)


def average_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean vehicle age at listing per listing year."""
    return dashboards.average_age(silver(spark, tables_dir))


def age_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of listings per listing year and vehicle age."""
    return dashboards.age_distribution(silver(spark, tables_dir))


def duplicate_vins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles listed more than once, with how often and when."""
    return reports.duplicate_vins(silver(spark, tables_dir))


def price_quantiles_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate price quartiles per model year."""
    return reports.price_quantiles_by_year(silver(spark, tables_dir))


def market_days_quantiles_by_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days on market per owner count."""
    return reports.market_days_quantiles_by_owners(silver(spark, tables_dir))


def consumption_trend_by_fuel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of combined consumption against horsepower per fuel."""
    return reports.consumption_trend_by_fuel(silver(spark, tables_dir))


def file_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of landed files sharing rows, to spot re-delivered data."""
    return reports.file_overlap(bronze(spark, tables_dir))


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing feed as landed lines."""
    return read_table(spark, tables_dir, "feed_lines")


def api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored API page fetches."""
    return read_table(spark, tables_dir, "api_pages")


def parse_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of the feed lines that are JSON objects; the other lines
    go to a quarantine table in the shared folder."""
    return feed_source.parse_with_quarantine(feed_lines(spark, tables_dir),
                                             result_dir(spark, "feed-quarantine", tables_dir))


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that are not JSON objects, with the reason, written to a
    quarantine table in the shared folder and read back from it."""
    return _kept(spark, feed_source.feed_rejects(feed_lines(spark, tables_dir)), "feed-rejects", tables_dir)


def dedupe_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records without redelivered copies, each from its first arrival."""
    return feed_plan.dedupe_feed(feed_lines(spark, tables_dir))


def unnest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listing record of the stored API responses."""
    return page_source.unnest_responses(api_pages(spark, tables_dir))


def stamp_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored records re-stamped with creation time 2024-03-15 12:00:00 UTC."""
    at = utc_timestamp(F.lit("2024-03-15 12:00:00"))
    return feed_plan.stamp_records(unnest_responses(spark, tables_dir), at)


def perturb_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored records' prices scaled by a reproducible factor in [0.95, 1.05] (seed 7)."""
    return feed_plan.perturb_prices(unnest_responses(spark, tables_dir), seed=7)


def sample_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record from each of one to five stored pages, reproducible for seed 7."""
    return feed_plan.sample_records(unnest_responses(spark, tables_dir), seed=7)


def relist_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price change between a vehicle's first and latest listing day."""
    return reports.relist_price_changes(silver(spark, tables_dir))


def estimate_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asking prices of listings since September 2020, estimated from earlier ones."""
    listings = cleaning.clean_listings(bronze(spark, tables_dir), keep=["listing_id"])
    return pricing.estimate_prices(listings, "2020-09-01")


def cheapest_nearby(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each listing the cheapest lower-priced offer of its kind within 50 km."""
    return nearby.cheapest_nearby(cleaning.clean_listings(bronze(spark, tables_dir), keep=["listing_id"]))


def daily_price_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's mean price per make, model and model year against the usual one."""
    return reports.daily_price_deviation(silver(spark, tables_dir))


def price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly index of asking prices for like vehicles."""
    return index_plan.price_index(silver(spark, tables_dir))


def unify_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with one spelling for each name, written to the shared folder beside
    the list of replaced spellings, and read back."""
    unified = result_dir(spark, "unified-silver", tables_dir)
    names.write_unified(silver(spark, tables_dir), unified, result_dir(spark, "replaced-spellings", tables_dir))
    return read_silver(spark, unified)


def feed_price_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed listing: line count and first, latest, lowest and highest price."""
    return feed_plan.price_moves(feed_plan.dedupe_feed(feed_lines(spark, tables_dir)))


def fetch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per HTTP status of the stored page fetches: pages, refetches, empty and
    unreadable bodies, and records."""
    return reports.fetch_report(api_pages(spark, tables_dir))
