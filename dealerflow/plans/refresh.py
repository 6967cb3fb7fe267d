"""Rebuild silver once, then every gold table from it."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerflow.plans import analyses
from dealerflow.plans.cleaning import clean_listings, listing_rejects
from dealerflow.sources.tables import publish, read_silver, write_silver, write_version

# Analyses in publication order.
GOLD_ORDER = ["popular_models", "consumption_by_power", "daily_model_price", "monthly_fuel_mix",
              "damage_by_size", "price_histogram", "market_days_by_owners", "color_impact",
              "body_types_by_city", "model_year_profile"]

RESULT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                              T.StructField("row_count", T.LongType())])


def _publish_counted(result: DataFrame, target: str, fmt: str) -> int:
    """Publish and return the number of rows written, counted by the write
    itself through an observed metric (no second job over the output)."""
    observed = Observation()
    publish(result.observe(observed, F.count(F.lit(1)).alias("rows")), target, fmt)
    return int(observed.get["rows"])


def refresh_gold(spark: SparkSession, bronze: DataFrame, out_dir: str, fmt: str = "json",
                 parallelism: int = len(GOLD_ORDER)) -> DataFrame:
    """Write silver, then publish the ten gold tables; one row per table.

    The rows cleaning drops are written to ``<out_dir>/rejects`` first.
    Silver is committed before any analysis starts, and every analysis reads
    the committed silver (one Parquet scan each, pruned to its columns), not
    the cleaning plan again.  The analyses are independent, so up to
    ``parallelism`` of them (by default all ten) are submitted at once and
    share the cluster's executors.  Each
    gold table is replaced as a new committed version, so a rerun over the
    same input yields the same tables.
    """
    root = out_dir.rstrip("/")
    write_version(listing_rejects(bronze), f"{root}/rejects")
    write_silver(clean_listings(bronze), f"{root}/silver")
    silver = read_silver(spark, f"{root}/silver")

    def run(name: str) -> tuple[str, int]:
        table = analyses.GOLD_TABLES[name]
        result = getattr(analyses, name)(silver)
        return table, _publish_counted(result, f"{root}/gold/{table}", fmt)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counts = list(pool.map(run, GOLD_ORDER))
    return spark.createDataFrame(counts, RESULT_SCHEMA)


def _refresh_sql() -> str:
    fuel_months = analyses._SILVER + f"""
SELECT count(DISTINCT {analyses._LISTING_MONTH}) FROM silver
WHERE fuel_type IS NOT NULL AND listed_date >= '{analyses.FUEL_MIX_SINCE}'
"""
    sql = {"popular_models": analyses.POPULAR_MODELS_SQL,
           "consumption_by_power": analyses.CONSUMPTION_BY_POWER_SQL,
           "daily_model_price": analyses.DAILY_MODEL_PRICE_SQL,
           "damage_by_size": analyses.DAMAGE_BY_SIZE_SQL,
           "price_histogram": analyses.PRICE_HISTOGRAM_SQL,
           "market_days_by_owners": analyses.MARKET_DAYS_BY_OWNERS_SQL,
           "color_impact": analyses.COLOR_IMPACT_SQL,
           "body_types_by_city": analyses.BODY_TYPES_BY_CITY_SQL,
           "model_year_profile": analyses.MODEL_YEAR_PROFILE_SQL}
    parts = []
    for name in GOLD_ORDER:
        count = (f"({fuel_months})" if name == "monthly_fuel_mix"
                 else f"(SELECT count(*) FROM ({sql[name]}) q)")
        parts.append(f"SELECT '{analyses.GOLD_TABLES[name]}' AS table_name, "
                     f"CAST({count} AS BIGINT) AS row_count")
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB) over a view named listings_raw: the row count each
# gold table of a refresh must have.
REFRESH_GOLD_SQL = _refresh_sql()
