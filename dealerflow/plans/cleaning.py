"""Bronze to silver: clean raw listing text into the typed listing table.

Cleaning is one scan with one filter and a chain of projections; Catalyst
collapses them into a single projection, so the job is a map-only stage with
no shuffle at any data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerflow.functions.parsing import (flag_readable, impute_weighted, invert_rate,
                                          lenient_double, lenient_int, parse_flag,
                                          parse_measure)
from dealerflow.operators.projections import all_present, coerce_types, project, rename_columns
from dealerflow.schema import REQUIRED_COLUMNS, SILVER_COLUMNS, SOURCE_FILE

DOUBLE_COLUMNS = ["city_fuel_economy", "combine_fuel_economy", "highway_fuel_economy",
                  "horsepower", "latitude", "longitude", "mileage", "owner_count", "price"]
INT_COLUMNS = ["days_on_market", "year"]
MEASURE_COLUMNS = ["height", "length", "width"]
FLAG_COLUMNS = ["frame_damaged", "has_accidents"]
ECONOMY_COLUMNS = ["city_fuel_economy", "combine_fuel_economy", "highway_fuel_economy"]
# Weights that estimate a missing combined economy from city and highway.
COMBINED_WEIGHTS = {"city_fuel_economy": 0.55, "highway_fuel_economy": 0.45}
# Bronze names that differ from silver names.
BRONZE_RENAMES = {"daysonmarket": "days_on_market"}


def clean_listings(bronze: DataFrame, economy_numerator: float = 100.0,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Typed 25-column silver listings from bronze text.

    Rows missing any required value (tested on the raw text, before any
    conversion) are dropped; repeated rows and vehicles are kept.  Numbers that
    do not read are NULL, flags are true only for 'True'/'true', a missing
    combined economy is estimated from city and highway, and the three
    economies are finally inverted (``economy_numerator / x``).  Columns named in
    ``keep`` come first, unchanged.
    """
    df = rename_columns(bronze, BRONZE_RENAMES).where(all_present(REQUIRED_COLUMNS))
    conversions: dict[str, Column] = {}
    conversions.update({c: lenient_double(c) for c in DOUBLE_COLUMNS})
    conversions.update({c: lenient_int(c) for c in INT_COLUMNS})
    conversions.update({c: parse_measure(c) for c in MEASURE_COLUMNS})
    conversions.update({c: parse_flag(c) for c in FLAG_COLUMNS})
    df = coerce_types(df, conversions)
    df = df.withColumn("combine_fuel_economy",
                       impute_weighted("combine_fuel_economy", COMBINED_WEIGHTS))
    df = df.withColumns({c: invert_rate(c, economy_numerator) for c in ECONOMY_COLUMNS})
    return project(df, [*keep, *SILVER_COLUMNS])


def first_missing(columns: list[str]) -> Column:
    """Name of the first NULL column among ``columns``, else NULL."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])


def listing_rejects(bronze: DataFrame) -> DataFrame:
    """Bronze rows cleaning drops, with the first missing required value.

    Together with ``clean_listings`` it accounts for every bronze row.
    """
    missing = first_missing(REQUIRED_COLUMNS)
    return (bronze.where(missing.isNotNull())
            .select("listing_id", SOURCE_FILE, missing.alias("missing")))


# Converted silver columns in report order, and the raw column each reads.
REPORT_COLUMNS = ["city_fuel_economy", "combine_fuel_economy", "days_on_market",
                  "highway_fuel_economy", "horsepower", "latitude", "longitude", "mileage",
                  "owner_count", "price", "year", "height", "length", "width",
                  "frame_damaged", "has_accidents"]


def _readable(name: str, raw: Column) -> Column:
    if name in FLAG_COLUMNS:
        return flag_readable(raw)
    if name in MEASURE_COLUMNS:
        return parse_measure(raw).isNotNull()
    if name in INT_COLUMNS:
        return lenient_int(raw).isNotNull()
    return lenient_double(raw).isNotNull()


def cleaning_report(bronze: DataFrame) -> DataFrame:
    """Per converted column: kept rows with raw text, and those that don't read.

    One aggregate over the kept rows computes all 32 counts at once (partial
    aggregation makes it a single small shuffle), then the counts are turned
    into one row per column.
    """
    df = rename_columns(bronze, BRONZE_RENAMES).where(all_present(REQUIRED_COLUMNS))
    aggs = []
    for name in REPORT_COLUMNS:
        raw = F.col(name)
        aggs.append(F.count(raw).alias(f"p_{name}"))
        aggs.append(F.count_if(raw.isNotNull() & ~_readable(name, raw)).alias(f"u_{name}"))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("column_name"),
                              F.col(f"p_{n}").alias("raw_present"),
                              F.col(f"u_{n}").alias("unreadable")) for n in REPORT_COLUMNS])
    return wide.select(F.inline(rows))


# DuckDB SQL of the cleaning rules over a view named listings_raw: the same
# rules written independently, used by the tests as a reference result.
_NUM = r"'^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'"
_PLAIN = r"'^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$'"


def _sql_double(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, {_NUM}) "
            f"THEN TRY_CAST(trim({x}) AS DOUBLE) END")


def _sql_int(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, {_PLAIN}) THEN TRY_CAST("
            rf"regexp_extract({x}, '^\s*([+-]?)', 1) || '0' || "
            rf"regexp_extract({x}, '^\s*[+-]?(\d*)', 1) AS INTEGER) END")


def _sql_measure(x: str) -> str:
    return f"({_sql_double(f'replace({x}, {chr(39)} in{chr(39)}, {chr(39)}{chr(39)})')}) * 2.54e0"


def _sql_flag(x: str) -> str:
    return f"coalesce({x} IN ('True', 'true'), false)"


SILVER_SQL = f"""
WITH kept AS (
  SELECT * FROM listings_raw
  WHERE vin IS NOT NULL AND listed_date IS NOT NULL AND make_name IS NOT NULL
    AND mileage IS NOT NULL AND model_name IS NOT NULL AND price IS NOT NULL
    AND year IS NOT NULL
), typed AS (
  SELECT vin, body_type, city,
    {_sql_double('city_fuel_economy')} AS city_d,
    {_sql_double('combine_fuel_economy')} AS comb_d,
    {_sql_int('daysonmarket')} AS days_on_market,
    exterior_color,
    {_sql_flag('frame_damaged')} AS frame_damaged,
    fuel_type,
    {_sql_flag('has_accidents')} AS has_accidents,
    {_sql_measure('height')} AS height,
    {_sql_double('highway_fuel_economy')} AS hwy_d,
    {_sql_double('horsepower')} AS horsepower,
    {_sql_double('latitude')} AS latitude,
    {_sql_measure('length')} AS length,
    listed_date,
    {_sql_double('longitude')} AS longitude,
    make_name,
    {_sql_double('mileage')} AS mileage,
    model_name,
    {_sql_double('owner_count')} AS owner_count,
    {_sql_double('price')} AS price,
    transmission,
    {_sql_measure('width')} AS width,
    {_sql_int('year')} AS year
  FROM kept
)
SELECT vin, body_type, city,
  100e0 / nullif(city_d, 0) AS city_fuel_economy,
  100e0 / nullif(coalesce(comb_d, 0.55e0 * city_d + 0.45e0 * hwy_d), 0) AS combine_fuel_economy,
  days_on_market, exterior_color, frame_damaged, fuel_type, has_accidents, height,
  100e0 / nullif(hwy_d, 0) AS highway_fuel_economy,
  horsepower, latitude, length, listed_date, longitude, make_name, mileage, model_name,
  owner_count, price, transmission, width, year
FROM typed
"""

LISTING_REJECTS_SQL = """
SELECT listing_id, source_file,
  CASE WHEN vin IS NULL THEN 'vin' WHEN listed_date IS NULL THEN 'listed_date'
       WHEN make_name IS NULL THEN 'make_name' WHEN mileage IS NULL THEN 'mileage'
       WHEN model_name IS NULL THEN 'model_name' WHEN price IS NULL THEN 'price'
       WHEN year IS NULL THEN 'year' END AS missing
FROM listings_raw
WHERE vin IS NULL OR listed_date IS NULL OR make_name IS NULL OR mileage IS NULL
   OR model_name IS NULL OR price IS NULL OR year IS NULL
"""


def _report_sql() -> str:
    raw = {"days_on_market": "daysonmarket"}
    parts = []
    for name in REPORT_COLUMNS:
        x = raw.get(name, name)
        if name in FLAG_COLUMNS:
            bad = f"{x} NOT IN ('True', 'true', 'False', 'false')"
        elif name in MEASURE_COLUMNS:
            bad = f"({_sql_measure(x)}) IS NULL"
        elif name in INT_COLUMNS:
            bad = f"({_sql_int(x)}) IS NULL"
        else:
            bad = f"({_sql_double(x)}) IS NULL"
        parts.append(f"SELECT '{name}' AS column_name, count({x}) AS raw_present, "
                     f"count(*) FILTER (WHERE {x} IS NOT NULL AND {bad}) AS unreadable FROM kept")
    return ("WITH kept AS (SELECT * FROM listings_raw WHERE vin IS NOT NULL AND listed_date IS NOT NULL "
            "AND make_name IS NOT NULL AND mileage IS NOT NULL AND model_name IS NOT NULL "
            "AND price IS NOT NULL AND year IS NOT NULL)\n" + "\nUNION ALL\n".join(parts))


CLEANING_REPORT_SQL = _report_sql()
