"""Gold analyses over the silver listing table.

Each analysis reads silver once.  Grouped means are plain grouped aggregates
(partial aggregation before the shuffle, so a city or make holding a large
share of rows is pre-reduced on every task); parent-level figures are windows
over the already small aggregate instead of a second scan and a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerflow.functions.labels import (any_flag, bucket_by_edges, bucket_by_width,
                                         signed_label)
from dealerflow.functions.parsing import listing_year, month_label
from dealerflow.operators.aggregates import (compare_segments, count_by, distinct_rows, global_max,
                                             pivot_counts, pivot_observed, rate_by, segment_sums,
                                             share_by)
from dealerflow.operators.projections import (fill_missing, filter_present, filter_since,
                                              filter_values)
from dealerflow.operators.windows import sort_result, top_per_group
from dealerflow.plans.cleaning import SILVER_SQL
from dealerflow.session import materialize

# Names of the published gold tables, keyed by analysis.
GOLD_TABLES = {
    "popular_models": "most_popular_vehicle_analysis_by_city_and_body_type",
    "consumption_by_power": "fuel_consumption_analysis_by_horsepower",
    "daily_model_price": "price_analysis_by_model",
    "monthly_fuel_mix": "fuel_type_analysis_by_month",
    "damage_by_size": "damage_analysis_by_size",
    "price_histogram": "price_distribution_by_year",
    "market_days_by_owners": "days_on_market_by_owner_count",
    "color_impact": "vehicle_color_impact_on_price_and_days_on_market",
    "body_types_by_city": "body_type_count_by_city_year",
    "model_year_profile": "vehicle_age_analysis",
}

# The six body types the city report counts, in column order.
CITY_BODY_TYPES = ["Sedan", "SUV / Crossover", "Convertible", "Hatchback", "Coupe", "Van"]
# Footprint band edges in square metres and their labels.
SIZE_EDGES = [8, 9, 10, 11, 12]
SIZE_LABELS = ["0-8 m2", "8-9 m2", "9-10 m2", "10-11 m2", "11-12 m2", "12+ m2"]
# First listing day the monthly fuel mix covers (compared as text).
FUEL_MIX_SINCE = "2013-09-01"


# Each analysis is a mergeable partial aggregate (counts, sums, minima,
# maxima only) and a finishing step over that small aggregate.  The batch
# analysis is finish(partial(silver)); a stream keeps the partial aggregate in
# its state store and runs the same finishing step after every micro-batch.


def popular_models_partial(silver: DataFrame) -> DataFrame:
    rows = filter_present(silver, ["city", "body_type"]).withColumn("year", listing_year())
    return count_by(rows, ["city", "body_type", "year", "make_name", "model_name"])


def _ranked(counts: DataFrame, n: int, rank_name: str | None) -> DataFrame:
    order = [F.col("count").desc(), F.col("make_name").asc(), F.col("model_name").asc()]
    return top_per_group(counts, ["city", "body_type", "year"], order, n, rank_name)


def popular_models_finish(counts: DataFrame, n: int = 1) -> DataFrame:
    return _ranked(counts, n, None).select(
        "city", "body_type", "year", "make_name", "model_name", "count")


def popular_models(silver: DataFrame, n: int = 1) -> DataFrame:
    """Most-listed make and model per city, body type and listing year.

    Ties go to the smallest make, then model name.
    """
    return popular_models_finish(popular_models_partial(silver), n)


def popular_models_ranked(silver: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most-listed make and model pairs per group, with their rank."""
    return _ranked(popular_models_partial(silver), n, "rank").select(
        "city", "body_type", "year", "rank", "make_name", "model_name", "count")


_ECONOMIES = {"city_fuel_economy": "avg_city_fuel", "combine_fuel_economy": "avg_combine_fuel",
              "highway_fuel_economy": "avg_highway_fuel"}


def consumption_by_power_partial(silver: DataFrame, fuel: str = "Gasoline") -> DataFrame:
    rows = filter_values(silver, "fuel_type", [fuel])
    for m in ["horsepower", *_ECONOMIES]:
        rows = rows.where(F.col(m).isNotNull() & ~F.isnan(m))
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.sum(m).alias(f"_s_{m}") for m in _ECONOMIES]
    return rows.groupBy(F.col("year").alias("make_year"), "horsepower").agg(*aggs)


def consumption_by_power_finish(agg: DataFrame) -> DataFrame:
    return agg.select("make_year", "horsepower",
                      *[(F.col(f"_s_{m}") / F.col("_n")).alias(out) for m, out in _ECONOMIES.items()])


def consumption_by_power(silver: DataFrame, fuel: str = "Gasoline") -> DataFrame:
    """Mean city, combined and highway consumption per model year and horsepower."""
    return consumption_by_power_finish(consumption_by_power_partial(silver, fuel))


def daily_model_price_partial(silver: DataFrame) -> DataFrame:
    return silver.groupBy("make_name", "model_name", F.col("year").alias("make_year"),
                          "listed_date").agg(F.sum("price").alias("_s"), F.count("price").alias("_n"))


def daily_model_price_finish(agg: DataFrame) -> DataFrame:
    return agg.select("make_name", "model_name", "make_year", "listed_date",
                      F.try_divide(F.col("_s"), F.col("_n")).alias("avg_price"))


def daily_model_price(silver: DataFrame) -> DataFrame:
    """Mean asking price per make, model, model year and listing day (raw text)."""
    return daily_model_price_finish(daily_model_price_partial(silver))


def monthly_fuel_mix_partial(silver: DataFrame, since: str = FUEL_MIX_SINCE) -> DataFrame:
    rows = filter_since(filter_present(silver, ["fuel_type"]), "listed_date", since)
    return count_by(rows.withColumn("year_month", month_label()), ["year_month", "fuel_type"])


def monthly_fuel_mix_finish(counts: DataFrame, fuels: Sequence[str] | None = None) -> DataFrame:
    if fuels is None:
        # The counts are small (months x fuels): materialize them once so the
        # fuel list and the pivot both read them instead of recomputing them.
        counts = materialize(counts)
        fuels = [r[0] for r in distinct_rows(counts, ["fuel_type"]).orderBy("fuel_type").collect()]
    fuels = sorted(fuels)
    shares = share_by(counts.where(F.col("year_month").isNotNull()), ["year_month"],
                      name="share", scale=5)
    # Fuels are free text, so columns are numbered until the table is complete.
    numbers = list(map(str, range(1, len(fuels) + 1)))
    number = F.array_position(F.array(*map(F.lit, fuels)).cast("array<string>"), F.col("fuel_type"))
    wide = pivot_observed(shares.withColumn("number", number.cast("string")), ["year_month"],
                          "number", "share", numbers)
    wide = sort_result(fill_missing(wide, 0.0, numbers), ["year_month"])
    return wide.select(*numbers, "year_month").toDF(*distinct_names(fuels, ["year_month"]), "year_month")


def distinct_names(names: Sequence[str], taken: Sequence[str] = ()) -> list[str]:
    """``names`` with `` (2)``, `` (3)`` ... added to those that differ from an
    earlier or taken one in capitals at most, which files cannot hold side by side."""
    used, out = {name.lower() for name in taken}, []
    for name in names:
        new, n = name, 1
        while new.lower() in used:
            n += 1
            new = f"{name} ({n})"
        used.add(new.lower())
        out.append(new)
    return out


def monthly_fuel_mix(silver: DataFrame, since: str = FUEL_MIX_SINCE,
                     fuels: Sequence[str] | None = None) -> DataFrame:
    """Percentage of each month's listings per fuel type, one column per fuel.

    Fuel columns come in ascending name order, then ``year_month`` last.  The
    fuels are those seen after the filter (including rows whose date text does
    not parse, which still name a fuel but give no month); pass ``fuels`` to
    fix the columns and skip the discovery step, which otherwise materializes
    the small month-by-fuel counts in the shared checkpoint folder.  A fuel
    absent from a month shows 0.0.  The table is as wide as the data has fuel
    texts; of names that differ only in capitals the later ones get a number.
    """
    return monthly_fuel_mix_finish(monthly_fuel_mix_partial(silver, since), fuels)


def _sized(silver: DataFrame, edges: Sequence[float], labels: Sequence[str]) -> DataFrame:
    area = F.col("length") * F.col("width") / 10000.0
    return filter_present(silver, ["length", "width"]).withColumn(
        "size_category", bucket_by_edges(area, edges, labels))


def damage_by_size_partial(silver: DataFrame, edges: Sequence[float] = SIZE_EDGES,
                           labels: Sequence[str] = SIZE_LABELS) -> DataFrame:
    damaged = F.coalesce(any_flag("frame_damaged", "has_accidents"), F.lit(False))
    return _sized(silver, edges, labels).groupBy("size_category").agg(
        F.count(F.lit(1)).alias("total_count"), F.count_if(damaged).alias("damaged_count"))


def damage_by_size_finish(agg: DataFrame) -> DataFrame:
    return agg.withColumn("damaged_percentage",
                          F.round(F.col("damaged_count") * 100.0 / F.col("total_count"), 2))


def damage_by_size(silver: DataFrame, edges: Sequence[float] = SIZE_EDGES,
                   labels: Sequence[str] = SIZE_LABELS) -> DataFrame:
    """Share of damaged vehicles per footprint band (square metres)."""
    return rate_by(_sized(silver, edges, labels), ["size_category"], any_flag("frame_damaged", "has_accidents"),
                   2, "total_count", "damaged_count", "damaged_percentage")


def price_histogram_partial(silver: DataFrame, width: int = 1000) -> DataFrame:
    start, _ = bucket_by_width("price", width)
    return silver.groupBy("year", start.alias("price_range_start")).agg(
        F.count(F.lit(1)).alias("count"))


def price_histogram_finish(agg: DataFrame, width: int = 1000) -> DataFrame:
    out = agg.withColumn("price_range_end", F.col("price_range_start") + F.lit(width - 1))
    return sort_result(out.select("year", "price_range_start", "price_range_end", "count"),
                       ["year", "price_range_start"])


def price_histogram(silver: DataFrame, width: int = 1000) -> DataFrame:
    """Listings per model year and fixed-width price bucket."""
    return price_histogram_finish(price_histogram_partial(silver, width), width)


def overall_price_histogram(silver: DataFrame, width: int = 1000) -> DataFrame:
    """Listings per fixed-width price bucket over all model years."""
    start, _ = bucket_by_width("price", width)
    counts = silver.groupBy(start.alias("price_range_start")).agg(F.count(F.lit(1)).alias("count"))
    out = counts.withColumn("price_range_end", F.col("price_range_start") + F.lit(width - 1))
    return sort_result(out.select("price_range_start", "price_range_end", "count"),
                       ["price_range_start"])


def market_days_by_owners_partial(silver: DataFrame) -> DataFrame:
    rows = filter_present(silver, ["owner_count", "days_on_market"])
    return rows.groupBy("owner_count").agg(
        F.sum("days_on_market").alias("_s"),
        F.min("days_on_market").alias("min_days_on_market"),
        F.max("days_on_market").alias("max_days_on_market"),
        F.count(F.lit(1)).alias("listing_count"))


def market_days_by_owners_finish(agg: DataFrame) -> DataFrame:
    out = agg.withColumn("avg_days_on_market", F.col("_s").cast("double") / F.col("listing_count"))
    return sort_result(out.select("owner_count", "avg_days_on_market", "min_days_on_market",
                                  "max_days_on_market", "listing_count"), ["owner_count"])


def market_days_by_owners(silver: DataFrame) -> DataFrame:
    """Days-on-market statistics per number of previous owners."""
    return market_days_by_owners_finish(market_days_by_owners_partial(silver))


_MODEL = ["make_name", "model_name", "year"]
_COLOR_MEASURES = {"price": "price", "days_on_market": "dom"}


def color_impact_partial(silver: DataFrame) -> DataFrame:
    rows = filter_present(silver, ["exterior_color", "days_on_market", "year"])
    return segment_sums(rows, _MODEL, ["exterior_color"], _COLOR_MEASURES)


def color_impact_finish(sums: DataFrame) -> DataFrame:
    cmp = compare_segments(sums, _MODEL, _COLOR_MEASURES)
    out = cmp.select(
        *_MODEL, "exterior_color",
        F.col("avg_price_by_segment").alias("avg_price_by_color"),
        F.col("avg_dom_by_segment").alias("avg_dom_by_color"),
        F.col("avg_price_all").alias("avg_price_all_colors"),
        F.col("avg_dom_all").alias("avg_dom_all_colors"),
    )
    for stem in ("price", "dom"):
        seg, base = F.col(f"avg_{stem}_by_color"), F.col(f"avg_{stem}_all_colors")
        out = out.withColumns({
            f"{stem}_diff": F.round(seg - base, 2),
            f"{stem}_percent_diff": F.round(F.try_divide((seg - base) * 100.0, base), 2),
        })
    out = out.withColumns({
        "price_diff_with_sign": signed_label("price_diff", prefix="$USD "),
        "dom_diff_with_sign": signed_label("dom_diff"),
        "price_percent_diff_with_sign": signed_label("price_percent_diff", suffix=" %"),
        "dom_percent_diff_with_sign": signed_label("dom_percent_diff", suffix=" %"),
    })
    return out.select(
        *_MODEL, "exterior_color", "avg_price_by_color", "avg_dom_by_color",
        "avg_price_all_colors", "avg_dom_all_colors", "price_diff", "dom_diff",
        "price_diff_with_sign", "dom_diff_with_sign", "price_percent_diff", "dom_percent_diff",
        "price_percent_diff_with_sign", "dom_percent_diff_with_sign")


def color_impact(silver: DataFrame) -> DataFrame:
    """Each colour's mean price and days on market against its model's mean."""
    return color_impact_finish(color_impact_partial(silver))


def body_type_rows(silver: DataFrame, types: Sequence[str] = CITY_BODY_TYPES) -> DataFrame:
    """Listings of the counted body types with a city and a date, keyed by
    listing year (0 where the date text does not parse)."""
    rows = filter_present(filter_values(silver, "body_type", types), ["city", "listed_date"])
    return rows.withColumn("year", F.coalesce(listing_year(), F.lit(0)))


def body_types_by_city_partial(silver: DataFrame,
                               types: Sequence[str] = CITY_BODY_TYPES) -> DataFrame:
    return pivot_counts(body_type_rows(silver, types), ["city", "year"], "body_type", types)


def body_types_by_city_finish(agg: DataFrame) -> DataFrame:
    return agg


def body_types_by_city(silver: DataFrame, types: Sequence[str] = CITY_BODY_TYPES) -> DataFrame:
    """Counts of each listed body type per city and listing year, one column each."""
    return body_types_by_city_finish(body_types_by_city_partial(silver, types))


def model_year_profile_partial(silver: DataFrame) -> DataFrame:
    rows = silver.withColumn("listing_year", listing_year()).where(F.col("listing_year").isNotNull())
    return count_by(rows, ["listing_year", "year"])


def model_year_profile_finish(counts: DataFrame) -> DataFrame:
    per_year = Window.partitionBy("listing_year")
    weighted = F.sum(F.col("year").cast("bigint") * F.col("count")).over(per_year)
    weight = F.sum(F.when(F.col("year").isNotNull(), F.col("count"))).over(per_year)
    out = counts.withColumn("avg_make_year", F.round(F.try_divide(weighted, weight), 2))
    return sort_result(out.select("listing_year", "year", "count", "avg_make_year"),
                       ["listing_year", "year"])


def model_year_profile(silver: DataFrame) -> DataFrame:
    """Listings per listing year and model year, with the listing year's mean
    model year (NULL model years are counted but carry no weight)."""
    return model_year_profile_finish(model_year_profile_partial(silver))


def max_listing_price(silver: DataFrame) -> DataFrame:
    """The highest asking price (NaN above any number; NULL without prices)."""
    return global_max(silver, "price", "max_price")


# Reference SQL (DuckDB) for each analysis over a view named listings_raw.
# They restate the rules independently of the DataFrame code above and use
# joins where the DataFrame code uses windows, so they also check the rewrite.
_SILVER = f"WITH silver AS ({SILVER_SQL})\n"
_LISTING_YEAR = r"year(TRY_CAST(regexp_extract(listed_date, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1) AS DATE))"
_LISTING_MONTH = (r"strftime(TRY_CAST(regexp_extract(listed_date, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1)"
                  r" AS DATE), '%Y-%m')")

POPULAR_MODELS_SQL = _SILVER + f"""
, counts AS (
  SELECT city, body_type, CAST({_LISTING_YEAR} AS INTEGER) AS year, make_name, model_name,
         count(*) AS count
  FROM silver WHERE city IS NOT NULL AND body_type IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city, body_type, year
                               ORDER BY count DESC, make_name, model_name) AS rank
  FROM counts
)
SELECT city, body_type, year, make_name, model_name, CAST(count AS BIGINT) AS count
FROM ranked WHERE rank = 1
"""

POPULAR_MODELS_TOP3_SQL = POPULAR_MODELS_SQL.replace(
    "SELECT city, body_type, year, make_name, model_name, CAST(count AS BIGINT) AS count\nFROM ranked WHERE rank = 1",
    "SELECT city, body_type, year, CAST(rank AS INTEGER) AS rank, make_name, model_name,"
    " CAST(count AS BIGINT) AS count\nFROM ranked WHERE rank <= 3")

CONSUMPTION_BY_POWER_SQL = _SILVER + """
SELECT year AS make_year, horsepower,
  avg(city_fuel_economy) AS avg_city_fuel, avg(combine_fuel_economy) AS avg_combine_fuel,
  avg(highway_fuel_economy) AS avg_highway_fuel
FROM silver
WHERE fuel_type = 'Gasoline'
  AND horsepower IS NOT NULL AND NOT isnan(horsepower)
  AND city_fuel_economy IS NOT NULL AND NOT isnan(city_fuel_economy)
  AND combine_fuel_economy IS NOT NULL AND NOT isnan(combine_fuel_economy)
  AND highway_fuel_economy IS NOT NULL AND NOT isnan(highway_fuel_economy)
GROUP BY 1, 2
"""

DAILY_MODEL_PRICE_SQL = _SILVER + """
SELECT make_name, model_name, year AS make_year, listed_date, avg(price) AS avg_price
FROM silver GROUP BY 1, 2, 3, 4
"""

DAMAGE_BY_SIZE_SQL = _SILVER + """
, banded AS (
  SELECT CASE WHEN length * width / 10000e0 < 8 THEN '0-8 m2'
              WHEN length * width / 10000e0 < 9 THEN '8-9 m2'
              WHEN length * width / 10000e0 < 10 THEN '9-10 m2'
              WHEN length * width / 10000e0 < 11 THEN '10-11 m2'
              WHEN length * width / 10000e0 < 12 THEN '11-12 m2'
              ELSE '12+ m2' END AS size_category,
         frame_damaged OR has_accidents AS damaged
  FROM silver WHERE length IS NOT NULL AND width IS NOT NULL
), totals AS (
  SELECT size_category, count(*) AS total_count FROM banded GROUP BY 1
), damaged AS (
  SELECT size_category, count(*) AS damaged_count FROM banded WHERE damaged GROUP BY 1
)
SELECT t.size_category, CAST(t.total_count AS BIGINT) AS total_count,
  CAST(coalesce(d.damaged_count, 0) AS BIGINT) AS damaged_count,
  round((coalesce(d.damaged_count, 0) * 100e0 / t.total_count)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE
    AS damaged_percentage
FROM totals t LEFT JOIN damaged d USING (size_category)
"""

PRICE_HISTOGRAM_SQL = _SILVER + """
SELECT year, CAST(floor(price / 1000e0) * 1000 AS BIGINT) AS price_range_start,
  CAST(floor(price / 1000e0) * 1000 + 999 AS BIGINT) AS price_range_end,
  CAST(count(*) AS BIGINT) AS count
FROM silver GROUP BY 1, 2, 3 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

OVERALL_PRICE_HISTOGRAM_SQL = _SILVER + """
SELECT CAST(floor(price / 1000e0) * 1000 AS BIGINT) AS price_range_start,
  CAST(floor(price / 1000e0) * 1000 + 999 AS BIGINT) AS price_range_end,
  CAST(count(*) AS BIGINT) AS count
FROM silver GROUP BY 1, 2 ORDER BY 1 NULLS FIRST
"""

MARKET_DAYS_BY_OWNERS_SQL = _SILVER + """
SELECT owner_count, avg(days_on_market) AS avg_days_on_market,
  min(days_on_market) AS min_days_on_market, max(days_on_market) AS max_days_on_market,
  CAST(count(*) AS BIGINT) AS listing_count
FROM silver WHERE owner_count IS NOT NULL AND days_on_market IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

_ROUND2 = "round(({x})::VARCHAR::DECIMAL(38,18), 2)::DOUBLE"


def _label(x: str, prefix: str = "", suffix: str = "") -> str:
    text = (f"regexp_replace(regexp_replace(CAST(CAST({x} AS DECIMAL(38,2)) AS VARCHAR), "
            f"'0+$', ''), '\\.$', '.0')")
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE '{prefix}' || "
            f"CASE WHEN {x} > 0 THEN '+' ELSE '' END || {text} || '{suffix}' END")


COLOR_IMPACT_SQL = _SILVER + f"""
, kept AS (
  SELECT * FROM silver WHERE exterior_color IS NOT NULL AND days_on_market IS NOT NULL
), by_color AS (
  SELECT make_name, model_name, year, exterior_color,
         avg(price) AS avg_price_by_color, avg(days_on_market) AS avg_dom_by_color
  FROM kept GROUP BY 1, 2, 3, 4
), by_model AS (
  SELECT make_name, model_name, year,
         avg(price) AS avg_price_all_colors, avg(days_on_market) AS avg_dom_all_colors
  FROM kept GROUP BY 1, 2, 3
), joined AS (
  SELECT c.*, m.avg_price_all_colors, m.avg_dom_all_colors
  FROM by_color c JOIN by_model m USING (make_name, model_name, year)
), diffs AS (
  SELECT *,
    {_ROUND2.format(x='avg_price_by_color - avg_price_all_colors')} AS price_diff,
    {_ROUND2.format(x='avg_dom_by_color - avg_dom_all_colors')} AS dom_diff,
    {_ROUND2.format(x='(avg_price_by_color - avg_price_all_colors) * 100e0 / nullif(avg_price_all_colors, 0)')} AS price_percent_diff,
    {_ROUND2.format(x='(avg_dom_by_color - avg_dom_all_colors) * 100e0 / nullif(avg_dom_all_colors, 0)')} AS dom_percent_diff
  FROM joined
)
SELECT make_name, model_name, year, exterior_color, avg_price_by_color, avg_dom_by_color,
  avg_price_all_colors, avg_dom_all_colors, price_diff, dom_diff,
  {_label('price_diff', prefix='$USD ')} AS price_diff_with_sign,
  {_label('dom_diff')} AS dom_diff_with_sign,
  price_percent_diff, dom_percent_diff,
  {_label('price_percent_diff', suffix=' %')} AS price_percent_diff_with_sign,
  {_label('dom_percent_diff', suffix=' %')} AS dom_percent_diff_with_sign
FROM diffs
"""

MODEL_YEAR_PROFILE_SQL = _SILVER + f"""
, rows AS (
  SELECT CAST({_LISTING_YEAR} AS INTEGER) AS listing_year, year FROM silver
), counts AS (
  SELECT listing_year, year, count(*) AS count FROM rows WHERE listing_year IS NOT NULL GROUP BY 1, 2
), means AS (
  SELECT listing_year, {_ROUND2.format(x='avg(year)')} AS avg_make_year
  FROM rows WHERE listing_year IS NOT NULL GROUP BY 1
)
SELECT c.listing_year, c.year, CAST(c.count AS BIGINT) AS count, m.avg_make_year
FROM counts c JOIN means m USING (listing_year)
ORDER BY 1, 2 NULLS FIRST
"""

_BODY_ROWS = _SILVER + f"""
, body_rows AS (
  SELECT city, coalesce(CAST({_LISTING_YEAR} AS INTEGER), 0) AS year, body_type
  FROM silver
  WHERE body_type IN ('Sedan', 'SUV / Crossover', 'Convertible', 'Hatchback', 'Coupe', 'Van')
    AND city IS NOT NULL AND listed_date IS NOT NULL
)
"""

BODY_TYPES_BY_CITY_SQL = _BODY_ROWS + """
SELECT city, year,
""" + ",\n".join(
    f"  CAST(count(*) FILTER (WHERE body_type = '{t}') AS BIGINT) AS \"{t}\"" for t in CITY_BODY_TYPES
) + "\nFROM body_rows GROUP BY 1, 2\n"

MAX_LISTING_PRICE_SQL = _SILVER + "SELECT max(price) AS max_price FROM silver\n"


def monthly_fuel_mix_sql(fuels: Sequence[str]) -> str:
    """Reference SQL for the monthly fuel mix with the given fuel columns."""
    cols = ",\n".join(
        f"  coalesce(max(share) FILTER (WHERE fuel_type = '{f}'), 0e0) AS \"{f}\"" for f in sorted(fuels))
    return _SILVER + f"""
, kept AS (
  SELECT fuel_type, {_LISTING_MONTH} AS year_month FROM silver
  WHERE fuel_type IS NOT NULL AND listed_date >= '{FUEL_MIX_SINCE}'
), counts AS (
  SELECT year_month, fuel_type, count(*) AS n FROM kept WHERE year_month IS NOT NULL GROUP BY 1, 2
), totals AS (
  SELECT year_month, count(*) AS total FROM kept WHERE year_month IS NOT NULL GROUP BY 1
), shares AS (
  SELECT c.year_month, c.fuel_type,
    {_ROUND2.replace(', 2)', ', 5)').format(x='c.n * 100e0 / t.total')} AS share
  FROM counts c JOIN totals t USING (year_month)
)
SELECT
{cols},
  year_month
FROM shares GROUP BY year_month ORDER BY year_month
"""
