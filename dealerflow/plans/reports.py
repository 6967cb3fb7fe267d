"""Data-quality and statistics reports over bronze and silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerflow.functions.json import is_json_object, json_kind, last_key_counts, parse_json_text
from dealerflow.operators.joins import attach_group_stats
from dealerflow.operators.projections import filter_present
from dealerflow.operators.windows import with_group_mean
from dealerflow.plans.analyses import _SILVER, daily_model_price
from dealerflow.schema import BRONZE_COLUMNS, SOURCE_FILE

# Relative rank error the quantile sketches are sized for: the sketch keeps
# about 1/ACCURACY relative rank error, far inside one percent.
QUANTILE_ACCURACY = 10000


def duplicate_vins(silver: DataFrame) -> DataFrame:
    """Vehicles listed more than once, with how often and over which dates.

    Rows are counted by vin and date first, in memory on every task; only these
    counts, which are few for any vehicle, are sorted for the text minimum and
    maximum.
    """
    days = silver.groupBy("vin", "listed_date").agg(F.count(F.lit(1)).alias("rows"))
    out = days.groupBy("vin").agg(
        F.sum("rows").alias("row_count"),
        F.count("listed_date").alias("distinct_listed_dates"),
        F.min("listed_date").alias("first_listed"),
        F.max("listed_date").alias("last_listed"),
    )
    return out.where(F.col("row_count") > 1)


def price_bands(silver: DataFrame) -> DataFrame:
    """The usual price range of each make, model and model year: quartiles and the number of offers.

    Quartiles come from mergeable sketches, so a stream can keep them: however many parts
    are merged, each is a price of the group at most 0.1% of its offers away from the exact rank.
    """
    quartiles = F.percentile_approx("price", [0.25, 0.5, 0.75], 1000)
    bands = filter_present(silver, ["price"]).groupBy("make_name", "model_name", "year").agg(
        F.count("*").alias("listing_count"), quartiles.alias("q"))
    return bands.select("make_name", "model_name", "year", "listing_count",
                        *[F.col("q")[i].alias(name) for i, name in enumerate(("p25", "median", "p75"))])


def price_quantiles_by_year(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of asking price per model year.

    ``percentile_approx`` keeps a mergeable sketch per group, built partially
    on every task, so no group's values are ever gathered in one place.
    """
    rows = silver.where(F.col("price").isNotNull() & ~F.isnan("price"))
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    out = rows.groupBy("year").agg(F.count(F.lit(1)).alias("listing_count"), q.alias("q"))
    return out.select("year", "listing_count", F.col("q")[0].alias("p25"),
                      F.col("q")[1].alias("median"), F.col("q")[2].alias("p75"))


def daily_price_deviation(silver: DataFrame) -> DataFrame:
    """How far each day's mean price of a make, model and model year is from the usual one.

    The usual price is the mean of the daily means, so a day with very many listings weighs no
    more than others.  It is taken over the daily table, which is far smaller than silver.
    """
    model = ["make_name", "model_name", "make_year"]
    daily = with_group_mean(daily_model_price(silver), model, ["avg_price"], prefix="usual_")
    return daily.select(*model, "listed_date", "avg_price", F.col("usual_avg_price").alias("usual_price"),
                        (F.col("avg_price") - F.col("usual_avg_price")).alias("deviation"))


def market_days_quantiles_by_owners(silver: DataFrame,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of days on market per owner count."""
    rows = filter_present(silver, ["owner_count", "days_on_market"])
    q = F.percentile_approx("days_on_market", [0.5, 0.9], accuracy)
    out = rows.groupBy("owner_count").agg(F.count(F.lit(1)).alias("listing_count"), q.alias("q"))
    return out.select("owner_count", "listing_count", F.col("q")[0].alias("median"),
                      F.col("q")[1].alias("p90"))


def consumption_trend_by_fuel(silver: DataFrame) -> DataFrame:
    """Least-squares line of combined consumption against horsepower per fuel.

    Built from mergeable moments (count, means, co-moments), so the fit is one
    grouped aggregate.  Slope, intercept and r2 are NULL with fewer than two
    distinct horsepower values; r2 is NULL when every y is equal.
    """
    x, y = F.col("horsepower"), F.col("combine_fuel_economy")
    rows = silver.where(F.col("fuel_type").isNotNull() & x.isNotNull() & y.isNotNull() & ~F.isnan(y))
    m = rows.groupBy("fuel_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"),
        F.avg(x).alias("mx"), F.avg(y).alias("my"),
    )
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    r2 = F.when((F.col("vx") > 0) & (F.col("vy") > 0),
                F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return m.select("fuel_type", "n", slope.alias("slope"),
                    (F.col("my") - slope * F.col("mx")).alias("intercept"), r2.alias("r2"))


def row_digest(columns: list[str]) -> F.Column:
    """SHA-256 of a row's values, NULLs distinguished from any text."""
    parts = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return F.sha2(parts, 256)


def file_overlap(bronze: DataFrame) -> DataFrame:
    """Pairs of landed files that share rows (equal in every column but the
    file name), with the size of the first file and the rows it shares.

    Rows are compared by a SHA-256 digest of all their values.  Contents found
    in only one file are dropped first.  The remaining contents are grouped by
    the exact set of files that hold them, known by its hash, so that a
    redelivered half-file becomes one group instead of thousands of rows, and the
    list of files is kept once for each set.  File pairs are formed per such set,
    and the pairs produced are bounded by the output itself.
    """
    content = [c for c in bronze.columns if c != SOURCE_FILE]
    rows = bronze.select(F.col(SOURCE_FILE).alias("file"), row_digest(content).alias("digest"))
    file_rows = rows.groupBy("file").agg(F.count(F.lit(1)).alias("rows_a"))
    per_file = rows.groupBy("digest", "file").agg(F.count(F.lit(1)).alias("n"))
    holders = per_file.groupBy("digest").agg(
        F.array_sort(F.collect_list("file")).alias("files"),
        F.collect_list(F.struct("file", "n")).alias("counts"))
    holders = holders.where(F.size("files") > 1).withColumn("set", F.sha2(F.to_json("files"), 256))
    sets = holders.groupBy("set").agg(F.any_value("files").alias("files"))
    per_set = (holders.select("set", F.inline("counts"))
               .groupBy("set", "file").agg(F.sum("n").alias("shared")))
    pairs = (per_set.join(sets, "set").select(F.col("file").alias("file_a"), "shared",
                                              F.explode("files").alias("file_b"))
             .where(F.col("file_a") != F.col("file_b"))
             .groupBy("file_a", "file_b").agg(F.sum("shared").alias("shared_rows")))
    return (attach_group_stats(pairs, file_rows.withColumnRenamed("file", "file_a"), ["file_a"])
            .select("file_a", "file_b", "rows_a", "shared_rows"))


DUPLICATE_VINS_SQL = _SILVER + """
SELECT vin, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(DISTINCT listed_date) AS BIGINT) AS distinct_listed_dates,
  min(listed_date) AS first_listed, max(listed_date) AS last_listed
FROM silver GROUP BY vin HAVING count(*) > 1
"""

DAILY_PRICE_DEVIATION_SQL = _SILVER + """
, daily AS (
  SELECT make_name, model_name, year AS make_year, listed_date, avg(price) AS avg_price FROM silver GROUP BY ALL
), usual AS (SELECT make_name, model_name, make_year, avg(avg_price) AS usual_price FROM daily GROUP BY ALL)
SELECT d.*, usual_price, avg_price - usual_price AS deviation
FROM daily d JOIN usual u ON u.make_name = d.make_name AND u.model_name = d.model_name AND u.make_year IS NOT DISTINCT FROM d.make_year
"""

CONSUMPTION_TREND_BY_FUEL_SQL = _SILVER + """
, kept AS (
  SELECT fuel_type, horsepower AS x, combine_fuel_economy AS y FROM silver
  WHERE fuel_type IS NOT NULL AND horsepower IS NOT NULL
    AND combine_fuel_economy IS NOT NULL AND NOT isnan(combine_fuel_economy)
), m AS (
  SELECT fuel_type, count(*) AS n, count(DISTINCT x) AS dx, min(y) = max(y) AS flat_y,
    regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
    regr_r2(y, x) AS r2
  FROM kept GROUP BY 1
)
SELECT fuel_type, CAST(n AS BIGINT) AS n,
  CASE WHEN dx >= 2 THEN slope END AS slope,
  CASE WHEN dx >= 2 THEN intercept END AS intercept,
  CASE WHEN dx >= 2 AND NOT flat_y THEN r2 END AS r2
FROM m
"""

_CONTENT = ", ".join(c for c in BRONZE_COLUMNS)

FILE_OVERLAP_SQL = f"""
WITH rows AS (
  SELECT source_file AS file, md5(to_json(struct_pack({_CONTENT}))) AS digest FROM listings_raw
), sizes AS (SELECT file, count(*) AS rows_a FROM rows GROUP BY 1)
, holders AS (SELECT DISTINCT file, digest FROM rows)
, shared AS (
  SELECT a.file AS file_a, b.file AS file_b, count(*) AS shared_rows
  FROM rows a JOIN holders b ON a.digest = b.digest AND a.file <> b.file
  GROUP BY 1, 2
)
SELECT s.file_a, s.file_b, CAST(z.rows_a AS BIGINT) AS rows_a,
  CAST(s.shared_rows AS BIGINT) AS shared_rows
FROM shared s JOIN sizes z ON z.file = s.file_a
"""


def relist_price_changes(silver: DataFrame) -> DataFrame:
    """Vehicles listed on more than one day, with their first and latest
    asking price and the change between them.

    Only rows whose listing date reads as a calendar date count.  The first
    listing is the earliest date (on a tie, the lowest price that reads), the
    latest the last date (on a tie, the highest price); both come from one grouped
    aggregate of ``min``/``max`` over (date, price) structs, pre-aggregated on
    every task.
    """
    from dealerflow.functions.parsing import calendar_date
    rows = silver.withColumn("_d", calendar_date("listed_date")).where(F.col("_d").isNotNull())
    agg = rows.groupBy("vin").agg(
        F.count_distinct("_d").alias("listing_days"),
        F.min(F.struct("_d", F.col("price").isNull(), "price")).alias("_first"),
        F.max(F.struct("_d", "price")).alias("_last"))
    agg = agg.where(F.col("listing_days") > 1)
    return agg.select(
        "vin", "listing_days",
        F.col("_first._d").alias("first_listed"), F.col("_last._d").alias("last_listed"),
        F.col("_first.price").alias("first_price"), F.col("_last.price").alias("last_price"),
        (F.col("_last.price") - F.col("_first.price")).alias("price_change"),
        F.datediff(F.col("_last._d"), F.col("_first._d")).alias("days_between"))


RELIST_PRICE_CHANGES_SQL = _SILVER + r"""
, dated AS (
  SELECT vin, price,
    TRY_CAST(regexp_extract(listed_date, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1) AS DATE) AS d
  FROM silver
), kept AS (SELECT * FROM dated WHERE d IS NOT NULL)
, firsts AS (
  SELECT vin, d, price, row_number() OVER (PARTITION BY vin ORDER BY d, price NULLS FIRST) AS r
  FROM kept
), lasts AS (
  SELECT vin, d, price, row_number() OVER (PARTITION BY vin ORDER BY d DESC, price DESC NULLS LAST) AS r
  FROM kept
), days AS (SELECT vin, count(DISTINCT d) AS n FROM kept GROUP BY vin HAVING count(DISTINCT d) > 1)
SELECT days.vin, CAST(days.n AS BIGINT) AS listing_days, f.d AS first_listed, l.d AS last_listed,
  f.price AS first_price, l.price AS last_price, l.price - f.price AS price_change,
  CAST(l.d - f.d AS INTEGER) AS days_between
FROM days JOIN firsts f ON f.vin = days.vin AND f.r = 1 JOIN lasts l ON l.vin = days.vin AND l.r = 1
"""


@last_key_counts
def fetch_report(pages: DataFrame) -> DataFrame:
    """Per HTTP status of the stored page fetches: fetches, distinct pages,
    pages fetched more than once, bodies present, bodies holding records,
    empty data arrays, unreadable bodies (not a JSON object), and records.

    One pass: each fetch is classified with column expressions, then one
    grouped aggregate; refetches come from a per-(status, page) count.
    """
    v = parse_json_text("body")
    has_data = F.coalesce(is_json_object("body") & json_kind(v, "$.data").startswith("ARRAY"),
                          F.lit(False))
    n = F.when(has_data, F.json_array_length(F.get_json_object("body", "$.data"))).otherwise(0)
    rows = pages.select("status", "page_no", F.col("body").isNotNull().alias("present"),
                        has_data.alias("has_data"), n.alias("records"),
                        (F.col("body").isNotNull() & ~is_json_object("body")).alias("unreadable"))
    per_page = rows.groupBy("status", "page_no").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if("present").alias("present"),
        F.count_if(F.col("has_data") & (F.col("records") > 0)).alias("with_records"),
        F.count_if(F.col("has_data") & (F.col("records") == 0)).alias("empty"),
        F.count_if("unreadable").alias("unreadable"), F.sum("records").alias("records"))
    return per_page.groupBy("status").agg(
        F.sum("fetches").alias("fetches"), F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("fetches") > 1).alias("refetched_pages"),
        F.sum("present").alias("with_body"), F.sum("with_records").alias("with_records"),
        F.sum("empty").alias("empty_pages"), F.sum("unreadable").alias("unreadable"),
        F.sum("records").cast("bigint").alias("records"))


FETCH_REPORT_SQL = """
WITH valid AS (
  SELECT status, page_no, body, CASE WHEN json_valid(body) THEN body END AS vbody FROM api_pages
), rows AS (
  SELECT status, page_no, body IS NOT NULL AS present,
    coalesce(json_type(vbody) = 'OBJECT', false) AS is_object,
    CASE WHEN json_type(vbody) = 'OBJECT' THEN vbody END AS obody
  FROM valid
), flagged AS (
  SELECT status, page_no, present, coalesce(json_type(obody, '$.data') = 'ARRAY', false) AS has_data,
    present AND NOT is_object AS unreadable, obody
  FROM rows
), counted AS (
  SELECT *, coalesce(json_array_length(CASE WHEN has_data THEN obody END, '$.data'), 0) AS n
  FROM flagged
), per_page AS (
  SELECT status, page_no, count(*) AS fetches, count(*) FILTER (WHERE present) AS present,
    count(*) FILTER (WHERE has_data AND n > 0) AS with_records,
    count(*) FILTER (WHERE has_data AND n = 0) AS empty,
    count(*) FILTER (WHERE unreadable) AS unreadable, sum(n) AS records
  FROM counted GROUP BY 1, 2
)
SELECT status, CAST(sum(fetches) AS BIGINT) AS fetches, CAST(count(*) AS BIGINT) AS pages,
  CAST(count(*) FILTER (WHERE fetches > 1) AS BIGINT) AS refetched_pages,
  CAST(sum(present) AS BIGINT) AS with_body, CAST(sum(with_records) AS BIGINT) AS with_records,
  CAST(sum(empty) AS BIGINT) AS empty_pages, CAST(sum(unreadable) AS BIGINT) AS unreadable,
  CAST(sum(records) AS BIGINT) AS records
FROM per_page GROUP BY status
"""
