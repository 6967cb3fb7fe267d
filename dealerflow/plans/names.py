"""One spelling for each name in silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerflow.plans.analyses import _SILVER
from dealerflow.schema import SILVER_COLUMNS
from dealerflow.sources import tables

NAME_COLUMNS = ["body_type", "city", "exterior_color", "fuel_type", "make_name", "model_name"]


def tidy_space(text: Column) -> Column:
    """No white space at the ends, and one space for each run of it inside; no-break spaces count too."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def replaced_spellings(silver: DataFrame) -> DataFrame:
    """Spellings that another one should replace: column, spelling, unified, listing_count.

    Names that differ only in case and white space are one name.  Its commonest spelling
    stands for all, the smallest in code-point order if tied.  Spellings are counted where rows
    are read, so only distinct ones are shuffled.
    """
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("spelling")) for c in NAME_COLUMNS]))
    counts = silver.select(named.alias("n")).select("n.*").where(F.col("spelling").isNotNull()).groupBy("column", "spelling").agg(
        F.count("*").alias("listing_count"))
    tidy = counts.withColumn("tidy", tidy_space(F.col("spelling")))
    names = tidy.groupBy("column", "tidy").agg(F.sum("listing_count").alias("n")).groupBy("column", F.lower("tidy").alias("name")).agg(
        F.min(F.struct(-F.col("n"), F.col("tidy"))).getField("tidy").alias("unified"))
    return tidy.withColumn("name", F.lower("tidy")).join(names, ["column", "name"]).where(
        F.col("spelling") != F.col("unified")).select("column", "spelling", "unified", "listing_count")


def unify_names(silver: DataFrame, replaced: DataFrame) -> DataFrame:
    """``silver`` with each spelling in ``replaced`` exchanged; all else stays, row for row."""
    for name in NAME_COLUMNS:
        new = replaced.where(F.col("column") == name).select(F.col("spelling").alias(name), F.col("unified").alias("_unified"))
        silver = silver.join(new, name, "left").withColumn(name, F.coalesce("_unified", name)).drop("_unified")
    return silver.select(*SILVER_COLUMNS)


def write_unified(silver: DataFrame, silver_table: str, spellings_table: str) -> None:
    """Write silver with unified names, for all analyses to read, and the list of replaced spellings."""
    written = tables.write_version(replaced_spellings(silver), spellings_table)
    tables.write_silver(unify_names(silver, silver.sparkSession.read.parquet(written)), silver_table)


# Reference SQL (DuckDB), whose \s covers only part of all white space.
_SPACE = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _unified_sql() -> str:
    steps = "".join(f""", {c}_counts AS (
  SELECT trim(regexp_replace({c}, '{_SPACE}', ' ', 'g')) AS tidy, count(*) AS n FROM silver WHERE {c} IS NOT NULL GROUP BY 1
), {c}_names AS (
  SELECT lower(tidy) AS name, first(tidy ORDER BY n DESC, tidy) AS unified FROM {c}_counts GROUP BY 1
)""" for c in NAME_COLUMNS)
    columns = ", ".join(f"{c}_names.unified AS {c}" if c in NAME_COLUMNS else f"silver.{c}" for c in SILVER_COLUMNS)
    joins = "\n".join(f"LEFT JOIN {c}_names ON {c}_names.name = lower(trim(regexp_replace(silver.{c}, '{_SPACE}', ' ', 'g')))"
                      for c in NAME_COLUMNS)
    return f"{_SILVER}{steps}\nSELECT {columns}\nFROM silver\n{joins}"


UNIFIED_SILVER_SQL = _unified_sql()
