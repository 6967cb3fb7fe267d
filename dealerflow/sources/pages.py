"""Stored API responses and staged page files: one row per listing record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerflow.functions.json import json_kind, last_key_counts, parse_json_text, record_columns, with_json_objects

# Record fields kept from a page, in output order.
PAGE_FIELDS = ["id", "vin", "created_at", "make", "model", "year", "body_style", "fuel",
               "price", "miles", "city"]


def _records(frame: DataFrame, key: str, array: Column) -> DataFrame:
    rec = frame.select(key, F.explode(array).alias("_r"))
    return rec.select(key, *record_columns(F.col("_r"), PAGE_FIELDS))


@last_key_counts
def unnest_responses(pages: DataFrame, body: str = "body") -> DataFrame:
    """One row per element of the ``data`` array of each response body.

    Bodies that are NULL, cut off, error objects or lack a data array give no
    rows; repeated records give one row per occurrence.
    """
    has_data = F.coalesce(json_kind(F.col("_v"), "$.data").startswith("ARRAY"), F.lit(False))
    ok = with_json_objects(pages, body, "_v").where(has_data)
    return _records(ok, "page_id", F.variant_get(F.col("_v"), "$.data", "array<variant>"))


@last_key_counts
def read_pages(spark: SparkSession, path: str, glob: str = "*.staging") -> DataFrame:
    """Records from staged page files, each a JSON array (often indented).

    Each file is read whole as one text value, so a multi-line array needs no
    line splitting; empty files, broken JSON and non-array files give no rows
    and never fail the job.  ``page_id`` is the file name up to its first dot.
    """
    files = (spark.read.option("pathGlobFilter", glob)
             .text(path, wholetext=True).select(F.col("value"), F.col("_metadata.file_name").alias("file")))
    v = parse_json_text("value")
    arrays = files.withColumn("_v", v).where(
        F.coalesce(F.schema_of_variant(F.col("_v")).startswith("ARRAY"), F.lit(False)))
    arrays = arrays.withColumn("page_id", F.substring_index("file", ".", 1).try_cast("bigint"))
    return _records(arrays, "page_id", F.variant_get(F.col("_v"), "$", "array<variant>"))


def _page_fields_sql() -> str:
    from dealerflow.sources.feed import _typed
    from dealerflow.functions.json import RECORD_FIELDS
    return ",\n".join(f"  {_typed(*RECORD_FIELDS[n])} AS {n}" for n in PAGE_FIELDS)


# Reference SQL (DuckDB) over a view named api_pages: one row per element of
# the data array of bodies that are JSON objects.
UNNEST_RESPONSES_SQL = f"""
WITH bodies AS (
  SELECT page_id, body FROM api_pages
  WHERE CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
             THEN json_type(body, '$.data') END = 'ARRAY'
), recs AS (
  SELECT page_id, unnest(json_extract(body, '$.data[*]')) AS value FROM bodies
)
SELECT page_id,
{_page_fields_sql()}
FROM recs
"""

# Reference SQL (DuckDB) of the records re-stamped at 2024-03-15 12:00:00.
STAMPED_RECORDS_SQL = ("SELECT page_id, id, vin, '2024-03-15 12:00:00' AS created_at, make, model, "
                       "year, body_style, fuel, price, miles, city FROM (" + UNNEST_RESPONSES_SQL + ") r")
