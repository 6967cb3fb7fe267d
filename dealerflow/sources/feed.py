"""The listing feed: parse JSON lines, quarantine bad ones, append new lines.

A feed line is (line_id, file_name, arrived_at, value) with ``value`` the raw
JSON text of one listing record.  Parsing is a map-only projection; every line
is classified exactly once as a record or as a reject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerflow.functions.json import (created_timestamp, is_json_object, last_key_counts, parse_json_text,
                                       record_columns, with_json_objects)

# Record fields a parsed feed line carries, in output order.
FEED_FIELDS = ["id", "vin", "created_at", "make", "model", "year", "body_style", "fuel",
               "price", "miles", "city", "accidents", "frame_damage", "owners"]

REJECT_EMPTY = "empty"
REJECT_NOT_OBJECT = "not_object"
REJECT_MALFORMED = "malformed"


@last_key_counts
def parse_records(lines: DataFrame, fields: list[str] | None = None,
                  keep: list[str] | None = None) -> DataFrame:
    """Typed record fields of the lines whose value is a JSON object.

    ``keep`` names line columns carried through (default line_id, arrived_at).
    ``created_at`` is read as a UTC timestamp.
    """
    fields = fields or FEED_FIELDS
    keep = keep if keep is not None else ["line_id", "arrived_at"]
    rows = with_json_objects(lines, "value", "_v")
    cols = record_columns(F.col("_v"), fields)
    cols = [created_timestamp(c).alias("created_at") if name == "created_at" else c
            for name, c in zip(fields, cols)]
    return rows.select(*keep, *cols)


def parse_feed(lines: DataFrame) -> DataFrame:
    """One typed row per feed line holding a complete JSON object."""
    return parse_records(lines)


def reject_reason(value: Column) -> Column:
    """Why a line is not a record: empty, valid JSON but not an object, or
    malformed; NULL for a JSON object."""
    return (F.when(is_json_object(value), F.lit(None).cast("string"))
            .when(F.coalesce(value, F.lit("")).rlike(r"^\s*$"), F.lit(REJECT_EMPTY))
            .when(parse_json_text(value).isNotNull(), F.lit(REJECT_NOT_OBJECT))
            .otherwise(F.lit(REJECT_MALFORMED)))


@last_key_counts
def feed_rejects(lines: DataFrame) -> DataFrame:
    """Feed lines that are not JSON objects, with the reason."""
    reason = reject_reason(F.col("value"))
    return (lines.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("line_id", "file_name", "arrived_at", "value", "reason"))


def parse_with_quarantine(lines: DataFrame, quarantine: str) -> DataFrame:
    """Write the lines that are not records to the ``quarantine`` table, in
    place of what it held, and return the parsed records."""
    from dealerflow.sources.tables import write_version
    write_version(feed_rejects(lines), quarantine)
    return parse_feed(lines)


def with_line_id(value: Column, line_id: Column) -> Column:
    """The JSON object text with a leading ``line_id`` field added.

    Text is edited rather than re-serialised, so every original field, nulls
    and unknown nested objects included, is written exactly as it arrived.
    """
    head = F.concat(F.lit('{"line_id":'), line_id.cast("string"))
    empty = value.rlike(r"^\s*\{\s*\}\s*$")
    rest = F.regexp_replace(value, r"^\s*\{", "")
    return F.when(empty, F.concat(head, F.lit("}"))).otherwise(F.concat(head, F.lit(","), rest))


@last_key_counts
def append_feed(lines: DataFrame, path: str) -> None:
    """Append the lines holding JSON objects to a JSON-lines folder (UTF-8)."""
    records = lines.where(is_json_object("value"))
    records.select(with_line_id(F.col("value"), F.col("line_id")).alias("value")) \
        .write.mode("append").option("compression", "none").text(path)


# Fields read back from an appended feed folder.
APPENDED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("createdAt", T.StringType()),
    T.StructField("retailListing", T.StructType([T.StructField("price", T.DoubleType())])),
])


def read_appended_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON-lines feed folder with a declared schema."""
    df = spark.read.schema(APPENDED_SCHEMA).json(path)
    return df.select("line_id", "id", "createdAt", F.col("retailListing.price").alias("price"))


# Reference SQL (DuckDB) over a view named feed_lines: typed fields of JSON
# object lines, each checked against its JSON type.
def _typed(path: str, kind: str) -> str:
    types = {"string": "('VARCHAR')", "int": "('BIGINT', 'UBIGINT')",
             "bigint": "('BIGINT', 'UBIGINT')", "double": "('BIGINT', 'UBIGINT', 'DOUBLE')",
             "boolean": "('BOOLEAN')"}[kind]
    cast = {"string": None, "int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE",
            "boolean": "BOOLEAN"}[kind]
    value = (f"json_extract_string(value, '{path}')" if cast is None
             else f"TRY_CAST(json_extract(value, '{path}') AS {cast})")
    return f"CASE WHEN json_type(value, '{path}') IN {types} THEN {value} END"


def _record_sql(fields: list[str]) -> str:
    from dealerflow.functions.json import RECORD_FIELDS
    out = []
    for name in fields:
        path, kind = RECORD_FIELDS[name]
        expr = _typed(path, kind)
        if name == "created_at":
            expr = (rf"CASE WHEN regexp_matches({expr}, '^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}$') "
                    f"THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END")
        out.append(f"  {expr} AS {name}")
    return ",\n".join(out)


_OBJECT_LINES = ("SELECT * FROM feed_lines "
                 "WHERE CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT'")

PARSE_FEED_SQL = f"""
SELECT line_id, (arrived_at AT TIME ZONE 'UTC') AS arrived_at,
{_record_sql(FEED_FIELDS)}
FROM ({_OBJECT_LINES})
"""

FEED_REJECTS_SQL = r"""
SELECT line_id, file_name, (arrived_at AT TIME ZONE 'UTC') AS arrived_at, value,
  CASE WHEN regexp_matches(value, '^\s*$') THEN 'empty'
       WHEN json_valid(value) THEN 'not_object' ELSE 'malformed' END AS reason
FROM feed_lines
WHERE CASE WHEN json_valid(value) THEN json_type(value) END IS DISTINCT FROM 'OBJECT'
"""

DEDUPE_FEED_SQL = f"""
WITH parsed AS (
  SELECT line_id, (arrived_at AT TIME ZONE 'UTC') AS arrived_at, value,
{_record_sql(["id", "created_at", "price"])}
  FROM ({_OBJECT_LINES})
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY arrived_at, line_id) AS r FROM parsed
)
SELECT line_id, arrived_at, id, created_at, price FROM ranked WHERE r = 1
"""

FEED_PRICE_MOVES_SQL = DEDUPE_FEED_SQL.replace(
    "SELECT line_id, arrived_at, id, created_at, price FROM ranked WHERE r = 1", """,
deduped AS (SELECT * FROM ranked WHERE r = 1 AND id IS NOT NULL)
, ordered AS (
  SELECT *,
    row_number() OVER (PARTITION BY id ORDER BY created_at IS NULL, created_at, arrived_at, line_id) AS f,
    row_number() OVER (PARTITION BY id ORDER BY created_at IS NOT NULL DESC, created_at DESC,
                                                 arrived_at DESC, line_id DESC) AS l
  FROM deduped
)
SELECT id, CAST(count(*) AS BIGINT) AS line_count,
  max(price) FILTER (WHERE f = 1) AS first_price, max(price) FILTER (WHERE l = 1) AS latest_price,
  min(price) AS min_price, max(price) AS max_price
FROM ordered GROUP BY id""")

# Reference SQL (DuckDB) of an appended feed folder read back: every line that
# is a JSON object, with its id, creation text and nested price.
APPENDED_FEED_SQL = f"""
SELECT line_id, json_extract_string(value, '$.id') AS id,
  json_extract_string(value, '$.createdAt') AS createdAt,
  {_typed("$.retailListing.price", "double")} AS price
FROM ({_OBJECT_LINES})
"""
